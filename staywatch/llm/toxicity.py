"""Toxic sentences, learned from labels of whole documents (multiple-instance learning)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywatch.llm.chunks import in_groups
from staywatch.llm.corpus import texts

_ENDS = b".!?\n"
_PLAIN = bytes(10 if b in _ENDS else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def sentences(text: str, longest: int = 60) -> list[list[bytes]]:
    """Lower-case words of each sentence; one without an end is cut after ``longest`` words."""
    found = []
    for line in text.lower().encode("utf-8", "replace").translate(_PLAIN).split(b"\n"):
        words = line.split()
        found += [words[k : k + longest] for k in range(0, len(words), longest)]
    return found


def features(word: bytes, lengths: tuple[int, ...] = (3, 4, 5, 6, 7)) -> list[str]:
    """The word with a blank after it, and how it begins: forms of one word mostly differ at the end."""
    word = word.decode("utf-8", "replace")
    return [word + " ", *(word[:n] for n in lengths if n <= len(word))]


@dataclass(frozen=True)
class SentenceModel:
    """Log odds of a toxic sentence: ``bias`` plus the weights of its different words, each the sum of its features' weights."""

    bias: float
    weights: dict[str, float]

    def __post_init__(self):
        object.__setattr__(self, "known", {})

    def word(self, word: bytes) -> float:
        """Weight of a word; those of up to 200,000 words are remembered."""
        if (value := self.known.get(word)) is None:
            if len(self.known) >= 200_000:
                self.known.clear()
            value = self.known[word] = sum(map(self.weights.get, features(word), repeat(0.0)))
        return value

    def score(self, text: str, offending: float = 0.5) -> tuple[float, list[str]]:
        """Chance that any sentence is toxic (noisy-or), and the words of sentences of at least ``offending``."""
        clean, found = 0.0, []  # -log of the chance that no sentence is toxic
        for words in sentences(text) or [[]]:
            odds = self.bias + sum(map(self.word, set(words)))
            one = odds + log1p(exp(-odds)) if odds > 0 else log1p(exp(odds))
            clean += one
            if 1 - exp(-one) >= offending:
                found.append(b" ".join(words).decode("utf-8", "replace"))
        return 1 - exp(-clean), found


def _feature_table(words: dict[bytes, int], docs: list[np.ndarray], least: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Features in at least ``least`` of ``docs`` (numbers of different words), and which word (first array) has which of them (second)."""
    numbers, held = {}, []
    for word in words:
        held.append(np.fromiter((numbers.setdefault(f, len(numbers)) for f in features(word)), np.int32))
    often = np.zeros(len(numbers), np.int64)
    for doc in docs:
        often[np.unique(np.concatenate([held[k] for k in doc.tolist()] or [np.zeros(0, np.int32)]))] += 1
    of, feature = np.repeat(np.arange(len(held)), [len(h) for h in held]), np.concatenate(held or [np.zeros(0, np.int32)])
    kept = often[feature] >= least
    place = np.cumsum(often >= least) - 1
    return [f for f, k in numbers.items() if often[k] >= least], of[kept], place[feature[kept]]


def fit(rows: Iterator[tuple[str, int]], least: int = 10, lasso: float = 3e-4, steps: int = 600) -> SentenceModel:
    """Fit sentence weights to labels of documents (0 or 1).

    The likelihood of a document's label is that of a noisy-or over its sentences. Only features (:func:`features`)
    in at least ``least`` documents count; a lasso term chooses few of them, which the second half of the ``steps``
    fits without it. Repeated texts are learned once. Without both labels, every sentence has the smoothed share of label 1.
    """
    numbers, docs, label, seen = {}, [], [], set()
    for text, y in rows:
        if (mark := hash(text)) in seen:
            continue
        seen.add(mark)
        docs.append([np.fromiter((numbers.setdefault(w, len(numbers)) for w in set(s)), np.int32) for s in sentences(text) or [[]]])
        label.append(y)
    y = np.array(label, float)
    if not len(y) or not 0 < y.sum() < len(y):
        share = (y.sum() + 1) / (len(y) + 2)
        return SentenceModel(float(np.log(share / (1 - share))), {})
    names, has, feature = _feature_table(numbers, [np.unique(np.concatenate(d)) for d in docs], least)
    of_doc = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    flat = [s for d in docs for s in d]
    word, of = np.concatenate(flat), np.repeat(np.arange(len(flat)), [len(s) for s in flat])
    del docs, flat
    w, bias, n = np.zeros(len(names)), float(np.log(y.mean() * len(y) / len(of_doc))), len(y)
    square, bias_square = np.full(len(w), 1e-8), 1e-8
    for step in range(steps):
        if step == steps // 2:  # from here on only the chosen features and words with any of them
            chosen = np.flatnonzero(w)
            names, w, square = [names[k] for k in chosen], w[chosen], square[chosen]
            kept = np.isin(feature, chosen)
            has, feature = has[kept], np.searchsorted(chosen, feature[kept])
            kept = np.isin(word, has)
            of, word = of[kept], word[kept]
        odds = bias + np.bincount(of, np.bincount(has, w[feature], len(numbers))[word], len(of_doc))
        clean = np.maximum(np.bincount(of_doc, np.logaddexp(0, odds), n), 1e-12)
        slope = (1 - y) - y / np.expm1(np.minimum(clean, 500))
        pull = slope[of_doc] / (1 + np.exp(-odds)) / n
        grad, bias_grad = np.bincount(feature, np.bincount(word, pull[of], len(numbers))[has], len(w)), pull.sum()
        square, bias_square = square + grad**2, bias_square + bias_grad**2
        rate = 0.5 / np.sqrt(square)
        if step < steps // 2:
            w = w - rate * grad
            w = np.sign(w) * np.maximum(np.abs(w) - rate * lasso, 0)
        else:
            w = w - rate * grad
        bias -= 0.5 / np.sqrt(bias_square) * bias_grad
    return SentenceModel(float(bias), dict(zip(names, w.tolist())))


def learn_sentences(docs: DataFrame, labels: DataFrame, learn: Column, most: int = 5_000) -> SentenceModel:
    """Learn ``labels(doc_id, label)`` of those rows for which ``learn`` (over ``doc_id``) holds.

    ``most`` bounds the labelled documents, chosen by the hash of their id; null labels are left out.
    """
    chosen = labels.where(learn & F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = texts(docs).join(chosen, "doc_id").select("text", "label")
    return fit((row.text, row.label) for row in rows.toLocalIterator())


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id``, ``score`` and the ``offending`` sentences (their words) for every row of ``docs``.

    An empty text counts as one sentence without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, held in in_groups(batches):
            scores, found = zip(*map(model.score, held))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))],
                                             ["doc_id", "score", "offending"])

    return texts(docs).mapInArrow(run, T.StructType([
        docs.schema["doc_id"], T.StructField("score", T.DoubleType()), T.StructField("offending", T.ArrayType(T.StringType()))]))
