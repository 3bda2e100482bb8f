"""Log probabilities of texts under a suffix-tree model and under single-word frequencies."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywatch.llm import suffix_tree
from staywatch.llm.chunks import in_groups, strings
from staywatch.llm.corpus import add_counts, frequent, saved, texts
from staywatch.llm.suffix_tree import Remembered

_END = b"\n"
"""Stands for the end of a text among the words, none of which holds it."""


_FOLD = bytes(range(256)).lower().translate(bytes(32 if 9 <= b <= 13 else b for b in range(256)))
"""Small letters for A-Z, and a blank for all white space."""


def _plain(text: str) -> bytes:
    plain = text.encode("utf-8", "replace").translate(_FOLD).strip(b" ")
    return b" ".join(plain.split()) if b"  " in plain else plain


def _cut(texts: list[str]) -> tuple[list[bytes], pa.DictionaryArray, np.ndarray]:
    """Texts without case and spacing, the words of all of them, and how many there are before each text, and in all."""
    plain = [_plain(text) for text in texts]
    cut = pc.split_pattern(pa.array([t for t in plain if t], pa.large_binary()), b" ")
    sizes = np.zeros(len(plain), np.int64)
    sizes[np.array([t != b"" for t in plain], bool)] = np.diff(cut.offsets.to_numpy())
    return plain, cut.flatten().dictionary_encode(), np.concatenate(([0], np.cumsum(sizes)))


def corpus_counts(docs: DataFrame, most: int = 400_000) -> tuple[DataFrame, DataFrame]:
    """Counts over all of ``docs``: ``word, n`` with an end for each text, and ``gram, n`` of byte runs.

    Each task counts on its own and hands its counts on whenever it holds over ``most`` words.
    """

    def rows(words: tuple | None, grams: tuple | None) -> Iterator[pa.RecordBatch]:
        if words is not None and len(words[0]):
            yield pa.RecordBatch.from_arrays([words[0].cast(pa.binary()), pa.nulls(len(words[0]), pa.int64()), pa.array(words[1])], ["word", "gram", "n"])
        if grams is not None and len(grams[0]):
            yield pa.RecordBatch.from_arrays([pa.nulls(len(grams[0]), pa.binary()), pa.array(grams[0]), pa.array(grams[1])], ["word", "gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = pa.array([], pa.large_binary()), np.zeros(0, np.int64)
        words, grams = none, (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for _, held in in_groups(batches, 4_000_000):
            plain, found, _ = _cut(held)
            both = pa.concat_arrays([words[0], found.dictionary, pa.array([_END], pa.large_binary())]).dictionary_encode()
            own = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
            words = both.dictionary, np.bincount(both.indices.to_numpy(), np.concatenate((words[1], own, [len(plain)]))).astype(np.int64)
            more = np.unique(suffix_tree.grams(plain)[0], return_counts=True)
            grams = add_counts(*grams, *more)
            if len(words[0]) > most:
                yield from rows(words, None)
                words = none
            if len(grams[0]) > 8 * most:
                yield from rows(None, grams)
                grams = grams[0][:0], grams[1][:0]
        yield from rows(words, grams)

    found = saved(texts(docs).select("text").mapInArrow(run, "word binary, gram bigint, n bigint"), "partial_counts")
    words = found.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
    grams = found.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n"))
    return saved(words, "word_counts"), saved(grams, "gram_counts")


def score_texts(docs: DataFrame, learn: Column, common: int = 200_000, least: int = 100, part_rows: int = 4_000_000) -> DataFrame:
    """Score every row of ``docs`` with models of those for which ``learn`` (over ``doc_id``) holds.

    Texts are compared without case (A-Z) and spacing. Returns ``doc_id``; ``n_tokens``, words and an end;
    ``n_known``, tokens that were learned; ``train_tokens``; ``base_score``, the sum of log10 smoothed
    frequencies of the tokens; ``score``, the suffix tree's log10 probability of the text and its end.

    The tree holds every telling context that occurs ``least`` times, so it grows with the corpus. It is a stored table; texts
    are read once for each ``part_rows`` rows of it, and each reading scores the bytes whose contexts lie in
    that part. The ``common`` most frequent words are looked up in a broadcast table of that size, all
    others by a join, so neither the vocabulary nor a frequent word has to fit or meet in one task.
    """
    sc = docs.sparkSession.sparkContext
    words, grams = corpus_counts(docs.where(learn))
    ends = F.max(F.when(F.col("word") == F.lit(bytearray(_END)), F.col("n")))
    tokens, distinct, ends = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), ends).first()
    often = frequent(words, common).toArrow()
    table = dict(zip(often.column("word").to_pylist(), often.column("n").to_pylist()))
    if ends:
        table[_END] = ends
    tree = suffix_tree.grow(grams, least)
    first, *others = suffix_tree.parts(tree, part_rows)
    numbered = texts(docs).withColumn("row", F.monotonically_increasing_id())
    if others:
        numbered = saved(numbered, "numbered")
    model = sc.broadcast((Remembered(suffix_tree.load(tree, *first)), table))
    scored = saved(_score_rows(numbered, model, tokens, distinct), "scored")
    for part in others:
        more = _score_part(numbered, sc.broadcast(Remembered(suffix_tree.load(tree, *part)))).withColumnRenamed("score", "more")
        scored = saved(scored.join(more, "row").withColumn("score", F.col("score") + F.col("more")).drop("more"), "scored")
    weight = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / (tokens + 0.1 * (distinct + 1)))
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(weight).alias("rare_score"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def _tree_scores(tree: Remembered, plain: list[bytes]) -> np.ndarray:
    """The part's log10 probability of each text."""
    codes, cuts = suffix_tree.grams(plain)
    return np.diff(np.append(0, np.cumsum(tree.log10(codes)))[cuts])


def _score_part(numbered: DataFrame, model: Broadcast) -> DataFrame:
    """``row`` and ``score`` of every text under one part of the tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, held in in_groups(batches, 1_000_000):
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(_tree_scores(model.value, [_plain(text) for text in held]))], ["row", "score"])

    return numbered.mapInArrow(run, "row bigint, score double")


def _score_rows(docs: DataFrame, model: Broadcast, tokens: int, distinct: int) -> DataFrame:
    """Scores over common words and the end, the suffix tree's score, and the words left to look up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, table = model.value
        spread = tokens + 0.1 * (distinct + 1)
        logs = {word: log10((n + 0.1) / spread) for word, n in table.items()}
        end = logs.get(_END, log10(0.1 / spread))
        for part, held in in_groups(batches, 1_000_000):
            plain, found, cuts = _cut(held)
            weights = np.array(list(map(logs.get, strings(found.dictionary), repeat(np.nan))), np.float64)[found.indices.to_numpy()]
            left = np.isnan(weights)
            text, before = np.repeat(np.arange(len(plain)), np.diff(cuts)), np.append(0, np.cumsum(left))[cuts]
            base = end + np.bincount(text, np.where(left, 0, weights), len(plain))
            rare = pa.ListArray.from_arrays(pa.array(before, pa.int32()), found.filter(pa.array(left)).dictionary_decode().cast(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row"), pa.array(np.diff(cuts) + 1), pa.array(np.diff(cuts) - np.diff(before) + (_END in table)),
                 pa.array(base), pa.array(_tree_scores(tree, plain)), rare],
                ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare"])

    return docs.mapInArrow(run, T.StructType([
        docs.schema["doc_id"], T.StructField("row", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType()), T.StructField("rare", T.ArrayType(T.BinaryType()))]))
