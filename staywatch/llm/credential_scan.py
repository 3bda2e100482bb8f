"""Credentials in texts: fixed patterns, and formats inferred from what those patterns find."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywatch.llm.chunks import in_groups
from staywatch.llm.corpus import saved, texts
from staywatch.llm.format_automaton import FormatAutomaton, Spelling

KINDS = ("assign", "access", "hex", "format")
"""A value assigned to a credential's name, a cloud access key, a long hexadecimal string, and what an inferred format adds."""

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_RUN = re.compile(r"[A-Za-z0-9+/_.=-]+")
_LEAST = 12
"""Length of the shortest credential."""
_SPELLED = np.array([chr(b).isascii() and (chr(b).isalpha() or chr(b) in "+/_.=-") for b in range(256)])

Span = tuple[int, int, int]
"""Start, number of the kind, end."""


def _long_words(text: str, least: int) -> Iterator[tuple[int, str]]:
    """Words of at least ``least`` characters with their position."""
    at = 0
    for word in text.split():
        if len(word) >= least:
            at = text.index(word, at)
            yield at, word
            at += len(word)


def pattern_spans(text: str) -> list[tuple[Span, str]]:
    """Spans of the fixed patterns and the credentials in them.

    Matches of a kind are the leftmost that don't overlap; then short ones are dropped.
    """
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [((m.start(), 0, m.end()), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST]
    for at, word in _long_words(text, 16):  # shorter ones hold no key or hexadecimal string
        for kind, pattern, least in ((1, _ACCESS, 18), (2, _HEX, 16)):
            found += [((at + m.start(), kind, at + m.end()), m[0]) for m in pattern.finditer(word) if len(m[0]) >= least]
    return sorted(found)


def spans(text: str, formats: list[FormatAutomaton]) -> list[Span]:
    """All spans of a text by start and kind: those of the patterns, and other strings that an automaton accepts."""
    base = [span for span, _ in pattern_spans(text)]
    found, k, reached = [], 0, 0  # spans before number k start before the run; they reach up to this character
    for at, word in _long_words(text, _LEAST):
        for m in _RUN.finditer(word):
            start, end = at + m.start(), at + m.end()
            while k < len(base) and base[k][0] < end:
                reached = max(reached, base[k][2])
                k += 1
            if end - start >= _LEAST and reached <= start and any(f.accepts(m[0]) for f in formats):
                found.append((start, 3, end))
    return sorted(base + found)


def learn_formats(docs: DataFrame, most: int = 3000, longest: int = 200) -> list[FormatAutomaton]:
    """An automaton for each kind of credential that the fixed patterns label in ``docs``.

    Each learns from at most ``most`` distinct credentials, chosen by their hash, of up to ``longest``
    characters. All texts show how ordinary words are spelled.
    """

    def rows(kinds, values, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(values, pa.string()), pa.array(counts, pa.int64())], ["kind", "value", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(1 << 16, np.int64)
        for _, held in in_groups(batches):
            found = {(span[1], value) for text in held for span, value in pattern_spans(text) if len(value) <= longest}
            yield rows([k for k, _ in found], [v for _, v in found], [1] * len(found))
            data = np.frombuffer("\n".join(held).encode("utf-8", "replace"), np.uint8)
            pairs += np.bincount((data[:-1].astype(np.uint16) << 8) | data[1:], minlength=1 << 16)
        seen = np.flatnonzero(pairs * np.outer(_SPELLED, _SPELLED).ravel())
        yield rows([3] * len(seen), [chr(c >> 8) + chr(c & 255) for c in seen.tolist()], pairs[seen])

    labelled = texts(docs).select("text").mapInArrow(run, "kind int, value string, n bigint").groupBy("kind", "value").agg(F.sum("n").alias("n"))
    labelled = saved(labelled.withColumn("hash", F.xxhash64("value")), "credentials")
    spelling = Spelling({r.value: r.n for r in labelled.where("kind = 3").collect()})
    chosen = [labelled.where(F.col("kind") == k).orderBy("hash", "value").limit(most).toPandas()["value"] for k in range(3)]
    return [FormatAutomaton(values, spelling=spelling) for values in chosen if len(values)]


def find_credentials(docs: DataFrame, formats: list[FormatAutomaton]) -> DataFrame:
    """``doc_id`` and ``spans`` (``start, kind, end`` in code points, end exclusive) for every row of ``docs``."""
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()), T.StructField("end", T.IntegerType())])
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, held in in_groups(batches):
            found = [[{"start": a, "kind": k, "end": b} for a, k, b in spans(text, formats)] for text in held]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, arrow)], ["doc_id", "spans"])

    return texts(docs).mapInArrow(run, T.StructType([docs.schema["doc_id"], T.StructField("spans", T.ArrayType(span))]))


def redact(text: str, formats: list[FormatAutomaton], mark: str = "[credential]") -> str:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    done, parts = 0, []
    for start, _, end in spans(text, formats):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_credentials(docs: DataFrame, formats: list[FormatAutomaton]) -> DataFrame:
    """``docs`` with credentials replaced in ``text``; null texts stay null."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = pa.array([None if (t := x.as_py()) is None else redact(t, formats) for x in batch.column(place)], batch.column(place).type)
            yield batch.set_column(place, batch.schema.field(place), clean)

    return docs.mapInArrow(run, docs.schema)
