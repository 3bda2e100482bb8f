"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.sources.tables import run_dir

BLANKS = "[ \\t-\\r]+"
"""Characters between words: the blank and U+0009 to U+000D."""


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, null texts as empty ones."""
    return docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents of one fold, by the CRC-32 of the id's text; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage and survives lost executors. The folder is new for each call
    and stays until the work folder is emptied.
    """
    path = run_dir(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Array of the words of ``text``."""
    return F.array_remove(F.split(text, BLANKS), "")


_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    """Lower-case words of a text without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(_PLAIN).split()


def frequent(counted: DataFrame, most: int) -> DataFrame:
    """The rows of a stored ``counted(n, ...)`` with the greatest ``n``, at most ``most`` of them.

    A count of rows for each size of ``n``, in steps of a 16th of a doubling, tells from which ``n`` on to
    keep them, so no row has to be sorted or sent anywhere else.
    """
    step = F.floor(F.log2("n") * 16)
    sizes = sorted(((r.step, r.rows) for r in counted.groupBy(step.alias("step")).agg(F.count("*").alias("rows")).collect()), reverse=True)
    least, total = float("inf"), 0
    for size, rows in sizes:
        if total + rows > most:
            break
        least, total = size, total + rows
    return counted.where(step >= F.lit(float(least)))


def add_counts(a: np.ndarray, n: np.ndarray, b: np.ndarray, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts ``n`` of ``a`` and ``m`` of ``b``, both ascending and without repeats."""
    both = np.sort(np.concatenate((a, b)))  # np.union1d hashes integers first, which takes many times as long
    both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
    total = np.zeros(len(both), np.int64)
    total[np.searchsorted(both, a)] = n
    total[np.searchsorted(both, b)] += m
    return both, total
