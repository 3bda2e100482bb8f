"""Passages of a training corpus that copy test items, exactly or edited."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywatch.llm.corpus import plain_words, saved, texts

_MIX = np.uint64(0x9E3779B97F4A7C15)


class ItemIndex:
    """Word n-grams ("seeds") of a block of test items.

    A gram that stands in over ``shared`` items is template text and no seed, unless
    its item would keep fewer than three.
    """

    def __init__(self, items: list[list[bytes]], n: int, shared: int = 5):
        self.n = n
        self.numbers = {w: k + 1 for k, w in enumerate(sorted({w for item in items for w in item}))}
        self.items = [np.array([self.numbers[w] for w in item], np.int64) for item in items]
        codes = [self.codes(item) for item in self.items]
        values, counts = np.unique(np.concatenate(codes), return_counts=True)
        rows = []
        for k, own in enumerate(codes):
            few = counts[np.searchsorted(values, own)] <= shared
            at = np.flatnonzero(few) if few.sum() >= 3 else np.arange(len(own))
            rows.append((own[at], np.full(len(at), k), at))
        code, self.item, self.at = (np.concatenate(x) for x in zip(*rows))
        order = np.argsort(code, kind="stable")
        self.code, self.item, self.at = code[order], self.item[order], self.at[order]

    def codes(self, ids: np.ndarray) -> np.ndarray:
        """A hash for each run of ``n`` words."""
        code = np.zeros(max(0, len(ids) - self.n + 1), np.uint64)
        for k in range(self.n):
            code = (code ^ ids[k : k + len(code)].astype(np.uint64)) * _MIX
            code ^= code >> np.uint64(29)
        return code

    def passages(self, text: str) -> Iterator[tuple[int, int, list[int]]]:
        """Item, first word and word numbers of every stretch of ``text`` that may copy an item."""
        words = plain_words(text)
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        known = np.concatenate(([0], np.cumsum(ids > 0)))
        at = np.flatnonzero(known[self.n :] - known[: -self.n] == self.n) if len(ids) >= self.n else ids[:0]
        if not len(at):
            return
        code = np.zeros(len(at), np.uint64)
        for k in range(self.n):
            code = (code ^ ids[at + k].astype(np.uint64)) * _MIX
            code ^= code >> np.uint64(29)
        first, last = np.searchsorted(self.code, code), np.searchsorted(self.code, code, side="right")
        many = last - first
        if not many.any():
            return
        seed = np.repeat(first - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
        item, offset = self.item[seed], np.repeat(at, many) - self.at[seed]
        order = np.lexsort((offset, item))
        item, offset = item[order], offset[order]
        size = np.array([len(self.items[k]) for k in item.tolist()])
        cuts = np.flatnonzero(np.concatenate(([True], (item[1:] != item[:-1]) | (np.diff(offset) > size[1:] // 2), [True])))
        for a, b in zip(cuts, cuts[1:]):
            slack = int(size[a]) // 3 + 2
            start = max(0, int(offset[a]) - slack)
            yield int(item[a]), start, ids[start : int(offset[b - 1] + size[a]) + slack].tolist()


def align(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best Smith-Waterman score of ``item`` in each row, and where that alignment ends.

    A match counts 2, a mismatch or gap -1. Gaps along the row are a running maximum.
    """
    width = passages.shape[1]
    slope = np.arange(width + 1)
    above = np.zeros((len(passages), width + 1), np.int64)
    best, end = np.zeros(len(passages), np.int64), np.zeros(len(passages), np.int64)
    for word in item:
        row = np.maximum(above - 1, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(passages == word, 2, -1))
        above = np.maximum.accumulate(row + slope, axis=1) - slope
        at = above.argmax(axis=1)
        top = above[np.arange(len(above)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
    return best, end


def copied_passages(docs: DataFrame, items: DataFrame, seed_words: int = 4, least: float = 0.5,
                    block_words: int = 500_000) -> DataFrame:
    """Passages of ``docs`` that align with a test item of ``items(item_id, text)``.

    Returns ``doc_id, item_id, score, first_word, last_word``: the Smith-Waterman score over
    that of an exact copy, from ``least`` to 1, and the passage's words, counted from 0 without
    punctuation. A document may have several rows. Seeds of ``seed_words`` words find the
    candidates; equal passages of an item are aligned once for all their documents. Items go to the tasks in blocks of ``block_words`` words, so any number of items
    works with bounded memory; each block reads the corpus once. Items of fewer than
    ``seed_words`` words or with a null text can't be told from ordinary language and are left out.
    """
    spark, source = docs.sparkSession, texts(docs)
    kind = items.schema["item_id"].dataType
    found = None
    for ids, words in _blocks(items, seed_words, block_words):
        part = _copies_of(source, spark.sparkContext.broadcast((ItemIndex(words, seed_words), ids)), kind, least)
        found = part if found is None else found.unionByName(part)
    if found is not None:
        return found
    return spark.createDataFrame([], _result_schema(docs.schema["doc_id"], kind))


def _result_schema(doc_id: T.StructField, item: T.DataType) -> T.StructType:
    return T.StructType([doc_id, T.StructField("item_id", item), T.StructField("score", T.DoubleType()),
                         T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType())])


def _blocks(items: DataFrame, least: int, most: int) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and words of the items, about ``most`` words at a time."""
    ids, words, size = [], [], 0
    for row in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        own = plain_words(row.text)
        if len(own) < least:
            continue
        ids.append(row.item_id)
        words.append(own)
        size += len(own)
        if size >= most:
            yield ids, words
            ids, words, size = [], [], 0
    if ids:
        yield ids, words


def _copies_of(source: DataFrame, block, item_kind: T.DataType, least: float) -> DataFrame:
    """Aligned passages for one block of items."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, _ = block.value
        held = [item.tolist() for item in index.items]
        for batch in batches:
            rows, found = [], []
            for k, text in enumerate(batch.column("text")):
                for item, start, words in index.passages(text.as_py()):
                    # an alignment matches no more words than the passage shares with the item
                    if sum(map(set(words).__contains__, held[item])) / len(held[item]) >= least:
                        rows.append(k)
                        found.append((item, start, words))
            columns = list(zip(*found)) or [[], [], []]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *arrays],
                                             ["doc_id", "item", "start", "words"])

    passage = [T.StructField("item", T.IntegerType()), T.StructField("words", T.ArrayType(T.IntegerType()))]
    schema = T.StructType([source.schema["doc_id"], passage[0], T.StructField("start", T.LongType()), passage[1]])
    candidates = saved(source.mapInArrow(find, schema), "seeded_passages")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, ids = block.value
        for batch in batches:
            item = batch.column("item").to_numpy()
            order = np.argsort(item, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(item[order])) + 1) if len(order) else ():
                own = index.items[item[rows[0]]]
                for k in range(0, len(rows), 256):
                    part = rows[k : k + 256]
                    words = [batch.column("words")[i].values.to_numpy() for i in part.tolist()]
                    sizes = np.array([len(w) for w in words])
                    there = np.full((len(part), sizes.max()), -1, np.int64)
                    for row, w in zip(there, words):
                        row[: len(w)] = w
                    best, end = align(own, there)
                    _, back = align(own[::-1], there[:, ::-1])
                    share = best / (2 * len(own))
                    good = share >= least
                    kept = pa.array(part[good])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("item").take(kept), batch.column("words").take(kept), pa.array([ids[item[part[0]]]] * int(good.sum()), to_arrow),
                         pa.array(share[good]), pa.array(there.shape[1] - back[good]), pa.array(end[good] - 1)],
                        ["item", "words", "item_id", "score", "first", "last"])

    from pyspark.sql.pandas.types import to_arrow_type

    to_arrow = to_arrow_type(item_kind)
    aligned = T.StructType([*passage, T.StructField("item_id", item_kind), T.StructField("score", T.DoubleType()),
                            T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
    copies = saved(candidates.select("item", "words").distinct().mapInArrow(score, aligned), "aligned_passages")
    return candidates.join(copies, ["item", "words"]).select(
        "doc_id", "item_id", "score", (F.col("start") + F.col("first")).alias("first_word"), (F.col("start") + F.col("last")).alias("last_word"))
