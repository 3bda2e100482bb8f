"""Probabilistic suffix tree over bytes: contexts of different lengths that predict the next byte.

A context and the byte after it are one integer: the byte in its lowest eight bits, the last byte of the context in
the highest eight of the rest, the one before below that, and so on. A shorter context is a longer one with its
lower bytes cleared, so numbers in order keep all contexts with the same end together.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywatch.llm.corpus import saved

DEPTH = 6
"""Bytes of the longest context."""
END = 10
"""Byte of a line feed. It stands before and after every text and never within one."""
MASKS = [(1 << 8 * (DEPTH + 1)) - (1 << 8 * (DEPTH + 1 - k)) for k in range(DEPTH + 1)]
"""The bits of a context of each length."""


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The integer of every byte of all texts and their ends, and how many there are before each text, and of all."""
    data = b"\n" + b"".join(b"\n" * DEPTH + t + b"\n" for t in texts)
    sizes = np.array([len(t) for t in texts], np.int64) + 1
    # Eight bytes read as one integer: the byte itself is the highest, its context follows, and the lowest is one too many.
    code = np.ndarray(max(0, len(data) - DEPTH - 1), "<i8", data, strides=(1,)).astype(np.int64)
    code = (code & MASKS[-1]) | (code >> 8 * (DEPTH + 1) & 255)
    cuts = np.concatenate(([0], np.cumsum(sizes)))
    # the line feeds before a text are context only
    own = np.ones(len(code), bool)
    ends = cuts[1:-1] + DEPTH * np.arange(len(texts) - 1) if len(texts) else cuts[:0]
    own[(ends[:, None] + np.arange(DEPTH)).ravel()] = False
    return code[own], cuts


def grow(counted: DataFrame, least: int = 100, divergence: float = 10.0) -> DataFrame:
    """The tree for the counts ``gram, n`` of a corpus, as a stored table.

    A context is looked at if it occurs ``least`` times, however large the corpus is. It is kept if its next bytes
    differ from those of its longest kept suffix: its count times the Kullback-Leibler divergence must reach
    ``divergence`` nats. Its distribution is smoothed with that suffix's, weighted by the number of its different next bytes.

    Returns ``level`` (the context's length), ``gram``, and ``p``, the probability of its last byte after its context. A row
    without a byte (``whole``) holds the context's weight of its suffix, for bytes that never followed.
    """
    levels = [counted]
    for mask in MASKS[-2::-1]:
        shorter = levels[-1].groupBy(F.col("gram").bitwiseAND(F.lit(mask | 255)).alias("gram")).agg(F.sum("n").alias("n"))
        levels.append(saved(shorter, "context_counts"))
    known, tree = None, []
    for level, (mask, counts) in enumerate(zip(MASKS, reversed(levels))):
        own = Window.partitionBy("context")
        rows = counts.withColumn("context", F.col("gram").bitwiseAND(F.lit(mask)))
        often = rows.groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("next")).where(F.col("total") >= (least if level else 1))
        rows = rows.join(saved(often, "frequent_contexts"), "context")  # most contexts are rare: only rows of the others are sorted
        if level:
            # what follows a context also follows its suffix, which occurs at least as often
            suffix = F.col("gram").bitwiseAND(F.lit(MASKS[level - 1] | 255))
            rows = rows.withColumn("suffix", suffix).join(known.select(F.col("gram").alias("suffix"), F.col("p").alias("base")), "suffix")
        else:
            rows = rows.withColumn("base", F.lit(1 / 256))
        share = F.col("n") / F.col("total")
        kept = F.lit(True) if not level else F.sum(F.col("n") * F.log(share / F.col("base"))).over(own) >= divergence
        p = (F.col("n") + F.col("next") * F.col("base")) / (F.col("total") + F.col("next"))
        rows = rows.withColumn("kept", kept).select(
            "gram", "context", "kept", F.when(F.col("kept"), p).otherwise(F.col("base")).alias("p"), (F.col("next") / (F.col("total") + F.col("next"))).alias("rest"))
        known = saved(rows, "contexts")
        held = known.where("kept").withColumn("level", F.lit(level))
        tree += [held.select("level", "gram", F.lit(False).alias("whole"), "p"),
                 held.select("level", F.col("context").alias("gram"), F.lit(True).alias("whole"), F.col("rest").alias("p")).distinct()]
    for rows in tree[1:]:
        tree[0] = tree[0].union(rows)
    return saved(tree[0], "suffix_tree")


@dataclass(frozen=True)
class TreePart:
    """All rows of a tree that texts need whose contexts, as integers, lie from ``low`` to ``high`` (exclusive)."""

    low: int
    high: int
    contexts: list[tuple[np.ndarray, np.ndarray]]
    entries: list[tuple[np.ndarray, np.ndarray]]

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of each of the ascending ``codes`` under its longest kept context; 0 for codes of other parts."""
        found, (a, b) = np.zeros(len(codes)), np.searchsorted(codes, (self.low, self.high))
        codes = codes[a:b]
        p = np.full(len(codes), 1 / 256)
        for mask, contexts, entries in zip(MASKS, self.contexts, self.entries):
            for (names, values), wanted, shrinks in ((contexts, codes & mask, True), (entries, codes & (mask | 255), False)):
                if len(names):
                    place = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
                    hit = names[place] == wanted
                    p[hit] = values[place[hit]] * (p[hit] if shrinks else 1)
        found[a:b] = np.log10(p)
        return found


class Remembered:
    """Log10 probabilities under one part of a tree, with those of contexts met before at hand.

    Every context has one place among ``2 ** bits``, which the last one that came there holds. A worker
    that keeps the object between tasks keeps them, too; the places are made on first use, so they are never sent.
    """

    def __init__(self, tree: TreePart, bits: int = 21):
        self.tree, self.bits, self.codes, self.values = tree, bits, None, None

    def _place(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of each of ``codes``, in any order."""
        if self.codes is None:
            self.codes, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits)
        place = self._place(codes)
        found = self.values[place]
        new = np.flatnonzero(self.codes[place] != codes)
        coded = pa.array(codes[new]).dictionary_encode()  # so each different context is looked up once, in order
        different = coded.dictionary.to_numpy()
        order = np.argsort(different)
        values = np.empty(len(different))
        values[order] = self.tree.log10(different[order])
        found[new] = values[coded.indices.to_numpy()]
        place = self._place(different)
        self.codes[place], self.values[place] = different, values
        return found


def parts(tree: DataFrame, most: int = 4_000_000) -> list[tuple[int, int]]:
    """Ranges of contexts, each with about ``most`` rows of the stored ``tree`` or fewer; one range if the tree is small."""
    n = ceil(tree.count() / most) or 1
    cuts = sorted({int(c) for c in tree.approxQuantile("gram", [k / n for k in range(1, n)], 0.1 / n)} - {0}) if n > 1 else []
    return list(zip([0, *cuts], [*cuts, 1 << 8 * (DEPTH + 1)]))


def load(tree: DataFrame, low: int, high: int) -> TreePart:
    """The part of a stored ``tree`` for one range of :func:`parts`: its own rows, and the contexts that ``low`` ends with."""
    shared = F.lit(False)
    for level, mask in enumerate(MASKS):
        shared = shared | ((F.col("level") == level) & (F.col("gram").bitwiseAND(F.lit(mask)) == low & mask))
    held = tree.where(((F.col("gram") >= low) & (F.col("gram") < high)) | shared).toArrow().sort_by("gram")
    level, gram, whole, p = (held.column(c).to_numpy() for c in ("level", "gram", "whole", "p"))
    pick = lambda chosen: (gram[chosen], p[chosen].astype(np.float32))
    return TreePart(low, high, *([pick((level == k) & (whole == w)) for k in range(DEPTH + 1)] for w in (True, False)))
