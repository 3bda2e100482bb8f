"""Near-duplicate groups by SimHash fingerprints and a self-join of binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywatch.llm.corpus import saved, texts
from staywatch.llm.graph import components

BITS = 64
BLOCK = 1 << 16
"""Shingle hashes, and pairs of trie nodes, that are looked at in one numpy step."""


def fingerprint(text: str, shingle: int = 4) -> int:
    """Unsigned 64-bit SimHash of a text.

    Words are runs of other characters than blanks, A-Z lower-cased; a shingle is
    ``shingle`` words joined by blanks, repeats included. A bit is set if over half
    of the shingles' XXH64 (seed 42) have it. A text of fewer words is one shingle,
    a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle + 1].tolist()
    ends = ends[shingle - 1 :].tolist()
    digest, set_in = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for k in range(0, len(starts), BLOCK):
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[k : k + BLOCK], ends[k : k + BLOCK])])
        set_in += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_in * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return texts(docs).mapInArrow(run, schema)


def _tries(group: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, ...]:
    """Path-compressed binary tries, one for each run of equal ``group``, over sorted distinct bits.

    Returns for every node its first and last leaf, the mask of bits below its
    branch (0: a leaf), its two children, and the nodes that are roots.
    """
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    lo, hi = first, np.append(first[1:], len(bits)) - 1
    roots, made, parts = np.arange(len(lo)), len(lo), []
    while len(lo):
        below = bits[lo] ^ bits[hi]
        for shift in (1, 2, 4, 8, 16, 32):
            below |= below >> np.uint64(shift)
        top, inner = below ^ (below >> np.uint64(1)), below > 0
        left, right = np.full(len(lo), -1), np.full(len(lo), -1)
        a, b, t = lo[inner], hi[inner], top[inner]
        while (a < b).any():  # the first leaf with the branching bit
            mid = (a + b) // 2
            has = (bits[mid] & t) != 0
            a, b = np.where(has, a, np.minimum(mid + 1, b)), np.where(has, mid, b)
        left[inner] = made + np.arange(len(a))
        right[inner] = made + len(a) + np.arange(len(a))
        parts.append((lo, hi, below, left, right))
        made += 2 * len(a)
        lo, hi = np.concatenate((lo[inner], a)), np.concatenate((a - 1, hi[inner]))
    return *(np.concatenate(x) for x in zip(*parts)), roots


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a`` and ``b`` in place; every element is labelled with its set's least one."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(label, shorter := label[label]):
            label[:] = shorter


def linked(group: np.ndarray, bits: np.ndarray, distance: int) -> np.ndarray:
    """Label rows of a group that are linked by chains of at most ``distance`` differing bits.

    ``group`` and ``bits`` must be sorted together, without repeats. Two trie nodes
    are followed together: the bits in which their common known prefixes differ are
    counted, and a pair beyond ``distance`` is dropped with all below it. A pair
    whose leaves are one set already is dropped too, so a dense group of near
    copies costs far less than its number of pairs.
    """
    label = np.arange(len(bits))
    if len(bits) < 2:
        return label
    lo, hi, below, left, right, roots = _tries(group, bits)
    run_end = np.arange(len(bits))
    todo = [(roots, roots)]
    while todo:
        a, b = todo.pop()
        if len(a) > BLOCK:
            todo.append((a[BLOCK:], b[BLOCK:]))
            a, b = a[:BLOCK], b[:BLOCK]
        own = a == b
        inner = a[own & (below[a] > 0)]
        a, b = a[~own], b[~own]
        differ = np.bitwise_count((bits[lo[a]] ^ bits[lo[b]]) & ~(below[a] | below[b]))
        one_set = (run_end[lo[a]] >= hi[a]) & (run_end[lo[b]] >= hi[b]) & (label[lo[a]] == label[lo[b]])
        a, b = (x[(differ <= distance) & ~one_set] for x in (a, b))
        leaves = (below[a] | below[b]) == 0
        if leaves.any():
            _merge(label, lo[a[leaves]], lo[b[leaves]])
            ends = np.flatnonzero(np.append(label[1:] != label[:-1], True))
            run_end = ends[np.searchsorted(ends, np.arange(len(bits)))]
        a, b = a[~leaves], b[~leaves]
        swap = below[a] < below[b]  # split the node that branches at the higher bit
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        across = np.concatenate((left[a], right[a], left[inner])), np.concatenate((b, b, right[inner]))
        if len(across[0]):
            todo.append(across)
        if len(inner):  # the nodes' own subtrees first: what they link need not be compared again
            below_inner = np.concatenate((left[inner], right[inner]))
            todo.append((below_inner, below_inner))
    return label


def _trie_keys(count: int, distance: int, bucket: int = 1024) -> list[int]:
    """Masks of bits, one of which any two linked fingerprints have in common.

    The bits are cut into blocks; ``distance`` differing bits leave all but that many
    blocks equal. More blocks give longer masks and so smaller tries.
    """
    blocks = distance + 1
    while count / 2 ** (BITS * (blocks - distance) / blocks) > bucket and blocks < distance + 4:
        blocks += 1
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    spans = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [sum(kept) for kept in combinations(spans, blocks - distance)]


def trie_links(classes: DataFrame, distance: int = 4, most: int = 50_000, rows_a_task: int = 200_000) -> DataFrame:
    """Links ``(u, v)`` that join the ``node`` values of near fingerprints.

    ``classes`` holds distinct ``fingerprint`` values with a ``node`` each. The top of
    the trie is dealt out by Spark: fingerprints that agree on one of the masks of
    :func:`_trie_keys` share a trie, and a task walks its tries. A trie of over ``most``
    fingerprints is split into pairs of parts, all of which are walked. Only links
    that join sets are returned, fewer than there are fingerprints in a task.
    """
    count = classes.count()
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in _trie_keys(count, distance)]
    keyed = classes.select("node", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("prefix"))
        for k, m in enumerate(masks)])).alias("trie")).select("node", "fingerprint", "trie.*")
    large = keyed.groupBy("mask", "prefix").count().where(F.col("count") > most)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / most).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (
        keyed.join(large, ["mask", "prefix"], "left")
        .select("mask", "prefix", "node", "fingerprint", parts.alias("parts"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.xxhash64("mask", "prefix", F.least("own", "other"), F.greatest("own", "other")).alias("trie"), "node", "fingerprint")
    )
    tasks = max(classes.sparkSession.sparkContext.defaultParallelism, ceil(count * len(masks) / rows_a_task))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [[b.column(k).to_numpy() for k in range(3)] for b in batches if b.num_rows]
        if not got:
            return
        trie, node, bits = (np.concatenate(x) for x in zip(*got))
        bits = bits.astype(np.int64).view(np.uint64)
        order = np.lexsort((bits, trie))
        trie, node, bits = trie[order], node[order], bits[order]
        label = linked(trie, bits, distance)
        moved = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[label[moved]])], ["u", "v"])

    kind = classes.schema["node"].dataType
    schema = T.StructType([T.StructField("u", kind), T.StructField("v", kind)])
    return dealt.repartition(tasks, "trie").mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked by chains of few differing bits.

    Returns a row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the least ``doc_id`` that can be reached. Texts without words
    have fingerprint 0 and form a group; rows with a null id have no component unless a
    copy has an id. Equal fingerprints are one node, so any number of copies adds one.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")
    found = components(trie_links(classes.where("node is not null"), distance))
    named = classes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
