"""Alignment of two tokenizers' output over the same bytes.

``a`` is a byte-level BPE vocabulary of the tokenizers library, ``b`` a byte-pair model of the
sentencepiece library that puts a blank before every text. Where tokens of both end at the same byte,
the tokens up to there form a group; tokens of ``a`` and ``b`` whose bytes overlap are linked.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sized
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from staywatch.llm.byte_bpe import PATTERN
from staywatch.llm.chunks import in_groups
from staywatch.llm.corpus import add_counts, frequent, saved, texts
from staywatch.llm.token_store import byte_letters, default_tokenizer


def default_pieces() -> str:
    """Piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=1)
def byte_vocabulary(tokenizer: str) -> tuple[Encoding, list[bytes]]:
    """An encoder with the vocabulary file ``tokenizer``, in which ids rise with the order of merges, and the bytes of each id."""
    letters = byte_letters()
    with open(tokenizer, encoding="utf-8") as file:
        held = json.load(file)
    special = {token["id"] for token in held["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, entry)): k for entry, k in held["model"]["vocab"].items() if k not in special}
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        spelled[k] = token
    return Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), spelled


@lru_cache(maxsize=1)
def piece_vocabulary(model: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    """The piece model in the file ``model``, and the bytes of each id."""
    pieces = SentencePieceProcessor(model_file=model)
    return pieces, [bytes([int(p[3:5], 16)]) if pieces.is_byte(k) else p.replace("▁", " ").encode()
                    for k, p in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))]


def id_type(vocabulary: Sized) -> np.dtype:
    """The smallest unsigned integers, little-endian, that hold every id of a vocabulary."""
    return np.min_scalar_type(len(vocabulary) - 1).newbyteorder("<")


def encode_both(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """``doc_id`` and the ids ``a`` and ``b`` (binary, as :func:`id_type` says) of each text with a blank before it.

    Both are empty for a null or empty text, and where the pieces don't spell the text; byte-level tokens always do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (left, left_spelled), (right, spelled) = byte_vocabulary(tokenizer), piece_vocabulary(pieces)
        kinds = id_type(left_spelled), id_type(spelled)

        def both(text: str, b: list[int]) -> tuple[bytes, bytes]:
            text = f" {text}"
            if not b or b"".join(map(spelled.__getitem__, b)) != text.encode("utf-8", "replace"):
                return b"", b""
            return np.array(left.encode_ordinary(text), kinds[0]).tobytes(), np.array(b, kinds[1]).tobytes()

        for part, held in in_groups(batches, 500_000):
            pairs = map(both, held, right.encode(held, num_threads=1))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(x, pa.binary()) for x in zip(*pairs))], ["doc_id", "a", "b"])

    return texts(docs).mapInArrow(run, T.StructType([
        docs.schema["doc_id"], T.StructField("a", T.BinaryType()), T.StructField("b", T.BinaryType())]))


@dataclass(frozen=True)
class Merged:
    """Two rows of tokens merged by their ends."""

    links: np.ndarray
    """Places of the linked tokens, a row for each link, in text order."""
    group: np.ndarray
    """The group of each link, counted from 0."""
    shared: np.ndarray
    """Places of the tokens with which each group ends."""


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = 128) -> Merged:
    """Merge the ascending ends ``a`` and ``b`` of tokens that cover the same bytes.

    The merged order is cut into pieces of ``piece`` ends. Piece ``k`` starts where a path through both rows crosses the
    diagonal of ``k * piece`` steps, which a binary search finds, so no piece waits for another. Each piece
    emits the links it passes and numbers its own groups; running sums over the pieces make these numbers continue.
    """
    total = len(a) + len(b)
    diagonal = np.arange(0, total, piece)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        later = a[np.minimum(middle, len(a) - 1)] > b[np.clip(diagonal - middle - 1, 0, len(b) - 1)]
        low, high = np.where(open_ & ~later, middle + 1, low), np.where(open_ & later, middle, high)
    i, j = low.astype(np.int32), (diagonal - low).astype(np.int32)
    last = np.iinfo(np.int32).max  # nothing comes after the last end
    a, b = np.append(a, last).astype(np.int32), np.append(b, last).astype(np.int32)
    done = np.maximum(np.where(i > 0, a[i - 1], 0), np.where(j > 0, b[j - 1], 0))
    steps = min(piece, total)
    left = np.zeros((steps, len(i)), np.int32)
    linked, ends = np.zeros((steps, len(i)), bool), np.zeros((steps, len(i)), bool)
    for step in range(steps):
        x, y = a[i], b[j]
        end = np.minimum(x, y)
        left[step] = i
        np.greater(end, done, out=linked[step])
        np.equal(x, y, out=ends[step])
        first = (x <= y) & (x < last)
        i += first
        j += ~first & (y < last)
        done = end
    if total % piece and total > piece:  # the last piece has fewer ends
        linked[total % piece :, -1] = ends[total % piece :, -1] = False
    before = np.cumsum(ends.sum(axis=0)) - ends.sum(axis=0)
    group = np.cumsum(ends, axis=0, dtype=np.int32) - ends + before

    def places(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """In text order: the places in both rows, which add up to the number of the step; and the numbers of groups."""
        column, row = np.nonzero(chosen.T)
        i = left[row, column]
        return np.stack((i, diagonal[column] + row - i), axis=1), group[row, column]

    return Merged(*places(linked), places(ends)[0])


@dataclass(frozen=True)
class Aligned:
    """The alignment of a batch of texts."""

    a: np.ndarray
    b: np.ndarray
    merged: Merged
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    """Number of tokens before each text, and of all."""

    def link_codes(self) -> np.ndarray:
        """The ids of every link in one integer, that of ``b`` first."""
        return (self.b[self.merged.links[:, 1]] << 32) | self.a[self.merged.links[:, 0]]

    def per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of links and of groups before each text, and of all."""
        return np.searchsorted(self.merged.links[:, 0], self.a_cuts), np.searchsorted(self.merged.shared[:, 0], self.a_cuts)

    def listed(self) -> list[str]:
        """The groups of each text: ids of ``a``, a bar, ids of ``b``; groups are separated by semicolons."""
        shared = self.merged.shared
        last_a, last_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        last_a[shared[:, 0]], last_b[shared[:, 1]] = True, True
        starts_b = np.append(0, shared[:, 1] + 1)
        parts = np.empty(len(self.a) + len(self.b), object)
        parts[np.arange(len(self.a)) + starts_b[np.cumsum(last_a) - last_a]] = _numerals(",|", int(self.a.max(initial=0)))[self.a * 2 + last_a]
        parts[np.arange(len(self.b)) + shared[np.cumsum(last_b) - last_b, 0] + 1] = _numerals(",;", int(self.b.max(initial=0)))[self.b * 2 + last_b]
        cuts = (self.a_cuts + self.b_cuts).tolist()
        return ["".join(parts[x:y].tolist())[:-1] for x, y in zip(cuts, cuts[1:])]


@lru_cache(maxsize=8)
def _numerals(marks: str, most: int) -> np.ndarray:
    """Decimal numbers up to ``most``, each with either of two marks after it."""
    return np.array([f"{k}{mark}" for k in range(most + 1) for mark in marks], object)


def align(batch: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Aligned:
    """Align the ids in the columns ``a`` and ``b``, given the number of bytes of each id."""
    rows = []
    for name, kind in ("a", id_type(a_sizes)), ("b", id_type(b_sizes)):
        held = batch.column(name).to_pylist()
        rows += [np.frombuffer(b"".join(held), kind).astype(np.int64), np.cumsum([0, *(len(ids) // kind.itemsize for ids in held)])]
    a, a_cuts, b, b_cuts = rows
    return Aligned(a, b, merge_ends(np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])), a_cuts, b_cuts)


def _slices(batches: Iterator[pa.RecordBatch], most: int = 400_000) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with about ``most`` bytes of ids in ``a``, which bounds the memory that aligning them takes."""
    for batch in batches:
        sizes = np.array([len(x.as_buffer() or b"") for x in batch.column("a")], np.int64)
        of = (np.cumsum(sizes) - sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(x, y - x) for x, y in zip(cuts, cuts[1:]) if y > x)


def count_links(encoded: DataFrame, a_sizes: np.ndarray, b_sizes: np.ndarray, most: int = 1_000_000) -> DataFrame:
    """``code, n, best`` of every linked id pair: its number of links, and whether no other pair with its ``b`` id has more.

    Each task adds up what it links and hands its counts on whenever it holds over ``most`` pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _slices(batches):
            more, n = np.unique(align(batch, a_sizes, b_sizes).link_codes(), return_counts=True)
            codes, counts = add_counts(codes, counts, more, n)
            if len(codes) > most:
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])
                codes, counts = codes[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    counts = saved(encoded.select("a", "b").mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")), "link_counts")
    greatest = counts.groupBy(F.shiftright("code", 32).alias("b")).agg(F.max("n").alias("most"))
    return saved(counts.join(greatest, F.shiftright("code", 32) == F.col("b")).select("code", "n", (F.col("n") == F.col("most")).alias("best")), "links")


def align_tokens(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None, common: int = 500_000) -> DataFrame:
    """Align both tokenizers' ids for every row of ``docs``.

    Returns ``doc_id``; ``n_a, n_b, n_groups, n_links``; ``n_best``, links whose id pair is linked most often of all pairs
    with its ``b`` id (ties included); ``count_sum``, the sum over links of how often their pair is linked in all of ``docs``;
    and ``groups``, the ids of each group. A null or empty text, and one that a tokenizer changes, has no tokens.

    The ``common`` most frequent pairs are looked up in a table of that size, which every task gets, all others by a join.
    """
    spark = docs.sparkSession
    tokenizer, pieces = tokenizer or default_tokenizer(), pieces or default_pieces()
    a_sizes, b_sizes = (np.array([len(x) for x in spelled], np.int64) for _, spelled in (byte_vocabulary(tokenizer), piece_vocabulary(pieces)))
    encoded = saved(encode_both(docs, tokenizer, pieces).withColumn("row", F.monotonically_increasing_id()), "both_tokens")
    links = count_links(encoded, a_sizes, b_sizes)
    often = frequent(links, common).toArrow().sort_by("code")
    # a first row that no link has keeps the table from being empty
    table = spark.sparkContext.broadcast(tuple(np.append(none, often.column(name).to_numpy()) for name, none in (("code", -1), ("n", 0), ("best", False))))
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, best = table.value
        for batch in _slices(batches):
            aligned = align(batch, a_sizes, b_sizes)
            codes, (link_cuts, group_cuts) = aligned.link_codes(), aligned.per_text()
            place = np.searchsorted(known, codes, "right") - 1
            found = known[place] == codes
            total = lambda values: np.diff(np.append(0, np.cumsum(values))[link_cuts])
            sums = total(np.where(found, best[place], False)), total(np.where(found, times[place], 0))
            rare = np.flatnonzero(~found)
            columns = [np.diff(cuts) for cuts in (aligned.a_cuts, aligned.b_cuts, group_cuts, link_cuts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), *(pa.array(c.astype(np.int64)) for c in (*columns, *sums)), pa.array(aligned.listed(), pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, link_cuts), pa.int32()), pa.array(codes[rare]))],
                ["doc_id", "row", *counts, "groups", "rare"])

    schema = T.StructType([encoded.schema["doc_id"], T.StructField("row", T.LongType()), *(T.StructField(c, T.LongType()) for c in counts),
                           T.StructField("groups", T.StringType()), T.StructField("rare", T.ArrayType(T.LongType()))])
    aligned = encoded.mapInArrow(run, schema)
    if links.count() <= len(often):
        return aligned.drop("row", "rare")
    left = encoded.mapInArrow(run, schema).select("row", F.explode("rare").alias("code")).join(links, "code").groupBy("row").agg(
        F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more"))
    return aligned.join(left, "row", "left").select(
        "doc_id", *counts[:4], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups")
