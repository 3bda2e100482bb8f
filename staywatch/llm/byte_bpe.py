"""Byte-level BPE by a rank file, merging with a segment tree over byte positions."""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from staywatch.llm.chunks import ChunkEncoder, in_groups
from staywatch.llm.corpus import texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Cuts a text into the pieces that are merged separately."""

NONE = np.int64(1 << 62)
"""Greater than any rank: the pair isn't in the vocabulary."""

STEP_TEXTS = 1 << 15
"""Texts that are cut into pieces at a time."""

STEP_BYTES = 1 << 18
"""Bytes, filled up to the width, of the pieces that are merged at a time."""


class BytePairs:
    """Vocabulary of a rank file (lines of a base64 token and its rank), which must hold every single byte."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, filter(bytes.strip, lines))}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (self.ranks[token[:k]] << 32) | self.ranks[token[k:]]: rank
            for token, rank in self.ranks.items() for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def _ranked(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank of each pair, with its position below, so that the least value is the leftmost least rank."""
        key = (left << 32) | right
        found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[found] == key, self.merged[found] * width + at, NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of pieces of at most ``width`` bytes (a power of two), one merge in each per step.

        Row ``p`` of ``tree`` is the segment tree of piece ``p``: leaf ``width + i`` holds the
        ranked pair of the token at byte ``i`` and its live neighbour, node 1 the least of all.
        """
        at = np.arange(width)
        size = np.array([len(p) for p in pieces])[:, None]
        token = self.of_byte[np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)]
        token[at >= size] = -1
        after = np.where(at + 1 < size, at + 1, width)
        before = np.broadcast_to(at - 1, token.shape).copy()
        tree = np.full((len(pieces), 2 * width), NONE)
        tree[:, width:-1] = np.where(at[1:] < size, self._ranked(token[:, :-1], token[:, 1:], at[:-1], width), NONE)
        half = width // 2
        while half:
            tree[:, half : 2 * half] = np.minimum(tree[:, 2 * half : 4 * half : 2], tree[:, 2 * half + 1 : 4 * half : 2])
            half //= 2
        row = np.arange(len(pieces))
        while True:
            best = tree[row, 1]
            row, best = row[best < NONE], best[best < NONE]
            if not len(row):
                break
            left, new = best % width, best // width
            right = after[row, left]
            beyond, back = after[row, right], before[row, left]
            token[row, left], token[row, right], after[row, left] = new, -1, beyond
            has = beyond < width
            before[row[has], beyond[has]] = left[has]
            tree[row, width + right] = NONE
            tree[row, width + left] = NONE
            tree[row[has], width + left[has]] = self._ranked(new[has], token[row[has], beyond[has]], left[has], width)
            has = back >= 0
            tree[row[has], width + back[has]] = self._ranked(token[row[has], back[has]], new[has], back[has], width)
            rows, node = np.concatenate((row, row, row[has])), (width + np.concatenate((right, left, back[has]))) // 2
            while node[0]:
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                node //= 2
        live = token >= 0
        ids, ends = token[live].astype("<u4").tobytes(), np.cumsum(live.sum(axis=1) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed ids of each piece."""
        done, by_width = {"": b""}, defaultdict(list)
        for piece in pieces - {""}:
            raw = piece.encode("utf-8", "replace")
            if raw in self.ranks:
                done[piece] = self.ranks[raw].to_bytes(4, "little")
            else:
                by_width[1 << (len(raw) - 1).bit_length()].append((piece, raw))
        for width, found in by_width.items():
            step = max(1, STEP_BYTES // width)
            for k in range(0, len(found), step):
                part = found[k : k + step]
                done.update(zip([p for p, _ in part], self._merge([raw for _, raw in part], width)))
        return done

    def encode(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The texts in some order, their ids one after another, and the number of ids of each.

        Only some texts are in pieces at a time. Sorted texts share most of their pieces with their neighbours.
        """
        texts, packed, sizes = sorted(texts), [], []
        for k in range(0, len(texts), STEP_TEXTS):
            cut = [self.pattern.findall(text) for text in texts[k : k + STEP_TEXTS]]
            ids = self.encode_pieces(set().union(*cut))
            found = [b"".join(map(ids.__getitem__, pieces)) for pieces in cut]
            packed.append(b"".join(found))
            sizes += [len(f) // 4 for f in found]
        return texts, np.frombuffer(b"".join(packed), "<u4"), np.array(sizes, np.int64)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=4)
def byte_pairs(path: str, pattern: str = PATTERN) -> BytePairs:
    """The vocabulary at ``path``, loaded once in each worker."""
    return BytePairs(path, pattern)


def default_ranks() -> str:
    """Rank file for many languages in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(docs: DataFrame, ranks: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (binary: little-endian unsigned 32-bit) for every row of ``docs``.

    ``ranks`` is a file that every worker can open. An empty or null text has no ids.
    Memory follows the longest text; a run of letters without a break is merged as one piece.
    """
    ranks = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(byte_pairs(ranks, pattern).encode)
        for part, held in in_groups(batches):
            ids = pa.array([found.tobytes() for found in encoder(held)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return texts(docs).mapInArrow(run, T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())]))


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the bytes that ``ids`` stand for."""
    ranks = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = byte_pairs(ranks).decode
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                decoded = pa.array([None if (v := x.as_py()) is None else back(v) for x in part.column("ids")], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
