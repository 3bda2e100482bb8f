"""Encoding texts piece by piece, so that a word seen before costs one look-up."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = r"[\p{Z}\t-\r\x1c-\x1f\x85]"


class ChunkEncoder:
    """Turns texts into ids, looking up parts that were seen before.

    ``encode`` takes different parts and returns them in an order of its choice, their ids
    (unsigned 32-bit) one after another, and the number of ids of each. It must be a word-wise
    byte-pair encoder, whose pieces hold white space only at their start or throughout: a blank
    beside any other character then starts a piece, so texts can be cut there. A text in
    which a blank stands between white space isn't cut.

    When over ``keep`` parts are remembered, those that were used last stay, half of them at most. Forgetting changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[list[str], np.ndarray, np.ndarray]], keep: int = 600_000):
        self.encode, self.keep = encode, keep
        self.parts, self.ids, self.used, self.calls = pa.array([], pa.large_string()), pa.array([], pa.large_binary()), np.zeros(0, np.int64), 0

    def _learn(self, parts: pa.Array) -> pa.Array:
        """Packed ids of each part."""
        if len(self.parts) > self.keep:
            kept = pa.array(self.used > np.sort(self.used)[-(self.keep // 2) - 1])
            self.parts, self.ids, self.used = self.parts.filter(kept), self.ids.filter(kept), self.used[kept.to_numpy(zero_copy_only=False)]
        place = pc.index_in(parts, self.parts)
        missing = parts.filter(place.is_null())
        if len(missing):
            order, ids, sizes = self.encode(strings(missing.unique()))
            order, ends = pa.array(order, pa.large_string()), np.concatenate(([0], 4 * np.cumsum(sizes, dtype=np.int64)))
            packed = pa.Array.from_buffers(pa.large_binary(), len(order), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(ids))])
            place = pc.replace_with_mask(place, place.is_null(), pc.add(pc.index_in(missing, order), pa.scalar(len(self.parts), pa.int32())))
            self.parts, self.ids = pa.concat_arrays([self.parts, order]), pa.concat_arrays([self.ids, packed])
            self.used = np.append(self.used, np.zeros(len(order), np.int64))
        self.calls += 1
        self.used[place.to_numpy()] = self.calls
        return self.ids.take(place)

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        held = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(held, f"{SPACE} {SPACE}")
        cut = pc.split_pattern(pc.if_else(whole, "", held), " ")
        parts, bounds = cut.flatten(), cut.offsets.to_numpy()
        # the first part of a text has no blank before it, all others have one
        heads = pc.if_else(whole, held, parts.take(pa.array(bounds[:-1])))
        first = np.zeros(len(parts), bool)
        first[bounds[:-1]] = True
        coded = pc.if_else(pa.array(first), pa.scalar(None, pa.large_string()), parts).dictionary_encode()
        words = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), coded.dictionary, pa.scalar(" ", pa.large_string()))
        code = coded.indices.fill_null(0).to_numpy().astype(np.int64)
        code[bounds[:-1]] = len(words) + np.arange(len(texts))
        found = self._learn(pa.concat_arrays([words, heads])).take(pa.array(code))
        _, ends, ids = found.buffers()
        ids = np.frombuffer(ids or b"", "<u4")
        for a, b in pairwise((np.frombuffer(ends, np.int64)[bounds] // 4).tolist()):
            yield ids[a:b]


def strings(array: pa.Array) -> list[str]:
    """The values of an array of strings, many times as fast as ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def in_groups(batches: Iterable[pa.RecordBatch], chars: int = 2_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of ``batches`` of about ``chars`` characters, each with its ``text`` column as strings.

    What Arrow took for a slice and no longer needs goes back to the system before the next one: a worker lives on
    after its task, and would hold that memory while others need it.
    """
    for batch in batches:
        start, size, held = 0, 0, []
        for k, value in enumerate(batch.column("text")):
            held.append(value.as_py())
            size += len(held[-1])
            if size >= chars or k == batch.num_rows - 1:
                yield batch.slice(start, k + 1 - start), held
                start, size, held = k + 1, 0, []
                pa.default_memory_pool().release_unused()
