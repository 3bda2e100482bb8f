"""Periodic runs of words: stretches that repeat themselves at least once, such as a looping text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from staywatch.llm.chunks import in_groups
from staywatch.llm.corpus import texts


def _block_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, a 64-bit hash of that many words from every position on."""
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes, size = [mixed ^ (mixed >> np.uint64(29))], 1
    while 2 * size <= min(longest, len(words)):
        shorter = hashes[-1]
        mixed = shorter[:-size] * np.uint64(0xBF58476D1CE4E5B9) + shorter[size:]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        hashes.append(mixed ^ (mixed >> np.uint64(30)))
        size *= 2
    return hashes


def _equal_words(hashes: list[np.ndarray], x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``x`` and ``y`` (after ``x``) on are equal: forwards, or backwards from the words before them."""
    found = np.zeros(len(x), np.int64)
    for k in range(len(hashes) - 1, -1, -1):
        size = 1 << k
        while True:  # the longest block may fit more than once
            a, b = (x + found, y + found) if step > 0 else (x - found - size, y - found - size)
            inside = (a >= 0) & (b < len(hashes[k]))
            same = inside & (hashes[k][np.where(inside, a, 0)] == hashes[k][np.where(inside, b, 0)])
            found += same * size
            if k < len(hashes) - 1 or not same.any():
                break
    return found


def find_runs(words: np.ndarray, longest: int, least: int = 12) -> np.ndarray:
    """Rows ``start, end, period`` of all runs in ``words`` (integers), by start and period.

    A run is a stretch with smallest period ``period`` and at least ``max(least, 2 * period)`` words that no
    neighbouring word extends. ``longest`` bounds the length of a run; ``least`` must be 12 or more.

    A completed block of ``L`` words, ``L`` a power of two, is a catcher for periods from ``2 * L`` to ``4 * L - 1``:
    it is compared with the last ``L`` words after each word that is appended at such a distance. A match
    is part of a square once the equal stretch around it reaches a period's length. Matches at one distance
    on neighbouring blocks belong to one run, so only the first is followed. All words are appended at once:
    the comparisons of a level are made side by side, two or fewer a word and level (seven a block on the lowest).
    """
    hashes = _block_hashes(words, longest)
    found = [np.zeros((0, 3), np.int64)]
    for k in range(1, len(hashes)):
        size = 1 << k
        low, high = (1 if k == 1 else 2 * size), 4 * size
        caught = hashes[k][: max(0, len(hashes[k]) - low) : size]
        if 2 * low > longest or not len(caught):
            break
        ahead = np.concatenate((hashes[k][low:], np.zeros(high, np.uint64)))
        rows = max(1, (1 << 22) // (high - low))
        for a in range(0, len(caught), rows):
            first = max(0, a - 1)  # with the block before, to see which matches go on
            part = caught[first : a + rows]
            match = sliding_window_view(ahead[first * size :], high - low)[::size][: len(part)] == part[:, None]
            new = match.copy()
            new[1:] &= ~match[:-1]
            block, period = np.nonzero(new[a - first :])
            x, period = (block + a) * size, period + low
            inside = x + period < len(hashes[k])
            x, period = x[inside], period[inside]
            start = x - _equal_words(hashes, x, x + period, -1)
            end = x + period + _equal_words(hashes, x, x + period, 1)
            run = end - start >= np.maximum(least, 2 * period)
            found.append(np.stack((start[run], end[run], period[run]), axis=1))
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    # multiples of a run's period give the same stretch
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id``, ``runs`` (``start, length, period`` in words, by start and period) and ``collapsed`` for every row of ``docs``.

    ``collapsed`` holds the text's words joined by blanks, without those that a run repeats: of each run only the
    first period stays. A null or empty text has no runs and collapses to an empty one.
    """
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    arrow = pa.struct([(name, pa.int64()) for name in run.names])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, held in in_groups(batches):
            yield rows(part.column("doc_id"), [text.encode("utf-8", "replace").split() for text in held])

    def rows(names: pa.Array, held: list[list[bytes]]) -> pa.RecordBatch:
        size = np.array([len(words) for words in held])
        flat = pa.array([word for words in held for word in [*words, None]], pa.binary()).dictionary_encode()
        code = flat.indices.fill_null(0).to_numpy().astype(np.int64)
        bounds = np.concatenate(([0], np.cumsum(size + 1)))
        code[bounds[1:] - 1] = len(flat.dictionary) + np.arange(len(held))  # what ends a text equals no word
        runs = find_runs(code, int(size.max()), least)
        of = np.searchsorted(bounds, runs[:, 0], "right") - 1
        cuts = np.searchsorted(of, np.arange(len(held) + 1))
        edges = np.zeros(len(code) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 1], -1)
        repeated = np.cumsum(edges) > 0
        collapsed = []
        for k, words in enumerate(held):
            if cuts[k] < cuts[k + 1]:
                words = [words[i] for i in np.flatnonzero(~repeated[bounds[k] : bounds[k + 1] - 1]).tolist()]
            collapsed.append(b" ".join(words))
        start = runs[:, 0] - bounds[of]
        found = pa.StructArray.from_arrays([pa.array(v) for v in (start, runs[:, 1] - runs[:, 0], runs[:, 2])], fields=list(arrow))
        return pa.RecordBatch.from_arrays(
            [names, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), found), pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "collapsed"])

    return texts(docs).mapInArrow(search, T.StructType([
        docs.schema["doc_id"], T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())]))
