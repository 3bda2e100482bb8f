"""Source mixing, periodic runs and tokenizer alignment on small made-up tables, against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from made_up import ODD, made_up, table
from pyspark.sql import functions as F

from staywatch.llm import repeated_runs, source_mix, token_alignment, token_store


def filled(sizes: dict, weights: tuple, repeats: int) -> dict:
    """Targets by sharing again and again what sources at their limit leave over."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, full, rest = {}, set(), float(sum(sizes.values()))
    while True:
        share = {s: rest * weight[s] / sum(weight[o] for o in names if o not in full) for s in names if s not in full}
        over = [s for s in share if share[s] > repeats * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = repeats * sizes[s]
            rest -= target[s]
            full.add(s)


def test_targets_stop_at_their_limit_and_reshare_the_excess(spark):
    rng = random.Random(1)
    for _ in range(8):
        sizes = {s: rng.choice([1, 3, 10, 200, 5000]) * rng.randint(1, 9) for s in ["a", "B", "é", "z", "", "a b", None][: rng.randint(1, 7)]}
        rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
        got = {r.source: r.target for r in source_mix.source_targets(rows, (5, 2, 1), 3).collect()}
        assert got == pytest.approx(filled(sizes, (5, 2, 1), 3))


def test_every_key_permutes_all_indices(spark):
    for n in (1, 2, 7, 64, 1000):
        rows = spark.range(3 * n).selectExpr("id div 3 as id", "id % 3 as key")
        moved = rows.select("key", "id", source_mix.shuffled(F.col("id"), F.lit(n), F.col("key")).alias("to"))
        assert moved.where(f"to between 0 and {n - 1}").groupBy("key").agg(F.count_distinct("to").alias("n")).where(f"n = {n}").count() == 3
    assert moved.where("id = to").count() < 30


def mixed(spark, docs, block):
    sizes = source_mix.measured(docs)
    targets = source_mix.source_targets(sizes, (5, 2, 1), 3)
    return sizes, targets, source_mix.mix_sources(sizes, targets, block, shard_blocks=20)


def test_mix_meets_its_targets_and_repeats_evenly(spark):
    texts = [made_up(k, 1 + k * 7 % 90) for k in range(120)]
    docs = table(spark, texts, "s").withColumn("source", F.element_at(F.array(*map(F.lit, "aabbbbbc")), (F.col("doc_id") % 8 + 1).cast("int")))
    docs = docs.union(docs.where("doc_id < 4")).union(table(spark, ODD, None))
    sizes, targets, mix = mixed(spark, docs, 16)
    rows = source_mix.taken_words(sizes, targets, mix).collect()
    assert len(rows) == docs.count()
    by_source = Counter()
    for r in rows:
        assert r.taken <= 3 * r.size
        by_source[r.target] += r.taken
    assert all(int(target) == taken for target, taken in by_source.items())
    again = source_mix.taken_words(*mixed(spark, docs.repartition(5), 16)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))
    # the texts of the slots hold just these words, in blocks of 16, dealt over the shards
    slots = source_mix.mixed_texts(docs, mix).collect()
    want = Counter()
    words = {r.row: (r.text or "").encode().split() for r in docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").collect()}
    for r in mix.collect():
        want.update(words[r.mark][r.offset : r.offset + r.n_words])
    assert sum((Counter(s.text.encode().split()) for s in slots), Counter()) == want
    assert Counter(len(s.text.split(" ")) for s in slots)[16] > 0.9 * len(slots) and len({s.shard for s in slots}) > 5


def test_mix_of_an_empty_table_is_empty(spark):
    for texts in ([], [None, ""]):
        sizes, targets, mix = mixed(spark, table(spark, texts), 16)
        assert mix.count() == 0 and source_mix.taken_words(sizes, targets, mix).where("taken = 0").count() == len(texts)


def plain_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repeating(rng: random.Random, most: int) -> list[str]:
    """Words of a small vocabulary in which some stretches were copied on."""
    words = [rng.choice("abcdefghij"[: rng.choice([1, 2, 3, 10])]) for _ in range(rng.randint(0, most))]
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randint(0, len(words)), rng.randint(1, 40)
        for k in range(max(start, period), min(len(words), start + rng.randint(0, 150))):
            words[k] = words[k - period]
    return words


def test_runs_equal_those_of_all_periods(spark):
    rng = random.Random(2)
    texts = [" ".join(repeating(rng, 200)) for _ in range(400)] + [" ".join(["one two three"] * 3000)] + ODD
    for text, row in zip(texts, repeated_runs.repeated_runs(table(spark, texts)).orderBy("doc_id").collect(), strict=True):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 6000 else [(0, 9000, 3)]
        assert [tuple(r) for r in row.runs] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_merged_ends_don_t_depend_on_the_pieces():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randint(1, 60)
        a, b = (sorted({n, *rng.sample(range(1, n + 1), rng.randint(0, n))}) for _ in range(2))
        spans = lambda ends: list(zip([0, *ends], ends))
        links = [(i, j) for i, (s, e) in enumerate(spans(a)) for j, (t, f) in enumerate(spans(b)) if s < f and t < e]
        shared = [(a.index(e), b.index(e)) for e in sorted(set(a) & set(b))]
        for piece in (1, 2, 5, 128):
            got = token_alignment.merge_ends(np.array(a), np.array(b), piece)
            assert list(map(tuple, got.links.tolist())) == links and list(map(tuple, got.shared.tolist())) == shared
            assert got.group.tolist() == [sum(a[x] <= max(spans(a)[i][0], spans(b)[j][0]) for x, _ in shared) for i, j in links]


def test_alignment_equals_plain_comparison_of_all_tokens(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(token_store.default_tokenizer())
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=token_alignment.default_pieces())
    rng = random.Random(4)
    parts = [" ", " ", "  ", "    ", "\n", "\t", "a", "the", " of", "ß", "日本", "9", "½", "!!", "🎉", "<s>", "<0x41>", "<|endoftext|>", "\0", "▁", "ing", " ि"]
    texts = ["".join(rng.choice(parts[: rng.choice([19, 22])]) for _ in range(rng.randint(0, 30))) for _ in range(300)] + ODD
    _, spelled = token_alignment.byte_vocabulary(token_store.default_tokenizer())
    want, counts = [], Counter()
    for text in texts:
        a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(b_bytes) != f" {text}".encode():
            a, b, b_bytes = [], [], []
        ends_a, ends_b = (np.cumsum([0, *map(len, x)]).tolist() for x in ([spelled[i] for i in a], b_bytes))
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]]
        counts.update(links)
        groups, both = [], sorted(set(ends_a) & set(ends_b))
        for s, e in zip(both, both[1:]):
            groups.append("|".join(",".join(str(i) for i, end in zip(ids, ends[1:]) if s < end <= e) for ids, ends in ((a, ends_a), (b, ends_b))))
        want.append((len(a), len(b), links, ";".join(groups)))
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    assert sum(n_a > 0 for n_a, *_ in want) > 200 and sum(bool(t) and not w[0] for t, w in zip(texts, want)) > 10
    for common in (500_000, 40):
        rows = token_alignment.align_tokens(table(spark, texts), common=common).orderBy("doc_id").collect()
        for (n_a, n_b, links, groups), r in zip(want, rows, strict=True):
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, groups.count("|"), len(links), groups)
            assert (r.n_best, r.count_sum) == (sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
    assert token_alignment.align_tokens(table(spark, [])).count() == 0


def test_stored_ids_take_as_few_bytes_as_the_vocabulary_needs(spark):
    row = token_alignment.encode_both(table(spark, ["one two three"]), token_store.default_tokenizer(), token_alignment.default_pieces()).first()
    counted = token_alignment.align_tokens(table(spark, ["one two three"])).first()
    assert (len(row.a), len(row.b)) == (2 * counted.n_a, 2 * counted.n_b)
