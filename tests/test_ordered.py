"""Chunked order-dependent helpers against brute force on small rows, including
hot keys that span many chunks and equal order values."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from staywatch.operators import ordered


def test_prefix_max_before_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for key in ["hot", "cold"]:
        n = 400 if key == "hot" else 12
        for _ in range(n):
            rows.append((key, rng.randint(0, 5_000), rng.randint(-50, 50)))
    rows.append(("single", 3, 1))
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = ordered.prefix_max_before(df, ["k"], "o", "v", "best", width=97).collect()
    for r in got:
        earlier = [v for k, o, v in rows if k == r.k and o < r.o]
        assert r.best == (max(earlier) if earlier else None)
    assert len(got) == len(rows)


def test_gap_sessions_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    rows = []
    for key in ["hot", "b"]:
        t = 0
        for _ in range(300 if key == "hot" else 20):
            t += rng.choice([0, 1, 60, 299, 300, 301, 900, 5_000])
            rows.append((key, base + dt.timedelta(seconds=t), rng.randint(0, 9)))
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int")
    got = ordered.gap_sessions(df, ["k"], "ts", 300, {"total": F.col("v").cast("bigint")}).collect()
    want = []
    for key in ["hot", "b"]:
        mine = sorted((ts, v) for k, ts, v in rows if k == key)
        start, last, n, tot = mine[0][0], mine[0][0], 0, 0
        for ts, v in mine:
            if (ts - last).total_seconds() > 300:
                want.append((key, start.timestamp(), last.timestamp(), n, tot))
                start, n, tot = ts, 0, 0
            last, n, tot = ts, n + 1, tot + v
        want.append((key, start.timestamp(), last.timestamp(), n, tot))
    have = sorted((r.k, r.session_start.timestamp(), r.last_ts.timestamp(), r.rows, r.total) for r in got)
    assert have == sorted(want)


def test_consumer_lag_with_small_chunks_matches_brute_force(spark):
    from staywatch.operators import offsets

    rng = random.Random(11)
    stored = sorted({rng.randint(100, 400) for _ in range(150)})
    log = spark.createDataFrame([("t", 0, o) for o in stored] + [("t", 0, stored[3])], "topic string, partition int, offset long")
    positions = [120, 200, 201, 399, 500, 50]
    commits = spark.createDataFrame(
        [(f"g{i}", "t", 0, p) for i, p in enumerate(positions)] + [("gx", "u", 1, 7)],
        "group_id string, topic string, partition int, next_offset long",
    )
    got = {r.group_id: (r.log_end, r.messages_behind) for r in offsets.consumer_lag(commits, log, chunk=4).collect()}
    for i, p in enumerate(positions):
        assert got[f"g{i}"] == (stored[-1] + 1, sum(1 for o in stored if o >= p))
    assert got["gx"] == (None, 0)


def test_retries_in_dense_bursts_and_late_rows(spark):
    from staywatch.operators import log_health

    base = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    rows = []
    offset = 0
    # A dense burst of identical made-up messages, then a message whose previous
    # copy is far away in time but which has a near copy further back in offset order.
    for i in range(40):
        offset += 1
        rows.append((offset, base + dt.timedelta(milliseconds=10 * i), b"a,female,1"))
    rows.append((100, base + dt.timedelta(seconds=1), b"b,male,2"))
    rows.append((101, base + dt.timedelta(seconds=60), b"b,male,2"))
    rows.append((102, base + dt.timedelta(seconds=2), b"b,male,2"))
    df = spark.createDataFrame(
        [("t", 0, o, ts, 0, bytearray(b"\x00\x00\x00\x00"), bytearray(v)) for o, ts, v in rows],
        "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary",
    )
    got = {r.offset: (r.original_offset, r.gap_us) for r in log_health.retry_duplicates(df).collect()}
    want = {}
    for o, ts, v in rows:
        earlier = [(o2, ts2) for o2, ts2, v2 in rows if v2 == v and o2 < o and abs((ts - ts2).total_seconds()) <= 2]
        if earlier:
            o2, ts2 = max(earlier)
            want[o] = (o2, int((ts - ts2).total_seconds() * 1_000_000))
    assert got == want and got[102] == (100, 1_000_000)


def test_partition_coverage_edges(spark):
    from staywatch.operators import log_health

    log = spark.createDataFrame(
        [("a", 0, 1), ("a", 0, 2), ("a", 3, 1), ("a", -1, 1), ("a", 7, 1), ("undeclared", 2, 1)],
        "topic string, partition int, offset long",
    )
    catalog = spark.createDataFrame([("a", 4), ("empty", 2)], "topic string, partitions int")
    got = {r.topic: (r.declared, r.seen, r.out_of_range, r.empty)
           for r in log_health.partition_coverage(log, catalog).collect()}
    assert got == {"a": (4, 4, 2, 2), "empty": (2, 0, 0, 2), "undeclared": (None, 1, None, None)}


def test_retries_of_producers_with_different_clocks(spark):
    from staywatch.operators import log_health

    rng, base = random.Random(7), dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    # Made-up identical messages whose times jump between three clocks, in offset order.
    rows = [(k, base + dt.timedelta(milliseconds=100 * k + rng.choice([0, 1900, 9000]) + rng.randint(0, 1500)), rng.choice([b"a,female,1", b"b,male,2"])) for k in range(300)]
    df = spark.createDataFrame(
        [("t", 0, o, ts, 0, bytearray(b"\0\0\0\0"), bytearray(v)) for o, ts, v in rows],
        "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary")
    got = {r.offset: (r.original_offset, r.gap_us) for r in log_health.retry_duplicates(df).collect()}
    want = {}
    for o, ts, v in rows:
        near = [(p, ts - t) for p, t, w in rows if w == v and p < o and abs(ts - t) <= dt.timedelta(seconds=2)]
        if near:
            want[o] = (max(near)[0], max(near)[1] // dt.timedelta(microseconds=1))
    assert got == want and len(want) > 200


def test_running_totals_and_percentiles_match_brute_force(spark):
    rng = random.Random(9)
    rows = [(rng.choice("ab"), rng.randrange(-50, 50), rng.choice([1, -3, 7, 10**9, -(2**40), 2**40 + rng.randrange(9000)])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    for width in (1, 7, 1000):
        got = ordered.running_total(df, ["k"], "at", "v", "total", width).collect()
        assert sorted(map(tuple, got)) == sorted((k, at, v, sum(w for j, b, w in rows if j == k and b <= at)) for k, at, v in rows)
    for percent in (1, 50, 95, 100):
        got = {r.k: r.p for r in ordered.exact_percentile(df, ["k"], "v", percent, "p").collect()}
        for key in "ab":
            values = sorted(v for k, _, v in rows if k == key)
            assert got[key] == values[-(-len(values) * percent // 100) - 1]


def test_retries_across_spans_match_brute_force(spark):
    from staywatch.operators import log_health

    rng = random.Random(4)
    base = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    # made-up messages around the ends of the spans in which retries are looked for
    rows = [(k, 128_000 * rng.randrange(1, 4) + rng.randrange(-4_000, 4_000), rng.choice("abc")) for k in range(150)]
    df = spark.createDataFrame(
        [("t", 0, o, base + dt.timedelta(milliseconds=ms), 0, bytearray(b"k"), bytearray(v.encode())) for o, ms, v in rows],
        "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary",
    )
    want = {}
    for o, ms, v in rows:
        near = [(p, ms - t) for p, t, w in rows if p < o and w == v and abs(ms - t) <= 2_000]
        if near:
            want[o] = (max(near)[0], max(near)[1] * 1_000)
    got = {r.offset: (r.original_offset, r.gap_us) for r in log_health.retry_duplicates(df).collect()}
    assert want and got == want


def test_slide_windows_match_brute_force(spark):
    from staywatch.operators import windows

    rng = random.Random(6)
    slides = {(n, 10 * rng.randrange(-30, 60)): rng.choice([None, -5, 0, 7]) for n in ("a", None) for _ in range(25)}
    df = spark.createDataFrame([(n, s, v) for (n, s), v in slides.items()], "name string, start long, part long")
    got = {(r.name, int(r.end)): r.total for r in windows.slide_windows(df, 40, 10).selectExpr("name", "unix_seconds(window_end) as end", "total").collect()}
    want = {}
    for n, s in slides:
        for end in range(s + 10, s + 50, 10):
            held = [v for (m, t), v in slides.items() if m == n and end - 40 <= t < end and v is not None]
            want[n, end] = sum(held) if held else None
    assert got == want
