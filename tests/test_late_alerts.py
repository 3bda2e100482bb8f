"""Alert latency against a plain computation, empty traffic plans, and daily reruns without rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from staywatch.operators import generate, windows
from staywatch.sinks import files

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def _at(second):
    return START + dt.timedelta(seconds=second)


def test_alert_latency_equals_plain_computation(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        ts = rng.randrange(0, 6000)
        rows.append((_at(ts), _at(ts + rng.choice([0, 1, 30, 2000])), rng.choice("ab"), rng.choice([-5, 0, 40, 90])))
    frame = spark.createDataFrame(rows, "timestamp timestamp, landed_at timestamp, name string, stay_time int")
    got = {
        (r.delay_s, r.window_end.timestamp(), r.name): (r.total, r.full_total, r.emitted_at and r.emitted_at.timestamp(), r.latency_us)
        for r in windows.alert_latency(frame, frame, (0, 600), window_s=1200, slide_s=600).collect()
    }
    want = {}
    ends = {int(t.timestamp()) // 600 * 600 + k for t, *_ in rows for k in (600, 1200)}
    for delay in (0, 600):
        for end in ends:
            emitted = min((l.timestamp() for t, l, *_ in rows if t.timestamp() >= end + delay), default=None)
            sums = defaultdict(lambda: [0, 0])
            for t, landed, name, stay in rows:
                if end - 1200 <= t.timestamp() < end:
                    sums[name][1] += stay
                    sums[name][0] += stay if emitted and landed.timestamp() <= emitted else 0
            for name, (total, full) in sums.items():
                total = total if emitted else None
                if (total or 0) > 1080 or full > 1080:
                    want[delay, float(end), name] = (total, full, emitted, emitted and round((emitted - end) * 1e6))
    assert want and got == want


def test_empty_plans_make_no_rows(spark):
    plans = spark.createDataFrame(
        [(1, "t", 0, 3, 5, 1, 1, START), (2, "t", 3, 0, 5, 1, 1, START), (3, "t", 3, 3, 0, 1, 1, START), (4, "t", 1, 1, 2, 1, 1, START)],
        "plan_id bigint, topic string, partitions int, bursts int, burst_rows int, period_s int, seed bigint, start_at timestamp")
    assert [r.plan_id for r in generate.generate_sessions(plans).collect()] == [4, 4]


def test_rerun_without_rows_empties_that_day_only(spark, scratch_dir):
    path = f"{scratch_dir}/daily"
    rows = spark.createDataFrame([("a", 1)], "name string, total bigint").selectExpr("'x' as day", "*")
    files.replace_partition(rows, path, "day", "2025-03-03")
    files.replace_partition(rows, path, "day", "2025-03-04")
    files.replace_partition(rows.limit(0), path, "day", "2025-03-04")
    assert [str(r.day) for r in spark.read.parquet(path).collect()] == ["2025-03-03"]
