"""Versioned totals against sums over all messages known by a date, and how many archive files readers open."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staywatch.operators import archive_layout, versions
from staywatch.plans import archives
from staywatch.sources.tables import MESSAGE_LOG

START = dt.date(2025, 3, 3)
SCHEMA = "day date, name string, stay_time int, landed date"


def made_up_sessions(seed: int, n: int) -> list[tuple]:
    """Rows made up for the test: a hot user, stays that cancel out, and messages up to three days late."""
    rng = random.Random(seed)
    days = [rng.randrange(5) for _ in range(n)]
    return [(START + dt.timedelta(d), rng.choice(["hot", "hot", "b", "ü", ""]), rng.choice([0, 0, 5, -5, 2_000_000_000]),
             START + dt.timedelta(d + rng.choice([0, 0, 0, 1, 3]))) for d in days]


def known_by(rows: list[tuple], date: dt.date) -> dict:
    totals = defaultdict(int)
    for day, name, stay, landed in rows:
        if landed <= date:
            totals[day, name] += stay
    return dict(totals)


@pytest.mark.parametrize("steps", [[8], [1, 2, 8]])
def test_versions_give_every_past_report(spark, tmp_path, steps):
    rows, path = made_up_sessions(3, 120), str(tmp_path / "totals")
    added = 0
    for upto in steps:
        part = [r for r in rows if r[3] <= START + dt.timedelta(upto)]
        added += versions.add_landing_dates(spark.createDataFrame(part, SCHEMA), path)
    assert added == len({r[3] for r in rows})
    assert versions.add_landing_dates(spark.createDataFrame(rows, SCHEMA), path) == 0
    held = versions.read_versions(spark, path).collect()
    for k in range(-1, 9):
        date = START + dt.timedelta(k)
        live = [r for r in held if r.known_from <= date and (r.known_to is None or r.known_to > date)]
        assert {(r.day, r.name): r.total for r in live} == known_by(rows, date) and len(live) == len(known_by(rows, date))
    states = defaultdict(list)
    for r in sorted(held, key=lambda r: r.known_from):
        states[r.day, r.name].append(r.total)
    assert all(a != b for totals in states.values() for a, b in zip(totals, totals[1:]))
    date = START + dt.timedelta(2)
    got = versions.totals_as_known(versions.read_versions(spark, path), str(date)).collect()
    assert {(r.day, r.name): r.total for r in got} == known_by(rows, date)


def test_stopped_run_is_not_read_and_older_dates_are_refused(spark, tmp_path):
    path = str(tmp_path / "totals")
    assert versions.add_landing_dates(spark.createDataFrame([], SCHEMA), path) == 0
    assert versions.read_versions(spark, path).count() == 0
    later = spark.createDataFrame([(START, "a", 1, START + dt.timedelta(1))], SCHEMA)
    versions.add_landing_dates(later, path)
    # states that a stopped run left behind, without an entry among the dates
    spark.createDataFrame([("a", START, 99, START)], "name string, known_from date, total bigint, day date").write.partitionBy("day").parquet(
        f"{path}/states/run=run-stopped")
    assert [r.total for r in versions.read_versions(spark, path).collect()] == [1]
    with pytest.raises(ValueError, match="comes after"):
        versions.add_landing_dates(spark.createDataFrame([(START, "a", 1, START)], SCHEMA), path)


def opened(files, low, high):
    return sum(a is not None and a <= high and b >= low for a, b in files)


def test_archive_readers_open_few_files(spark, small):
    held = archives.archive_by_user_and_time_job(spark, small)
    log = spark.read.parquet(f"{small}/message_log.parquet")
    assert held.drop("name", "file").exceptAll(log.distinct()).isEmpty() and held.count() == log.distinct().count()
    stats = held.groupBy("file").agg(F.count("*").alias("n"), F.min("name").alias("a"), F.max("name").alias("b"),
                                     F.min("timestamp").alias("t"), F.max("timestamp").alias("u")).collect()
    total = sum(r.n for r in stats)
    assert len(stats) <= 256 and max(r.n for r in stats) <= math.ceil(total / 128)
    names = [r.name for r in held.select("name").where("name is not null").distinct().collect()]
    by_name = [opened([(r.a, r.b) for r in stats], n, n) for n in names]
    assert sum(by_name) / len(by_name) <= 48
    hour, end, per_hour = min(r.t for r in stats).replace(minute=0, second=0, microsecond=0), max(r.u for r in stats), []
    while hour <= end:
        per_hour.append(opened([(r.t, r.u) for r in stats], hour, hour + dt.timedelta(hours=1, microseconds=-1)))
        hour += dt.timedelta(hours=1)
    assert sum(per_hour) / len(per_hour) <= 48


def test_archive_of_few_or_equal_messages(spark, tmp_path):
    at = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    archive_layout.write_by_user_and_time(spark.createDataFrame([], MESSAGE_LOG), str(tmp_path / "empty"))
    assert spark.read.parquet(str(tmp_path / "empty")).count() == 0
    rows = [("t", 0, k, at, 0, None, value) for k in range(600) for value in [bytearray(b"hot,female,1") if k % 9 else None]]
    archive_layout.write_by_user_and_time(spark.createDataFrame(rows + rows[:50], MESSAGE_LOG), str(tmp_path / "hot"))
    held = spark.read.parquet(str(tmp_path / "hot")).select("offset", "name", F.col("_metadata.file_name").alias("file")).collect()
    assert sorted(r.offset for r in held) == list(range(600))
    assert max(Counter(r.file for r in held).values()) <= 5
    assert all((r.name is None) == (r.offset % 9 == 0) for r in held)
