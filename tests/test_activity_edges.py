"""Edge cases of the stay-record reports on small made-up records."""

from __future__ import annotations

import datetime as dt

from staywatch.operators import activity, windows

T0 = dt.datetime(2025, 3, 10, 23, 30, tzinfo=dt.timezone.utc)
SCHEMA = "name string, gender string, stay_time int, ts timestamp"


def _records(spark, rows):
    return spark.createDataFrame([(n, g, s, None if h is None else T0 + dt.timedelta(minutes=h)) for n, g, s, h in rows], SCHEMA)


def test_histogram_rounds_toward_minus_infinity(spark):
    df = _records(spark, [("a", "female", -5, 0), ("a", "female", 59, 0), ("a", None, 60, 0), ("a", "male", None, 0)])
    got = sorted((r.gender or "", r.bucket_start, r.reports) for r in activity.stay_time_histogram(df).collect())
    assert got == [("", 60, 1), ("female", -60, 1), ("female", 0, 1)]


def test_segment_totals_keep_null_labels_and_null_sums(spark):
    df = _records(spark, [("a", None, 5, 0), ("b", None, None, 0), ("a", "x", None, 0), ("a", "x", None, 0)])
    got = {r.gender: (r.rows, r.names, r.total) for r in activity.segment_totals(df).collect()}
    assert got == {None: (2, 2, 5), "x": (2, 1, None)}


def test_daily_totals_split_at_utc_midnight(spark):
    df = _records(spark, [("a", "female", 5, 0), ("a", "female", 7, 45), ("a", "female", None, 50), ("a", "female", 3, None)])
    got = sorted((str(r.day), r.reports, r.total) for r in activity.daily_stay_totals(df).collect())
    assert got == [("2025-03-10", 1, 5), ("2025-03-11", 2, 7)]
    seen = activity.user_first_last_seen(df).first()
    assert (seen.active_days, seen.reports) == (2, 3)


def test_top_users_ties_by_code_point(spark):
    df = _records(spark, [("b", "female", 10, 0), ("B", "female", 10, 0), ("a", "female", 10, 0), ("c", "female", 1, 0),
                          ("z", "male", 99, 0)])
    got = [(r.rank, r.name) for r in activity.top_users(df, k=3).collect()]
    assert got == [(1, "B"), (2, "a"), (3, "b")]


def test_daily_heavy_threshold_is_strict(spark):
    df = _records(spark, [("a", "female", 7200, 0), ("b", "female", 7201, 0), ("c", "Female", 9000, 0)])
    assert [r.name for r in activity.heavy_users_daily(df).collect()] == ["b"]


def test_window_share_is_strict_and_window_must_divide(spark):
    import pytest

    df = _records(spark, [("a", "female", 3240, 0), ("b", "female", 3241, 0)])
    totals = windows.sliding_sum(windows.segment_rows(df), 3600, 600)
    assert {r.name for r in windows.above_window_share(totals, 3600, 0.9).collect()} == {"b"}
    with pytest.raises(ValueError):
        windows.sliding_sum(df, 3600, 700)


def test_streaks_step_by_one_slide(spark):
    starts = [0, 600, 1200, 3000, 3600]
    base = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
    alerts = spark.createDataFrame(
        [("a", base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=s + 3600), 4000) for s in starts],
        "name string, window_start timestamp, window_end timestamp, total long",
    )
    got = sorted((r.streak_start, r.windows) for r in windows.sustained_heavy_streaks(alerts).collect())
    assert [w for _, w in got] == [3, 2]
