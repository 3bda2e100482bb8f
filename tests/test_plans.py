"""Physical plans: shuffles, pushed-down filters, pruned columns and no Python in the hot path."""

from __future__ import annotations

import os

import pytest

from staywatch.operators import delivery
from staywatch.operators import sessions as S
from staywatch.plans import log_reports as L
from staywatch.plans import record_reports as R
from staywatch.plans import text_reports as T


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_heavy_user_report_shuffles_once_after_a_partial_aggregate(spark, small):
    plan = plan_of(T.heavy_users_lenient_table(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("HashAggregate") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_incremental_windows_shrink_before_copying(spark, small):
    plan = plan_of(R.sliding_sum_incremental_table(spark, small))
    # Partial sums per slide are shuffled, and windows are running sums over them: no copy is shuffled or summed.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("HashAggregate") == 2 and "Expand" not in plan


@pytest.mark.parametrize(
    "query",
    [
        T.heavy_users_table, T.heavy_users_by_segment_table, T.quarantine_bad_lines_table,
        R.sliding_sum_table, R.continuous_online_sessions_table, R.top_users_table,
        L.heavy_users_from_log_table, L.replay_window_alerts_table, L.late_messages_table,
        L.offset_gaps_table, L.retry_duplicates_table, L.producer_bursts_table, L.consumer_lag_table,
        L.payload_error_report_table, L.approx_distinct_names_table, L.hourly_volume_outliers_table,
    ],
)
def test_no_python_evaluation(spark, small, query):
    plan = plan_of(query(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_log_scans_read_only_needed_columns(spark, small):
    plan = plan_of(L.partition_bounds_table(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "value" not in scan.split("ReadSchema:")[1] and "key" not in scan.split("ReadSchema:")[1]


def test_daily_job_pushes_the_day_into_the_scan(spark, small, scratch_dir):
    day = R.run_heavy_users_daily(spark, small, os.path.join(scratch_dir, "daily"), "2025-03-05", threshold=10)
    plan = plan_of(day)
    pushed = plan.split("PushedFilters:")[1].split("ReadSchema")[0]
    assert "GreaterThanOrEqual(ts," in pushed and "LessThan(ts," in pushed
    first = sorted(spark.read.parquet(os.path.join(scratch_dir, "daily")).collect())
    assert first and {str(r.day) for r in first} == {"2025-03-05"}
    R.run_heavy_users_daily(spark, small, os.path.join(scratch_dir, "daily"), "2025-03-05", threshold=10)
    assert sorted(spark.read.parquet(os.path.join(scratch_dir, "daily")).collect()) == first


def test_strict_parse_is_not_pruned_by_a_count(spark, small):
    with pytest.raises(Exception):
        S.parse_sessions(T.lines_table(spark, small)).count()


def test_ordered_reports_never_window_a_whole_hot_key(spark, small):
    # Sessions: rows are shuffled by (name, time chunk) and reduced before any
    # window, which then sees one row per chunk.
    plan = plan_of(R.continuous_online_sessions_table(spark, small))
    first_shuffle = plan[plan.rindex("Exchange hashpartitioning"):].split("\n")[0]
    assert "_chunk" in first_shuffle
    # Late messages: the window over raw messages is partitioned by (topic, partition, chunk).
    plan = plan_of(L.late_messages_table(spark, small))
    windows = [line for line in plan.splitlines() if "Window [max(_us" in line]
    assert windows and all("_chunk" in line.split("windowspecdefinition(")[1] for line in windows)


def test_alert_latency_compares_only_stays_of_high_windows(spark, small):
    plan = plan_of(L.alert_latency_table(spark, small))
    # The times of emission are sent to the stays, never the stays to the one task that orders the times.
    assert [line for line in plan.splitlines() if "BroadcastHashJoin [end" in line and "BuildRight" in line]
    assert "_slot" in plan


def test_retries_are_found_in_one_pass_over_the_log(spark, small, monkeypatch):
    plans, kind = [], type(spark.range(1))
    stored = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *a, **b: plans.append(plan_of(self)) or stored(self, *a, **b))
    L.retry_duplicates_table(spark, small)
    assert len(plans) == 1 and plans[0].count("FileScan parquet") == 1 and "Join" not in plans[0]


def test_republishing_shuffles_payloads_once_to_drop_copies(spark, small):
    log = L.log_table(spark, small)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse is decided while running
    try:
        plan = plan_of(delivery.keyed_by_user(log, "by_user", 4))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan
