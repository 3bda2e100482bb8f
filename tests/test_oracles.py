"""Each batch query against its DuckDB statement, on the small tables and the odd ones
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from staywatch.operators import sessions as S
from staywatch.plans import delivery_reports as V
from staywatch.plans import log_reports as L
from staywatch.plans import record_reports as R
from staywatch.plans import text_reports as T

PAIRS = [
    (T.read_lines_table, T.READ_LINES_SQL),
    (T.heavy_users_lenient_table, T.HEAVY_USERS_LENIENT_SQL),
    (T.heavy_users_by_segment_table, T.HEAVY_USERS_BY_SEGMENT_SQL),
    (T.load_stay_records_table, T.LOADED_STAY_RECORDS_SQL),
    (R.report_lines_table, R.REPORT_LINES_SQL),
    (R.register_sessions_table, R.REGISTER_SESSIONS_SQL),
    (R.filter_segment_table, R.FILTER_SEGMENT_SQL),
    (R.project_key_measure_table, R.PROJECT_KEY_MEASURE_SQL),
    (R.above_threshold_table, R.ABOVE_THRESHOLD_SQL),
    (R.sum_by_key_table, R.SUM_BY_KEY_SQL),
    (R.sum_by_key_sql_table, R.SEGMENT_SUM_SQL),
    (R.segment_totals_table, R.SEGMENT_TOTALS_SQL),
    (R.name_gender_conflicts_table, R.NAME_GENDER_CONFLICTS_SQL),
    (R.user_first_last_seen_table, R.USER_FIRST_LAST_SEEN_SQL),
    (R.hourly_active_names_table, R.HOURLY_ACTIVE_NAMES_SQL),
    (R.daily_stay_totals_table, R.DAILY_STAY_TOTALS_SQL),
    (R.heavy_users_daily_table, R.HEAVY_USERS_DAILY_SQL),
    (R.top_users_table, R.TOP_USERS_SQL),
    (R.user_retention_table, R.USER_RETENTION_SQL),
    (T.heavy_users_table, T.HEAVY_USERS_STRICT_SQL),
    (R.stay_time_histogram_table, R.STAY_TIME_HISTOGRAM_SQL),
    (R.continuous_online_sessions_table, R.CONTINUOUS_ONLINE_SESSIONS_SQL),
    (R.sliding_sum_table, R.SLIDING_SUM_SQL),
    (R.sliding_sum_incremental_table, R.SLIDING_SUM_SQL),
    (R.tumbling_sum_table, R.TUMBLING_SUM_SQL),
    (R.above_window_share_table, R.ABOVE_WINDOW_SHARE_SQL),
    (R.write_alerts_table, R.WRITE_ALERTS_SQL),
    (R.window_alert_counts_table, R.WINDOW_ALERT_COUNTS_SQL),
    (R.sustained_heavy_streaks_table, R.SUSTAINED_HEAVY_STREAKS_SQL),
    (L.dedup_message_log_table, L.DEDUP_MESSAGE_LOG_SQL),
    (L.compact_log_table, L.COMPACT_LOG_SQL),
    (L.expire_old_messages_table, L.EXPIRE_OLD_MESSAGES_SQL),
    (L.payload_error_report_table, L.PAYLOAD_ERROR_REPORT_SQL),
    (L.duplicate_deliveries_table, L.DUPLICATE_DELIVERIES_SQL),
    (L.retry_duplicates_table, L.RETRY_DUPLICATES_SQL),
    (L.late_messages_table, L.LATE_MESSAGES_SQL),
    (L.hourly_topic_volume_table, L.HOURLY_TOPIC_VOLUME_SQL),
    (L.hourly_volume_outliers_table, L.HOURLY_VOLUME_OUTLIERS_SQL),
    (L.partition_skew_table, L.PARTITION_SKEW_SQL),
    (L.producer_bursts_table, L.PRODUCER_BURSTS_SQL),
    (L.oversized_payloads_table, L.OVERSIZED_PAYLOADS_SQL),
    (L.heavy_users_from_log_table, L.HEAVY_USERS_FROM_LOG_SQL),
    (L.replay_window_alerts_table, L.REPLAY_WINDOW_ALERTS_SQL),
    (L.next_offsets_table, L.NEXT_OFFSETS_SQL),
    (L.merge_offsets_table, L.MERGE_OFFSETS_SQL),
    (L.upsert_read_positions_batch, L.UPSERT_READ_POSITIONS_SQL),
    (L.consumer_lag_table, L.CONSUMER_LAG_SQL),
    (L.offset_commit_regressions_table, L.OFFSET_COMMIT_REGRESSIONS_SQL),
    (L.offset_gaps_table, L.OFFSET_GAPS_SQL),
    (L.partition_counts_table, L.PARTITION_COUNTS_SQL),
    (L.partition_coverage_table, L.PARTITION_COVERAGE_SQL),
    (L.partition_bounds_table, L.PARTITION_BOUNDS_SQL),
    (L.key_partition_mismatch_table, L.KEY_PARTITION_MISMATCH_SQL),
    (L.topic_retention_report_table, L.TOPIC_RETENTION_REPORT_SQL),
    (L.consumer_group_summary_table, L.CONSUMER_GROUP_SUMMARY_SQL),
    (V.consumption_delay_table, V.CONSUMPTION_DELAY_SQL),
    (V.lost_unread_messages_table, V.LOST_UNREAD_MESSAGES_SQL),
    (V.daily_peak_online_table, V.DAILY_PEAK_ONLINE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    import os

    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, tables, query, sql):
    folder, con = tables
    assert_same(query(spark, folder), con, sql)


def test_strict_report_fails_like_its_sql(spark, small):
    import duckdb

    with pytest.raises(Exception):
        S.heavy_users(S.parse_sessions(T.lines_table(spark, small)), "female", 120).collect()
    with pytest.raises(duckdb.Error):
        duck(small).execute(T.HEAVY_USERS_STRICT_SQL.replace("activity_lines_clean", "activity_lines")).fetchall()
