"""Reports over typed stay records (``stay_records``: name, gender, stay_time, ts).

Each ``*_table`` function takes a data folder and returns a DataFrame; ``*_SQL``
constants state the same result for DuckDB over the stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions import codec
from staywatch.operators import activity, approx, windows
from staywatch.operators import sessions as S
from staywatch.sinks import files
from staywatch.sources.tables import read_table

SEGMENT = "female"
WINDOW_S = 3_600
SLIDE_S = 600
SHARE = 0.9
ALERT_TOPIC = "default"


def records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed stay records."""
    return read_table(spark, data_dir, "stay_records").select("name", "gender", "stay_time", "ts")


REPORT_LINES_SQL = """
SELECT name || ',' || CAST(SUM(stay_time)::BIGINT AS VARCHAR) AS value
FROM stay_records WHERE stay_time IS NOT NULL GROUP BY name
"""

SUM_BY_KEY_SQL = """
SELECT name, CAST(SUM(stay_time) AS BIGINT) AS total FROM stay_records GROUP BY name
"""

ABOVE_THRESHOLD_SQL = """
SELECT name, CAST(SUM(stay_time) AS BIGINT) AS total FROM stay_records
WHERE gender = 'female' GROUP BY name HAVING SUM(stay_time) > 120
"""

SEGMENT_SUM_SQL = """
SELECT name, CAST(SUM(stay_time) AS BIGINT) AS total FROM stay_records
WHERE gender = 'female' GROUP BY name
"""

REGISTER_SESSIONS_SQL = "SELECT name, gender, stay_time, ts FROM stay_records"
FILTER_SEGMENT_SQL = "SELECT name, gender, stay_time, ts FROM stay_records WHERE gender = 'female'"
PROJECT_KEY_MEASURE_SQL = "SELECT name, stay_time FROM stay_records"

SEGMENT_TOTALS_SQL = """
SELECT gender, COUNT(*) AS rows, COUNT(DISTINCT name) AS names,
       CAST(SUM(stay_time) AS BIGINT) AS total
FROM stay_records GROUP BY gender
"""

DAILY_STAY_TOTALS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, name, COUNT(*) AS reports,
       CAST(SUM(stay_time) AS BIGINT) AS total
FROM stay_records WHERE ts IS NOT NULL GROUP BY 1, 2
"""

HEAVY_USERS_DAILY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, name, CAST(SUM(stay_time) AS BIGINT) AS total
FROM stay_records
WHERE gender = 'female' AND ts IS NOT NULL AND stay_time IS NOT NULL
GROUP BY 1, 2 HAVING SUM(stay_time) > 7200
"""

TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, name) AS INTEGER) AS rank, name, total
FROM (SELECT name, CAST(SUM(stay_time) AS BIGINT) AS total FROM stay_records
      WHERE gender = 'female' AND stay_time IS NOT NULL GROUP BY name)
ORDER BY total DESC, name LIMIT 10
"""

STAY_TIME_HISTOGRAM_SQL = """
SELECT gender, CAST(floor(stay_time / 60.0) * 60 AS INTEGER) AS bucket_start, COUNT(*) AS reports
FROM stay_records WHERE stay_time IS NOT NULL GROUP BY 1, 2
"""

USER_FIRST_LAST_SEEN_SQL = """
SELECT name, MIN(ts) AS first_seen, MAX(ts) AS last_seen,
       COUNT(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS active_days, COUNT(*) AS reports
FROM stay_records WHERE ts IS NOT NULL GROUP BY name
"""

HOURLY_ACTIVE_NAMES_SQL = """
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, gender,
       COUNT(DISTINCT name) AS names, COUNT(*) AS reports
FROM stay_records WHERE ts IS NOT NULL GROUP BY 1, 2
"""

NAME_GENDER_CONFLICTS_SQL = """
SELECT name, list_sort(list(DISTINCT gender)) AS genders, COUNT(*) AS rows
FROM stay_records WHERE gender IS NOT NULL GROUP BY name HAVING COUNT(DISTINCT gender) > 1
"""

CONTINUOUS_ONLINE_SESSIONS_SQL = """
WITH r AS (
  SELECT name, ts, stay_time, epoch_us(ts) AS us FROM stay_records
  WHERE ts IS NOT NULL AND stay_time IS NOT NULL
), d AS (
  SELECT DISTINCT name, us FROM r
), s AS (
  SELECT name, us, CASE WHEN lag(us) OVER (PARTITION BY name ORDER BY us) IS NULL
                          OR us - lag(us) OVER (PARTITION BY name ORDER BY us) > 1800000000
                        THEN 1 ELSE 0 END AS new FROM d
), ids AS (
  SELECT name, us, SUM(new) OVER (PARTITION BY name ORDER BY us) AS sid FROM s
)
SELECT r.name, MIN(r.ts) AS session_start, MAX(r.ts) + INTERVAL 1800 SECOND AS session_end,
       COUNT(*) AS reports, CAST(SUM(r.stay_time) AS BIGINT) AS total
FROM r JOIN ids USING (name, us) GROUP BY r.name, ids.sid
"""

# Window totals: each female row lands in the six windows whose start is a
# multiple of 600 s within the hour before it.
_WINDOW_TOTALS = """
WITH rows AS (
  SELECT name, stay_time, epoch_us(ts) AS us FROM stay_records
  WHERE gender = 'female' AND ts IS NOT NULL AND stay_time IS NOT NULL
), spread AS (
  SELECT name, stay_time, (us // 600000000 - k) * 600 AS start_s FROM rows, range(0, 6) AS r(k)
), totals AS (
  SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 3600) AS window_end, name,
         CAST(SUM(stay_time) AS BIGINT) AS total
  FROM spread GROUP BY start_s, name
)
"""

SLIDING_SUM_SQL = _WINDOW_TOTALS + "SELECT * FROM totals"

TUMBLING_SUM_SQL = """
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us(ts) // 3600000000) * 3600 + 3600) AS window_end,
       name, CAST(SUM(stay_time) AS BIGINT) AS total
FROM stay_records WHERE gender = 'female' AND ts IS NOT NULL AND stay_time IS NOT NULL
GROUP BY 1, 2, 3
"""

ABOVE_WINDOW_SHARE_SQL = _WINDOW_TOTALS + "SELECT * FROM totals WHERE total > 3240"

WRITE_ALERTS_SQL = _WINDOW_TOTALS + """
SELECT 'default' AS topic, CAST(NULL AS BLOB) AS key, encode(name || ',' || CAST(total AS VARCHAR)) AS value
FROM totals WHERE total > 3240
"""

WINDOW_ALERT_COUNTS_SQL = _WINDOW_TOTALS + """
SELECT name, COUNT(*) AS alerts, MIN(window_end) AS first_end, MAX(window_end) AS last_end
FROM totals WHERE total > 3240 GROUP BY name
"""

SUSTAINED_HEAVY_STREAKS_SQL = _WINDOW_TOTALS + """
, alerts AS (SELECT * FROM totals WHERE total > 3240)
, runs AS (
  SELECT *, epoch(window_start) // 600 - row_number() OVER (PARTITION BY name ORDER BY window_start) AS run
  FROM alerts
)
SELECT name, MIN(window_start) AS streak_start, MAX(window_end) AS streak_end, COUNT(*) AS windows
FROM runs GROUP BY name, run
"""


def report_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name,total`` lines of every name with at least one stay (all genders)."""
    return S.report_lines(S.sum_by_key(records_table(spark, data_dir)))


def register_sessions_table(spark: SparkSession, data_dir: str, view: str = "stay_view") -> DataFrame:
    """Registers the records as ``view`` and reads them back through the catalog."""
    S.register_sessions(records_table(spark, data_dir), view)
    return spark.table(view)


def filter_segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the 'female' segment, exact match."""
    return S.filter_segment(records_table(spark, data_dir), "gender", SEGMENT)


def project_key_measure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and stay of every record."""
    return S.project_key_measure(records_table(spark, data_dir))


def above_threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female-segment per-name totals strictly above 120."""
    totals = S.sum_by_key(S.filter_segment(records_table(spark, data_dir), "gender", SEGMENT))
    return S.above_threshold(totals, 120)


def sum_by_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-name 64-bit stay totals over all records."""
    return S.sum_by_key(records_table(spark, data_dir))


def sum_by_key_sql_table(spark: SparkSession, data_dir: str, view: str = "stay_view") -> DataFrame:
    """Per-name totals of the female segment through SQL with bound parameters."""
    S.register_sessions(records_table(spark, data_dir), view)
    return S.sum_by_key_sql(spark, view, SEGMENT)


def segment_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct names and total stay per exact gender label."""
    return activity.segment_totals(records_table(spark, data_dir))


def name_gender_conflicts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names recorded with more than one gender label."""
    return activity.name_gender_conflicts(records_table(spark, data_dir))


def unicode_name_variants_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names stored in more than one Unicode form."""
    return activity.unicode_name_variants(records_table(spark, data_dir))


def user_first_last_seen_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last report, active days and reports per name."""
    return activity.user_first_last_seen(records_table(spark, data_dir))


def hourly_active_names_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names and reports per UTC hour and gender label."""
    return activity.hourly_active_names(records_table(spark, data_dir))


def daily_stay_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and stay total per UTC day and name."""
    return activity.daily_stay_totals(records_table(spark, data_dir))


def heavy_users_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female-segment names above 7200 s of stay within a UTC day."""
    return activity.heavy_users_daily(records_table(spark, data_dir), SEGMENT, 7_200)


def top_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten female-segment names with the most stay."""
    return activity.top_users(records_table(spark, data_dir), SEGMENT, 10)


def stay_time_histogram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per gender label and one-minute stay bucket."""
    return activity.stay_time_histogram(records_table(spark, data_dir))


def approx_stay_quantiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stay per segment."""
    return approx.approx_stay_quantiles(records_table(spark, data_dir))


def continuous_online_sessions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online sessions per name split by 30-minute silences."""
    return activity.continuous_online_sessions(records_table(spark, data_dir), 1_800)


def _segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female-segment records with a timestamp and a stay."""
    return windows.segment_rows(records_table(spark, data_dir), SEGMENT)


def sliding_sum_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-name totals over one-hour windows every ten minutes."""
    return windows.sliding_sum(_segment(spark, data_dir), WINDOW_S, SLIDE_S)


def sliding_sum_incremental_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sliding totals built from per-slide partial sums."""
    return windows.sliding_sum_incremental(_segment(spark, data_dir), WINDOW_S, SLIDE_S)


def tumbling_sum_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-name totals per UTC hour."""
    return windows.tumbling_sum(_segment(spark, data_dir), WINDOW_S)


def window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerting (window, name) rows: totals strictly above 90% of the window."""
    totals = windows.sliding_sum_incremental(_segment(spark, data_dir), WINDOW_S, SLIDE_S)
    return windows.above_window_share(totals, WINDOW_S, SHARE)


def above_window_share_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals strictly above 90 % of the window length."""
    return window_alerts(spark, data_dir)


def alert_messages(alerts: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """Keyless alert messages ``name,total`` for the alert topic."""
    return alerts.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        codec.text_bytes(F.concat(F.col("name"), F.lit(","), F.col("total").cast("string"))).alias("value"),
    )


def write_alerts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert messages of the window alerts, as published to the alert topic."""
    return alert_messages(window_alerts(spark, data_dir))


def window_alert_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerting windows per name with the first and last window end."""
    return windows.window_alert_counts(window_alerts(spark, data_dir))


def sustained_heavy_streaks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive alerting windows per name."""
    return windows.sustained_heavy_streaks(window_alerts(spark, data_dir), SLIDE_S)


def run_report_lines(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Job: write ``name,total`` lines of all stay records as text files, in no order."""
    files.write_text_lines(report_lines_table(spark, data_dir), output_path)


def run_heavy_users_daily(spark: SparkSession, data_dir: str, output_path: str, day: str,
                          segment: str = SEGMENT, threshold: int = 7_200) -> DataFrame:
    """Job: write one UTC day's heavy users into ``output_path/day=<day>``.

    Re-running a day replaces exactly that day's folder and no other.
    """
    start = F.lit(f"{day}T00:00:00Z").cast("timestamp")
    records = records_table(spark, data_dir).where(
        (F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 1 DAY"))
    )
    one_day = activity.heavy_users_daily(records, segment, threshold)
    files.replace_partition(one_day, output_path, "day", dt.date.fromisoformat(day).isoformat())
    return one_day


USER_RETENTION_SQL = """
WITH days AS (
  SELECT DISTINCT name, CAST(timezone('UTC', ts) AS DATE) AS day FROM stay_records WHERE ts IS NOT NULL
), firsts AS (SELECT name, min(day) AS cohort_day FROM days GROUP BY name),
active AS (
  SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, count(*) AS active_users
  FROM days JOIN firsts USING (name) GROUP BY ALL
)
SELECT a.cohort_day, a.day_number, s.active_users AS cohort_users, a.active_users,
       a.active_users / s.active_users AS share
FROM active a JOIN active s ON a.cohort_day = s.cohort_day AND s.day_number = 0
"""


def user_retention_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new users come back on later days."""
    return activity.user_retention(records_table(spark, data_dir))
