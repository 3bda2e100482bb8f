"""Jobs over the stored message log (``message_log``) and consumer commits.

Each ``*_table`` function takes a data folder and returns a DataFrame; ``*_SQL``
constants state the same result for DuckDB over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.operators import approx, log_health, messages, offsets, windows
from staywatch.operators import sessions as S
from staywatch.sources.tables import read_table

LOG_THRESHOLD = 36_000
WINDOW_S = 3_600
SLIDE_S = 600
SHARE = 0.9


def log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored message log."""
    return read_table(spark, data_dir, "message_log")


def commits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored consumer-group commits."""
    return read_table(spark, data_dir, "offset_commits")


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared topics."""
    return read_table(spark, data_dir, "topic_catalog")


_DISTINCT_LOG = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM message_log
)
"""

DEDUP_MESSAGE_LOG_SQL = _DISTINCT_LOG + "SELECT * FROM m"

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", COUNT(*) AS copies FROM message_log
GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""

NEXT_OFFSETS_SQL = """
SELECT topic, "partition", MAX("offset") + 1 AS next_offset FROM message_log GROUP BY 1, 2
"""

MERGE_OFFSETS_SQL = """
SELECT topic, "partition", MAX(next_offset) AS next_offset FROM (
  SELECT topic, "partition", next_offset FROM offset_commits WHERE group_id = 'stay-alerts'
  UNION ALL
  SELECT topic, "partition", "offset" + 1 FROM message_log
) GROUP BY 1, 2
"""

PARTITION_COUNTS_SQL = """
SELECT topic, COUNT(DISTINCT "partition") AS partitions FROM message_log GROUP BY topic
"""

PARTITION_BOUNDS_SQL = """
SELECT topic, "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset,
       COUNT(DISTINCT "offset") AS messages, MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts
FROM message_log GROUP BY 1, 2
"""

PARTITION_SKEW_SQL = """
WITH p AS (SELECT topic, "partition", COUNT(DISTINCT "offset") AS n FROM message_log GROUP BY 1, 2)
SELECT topic, COUNT(*) AS partitions, SUM(n)::BIGINT AS messages, MAX(n) AS max_messages,
       MIN(n) AS min_messages, MAX(n) / (SUM(n) / COUNT(*)) AS skew
FROM p GROUP BY topic
"""

PARTITION_COVERAGE_SQL = """
WITH seen AS (SELECT DISTINCT topic, "partition" FROM message_log),
topics AS (SELECT topic FROM topic_catalog UNION SELECT topic FROM seen)
SELECT t.topic, c.partitions AS declared,
       (SELECT COUNT(*) FROM seen s WHERE s.topic = t.topic) AS seen,
       CASE WHEN c.partitions IS NULL THEN NULL ELSE
         (SELECT COUNT(*) FROM seen s WHERE s.topic = t.topic
            AND (s."partition" < 0 OR s."partition" >= c.partitions)) END AS out_of_range,
       CASE WHEN c.partitions IS NULL THEN NULL ELSE c.partitions -
         (SELECT COUNT(*) FROM seen s WHERE s.topic = t.topic
            AND s."partition" >= 0 AND s."partition" < c.partitions) END AS empty
FROM topics t LEFT JOIN topic_catalog c USING (topic)
"""

KEY_PARTITION_MISMATCH_SQL = _DISTINCT_LOG + """
SELECT topic, "partition", "offset", key,
       CASE WHEN key IS NULL THEN 'null_key' WHEN octet_length(key) <> 4 THEN 'bad_length'
            ELSE 'other_value' END AS problem
FROM m
WHERE key IS NULL OR octet_length(key) <> 4
   OR key <> unhex(lpad(printf('%X', ("partition"::BIGINT + 4294967296) % 4294967296), 8, '0'))
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

LATE_MESSAGES_SQL = _DISTINCT_LOG + """
, h AS (
  SELECT topic, "partition", "offset", "timestamp",
         MAX(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM m
)
SELECT topic, "partition", "offset", "timestamp", high - epoch_us("timestamp") AS delay_us
FROM h WHERE high - epoch_us("timestamp") > 60000000
"""

RETRY_DUPLICATES_SQL = _DISTINCT_LOG + """
, k AS (SELECT * FROM m WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT a.topic, a."partition", a."offset", MAX(b."offset") AS original_offset,
       arg_max(epoch_us(a."timestamp") - epoch_us(b."timestamp"), b."offset") AS gap_us
FROM k a JOIN k b ON a.topic = b.topic AND a."partition" = b."partition" AND a.key = b.key
  AND a.value = b.value AND b."offset" < a."offset"
  AND abs(epoch_us(a."timestamp") - epoch_us(b."timestamp")) <= 2000000
GROUP BY 1, 2, 3
"""

HOURLY_TOPIC_VOLUME_SQL = _DISTINCT_LOG + """
SELECT topic, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour, COUNT(*) AS messages,
       COALESCE(SUM(octet_length(value)), 0)::BIGINT AS bytes,
       COUNT(*) FILTER (WHERE value IS NULL) AS null_values
FROM m GROUP BY 1, 2
"""

HOURLY_VOLUME_OUTLIERS_SQL = _DISTINCT_LOG + """
, h AS (
  SELECT topic, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour, COUNT(*) AS messages
  FROM m GROUP BY 1, 2
), s AS (
  SELECT *, AVG(messages) OVER (PARTITION BY topic) AS mean,
         STDDEV_POP(messages) OVER (PARTITION BY topic) AS sd FROM h
)
SELECT topic, hour, messages, (messages - mean) / sd AS z FROM s WHERE sd > 0 AND abs((messages - mean) / sd) > 3
"""

OVERSIZED_PAYLOADS_SQL = _DISTINCT_LOG + """
SELECT topic, "partition", "offset", "timestamp", CAST(octet_length(value) AS INTEGER) AS bytes
FROM m WHERE octet_length(value) > 1024
"""

PRODUCER_BURSTS_SQL = _DISTINCT_LOG + """
, t AS (SELECT DISTINCT topic, "partition", epoch_us("timestamp") AS us FROM m),
s AS (
  SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 300000000 THEN 1 ELSE 0 END AS new
  FROM t WINDOW w AS (PARTITION BY topic, "partition" ORDER BY us)
), ids AS (
  SELECT *, SUM(new) OVER (PARTITION BY topic, "partition" ORDER BY us) AS bid FROM s
)
SELECT m.topic, m."partition", MIN(m."timestamp") AS burst_start, MAX(m."timestamp") AS burst_end,
       COUNT(*) AS messages
FROM m JOIN ids ON m.topic = ids.topic AND m."partition" = ids."partition" AND epoch_us(m."timestamp") = ids.us
GROUP BY m.topic, m."partition", ids.bid
"""

COMPACT_LOG_SQL = _DISTINCT_LOG + """
, l AS (SELECT topic, "partition", key, arg_max("offset", "offset") AS "offset",
               arg_max(value, "offset") AS value, bool_or(true) AS x
        FROM m WHERE key IS NOT NULL GROUP BY 1, 2, 3)
SELECT l.topic, l."partition", l.key, l."offset", m.value
FROM l JOIN m ON m.topic = l.topic AND m."partition" = l."partition" AND m."offset" = l."offset"
WHERE m.value IS NOT NULL
"""

EXPIRE_OLD_MESSAGES_SQL = _DISTINCT_LOG + """
SELECT m.topic, m."partition", m."offset", m."timestamp" FROM m
LEFT JOIN topic_catalog c USING (topic)
WHERE c.topic IS NULL OR c.cleanup_policy <> 'delete'
   OR m."timestamp" >= (SELECT MAX("timestamp") FROM message_log) - c.retention_hours * INTERVAL 1 HOUR
"""

CONSUMER_LAG_SQL = """
WITH c AS (SELECT group_id, topic, "partition", MAX(next_offset) AS committed
           FROM offset_commits GROUP BY 1, 2, 3),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
e AS (SELECT topic, "partition", MAX("offset") + 1 AS log_end FROM o GROUP BY 1, 2)
SELECT c.group_id, c.topic, c."partition", c.committed, e.log_end, e.log_end - c.committed AS offset_lag,
       (SELECT COUNT(*) FROM o WHERE o.topic = c.topic AND o."partition" = c."partition"
          AND o."offset" >= c.committed) AS messages_behind
FROM c LEFT JOIN e USING (topic, "partition")
"""

OFFSET_COMMIT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_at, next_offset FROM offset_commits),
p AS (
  SELECT *, MAX(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
            AS previous_max
  FROM d
)
SELECT group_id, topic, "partition", committed_at, next_offset, previous_max,
       previous_max - next_offset AS behind
FROM p WHERE next_offset < previous_max
"""

UPSERT_READ_POSITIONS_SQL = """
SELECT group_id, topic, "partition", MAX(next_offset) AS next_offset,
       arg_min(committed_at, (-next_offset, committed_at)) AS committed_at
FROM offset_commits GROUP BY 1, 2, 3
"""

# Valid payloads of distinct messages in DuckDB. Payloads that are not UTF-8
# are left out here; a Spark payload with replacement characters would need a
# byte-level decoder that DuckDB lacks.
_LOG_SESSIONS = _DISTINCT_LOG + """
, parts AS (
  SELECT topic, "partition", "offset", "timestamp", str_split(try(decode(value)), ',') AS p FROM m
), s AS (
  SELECT topic, "partition", "offset", "timestamp", p[1] AS name, p[2] AS gender,
         CASE WHEN len(p) >= 3 AND regexp_full_match(p[3], '[+-]?[0-9]+')
              THEN TRY_CAST(p[3] AS INTEGER) END AS stay
  FROM parts WHERE p IS NOT NULL
)
"""

HEAVY_USERS_FROM_LOG_SQL = _LOG_SESSIONS + """
SELECT name, CAST(SUM(stay) AS BIGINT) AS total FROM s
WHERE stay IS NOT NULL AND gender = 'female' GROUP BY name HAVING SUM(stay) > 36000
"""

REPLAY_WINDOW_ALERTS_SQL = _LOG_SESSIONS + """
, spread AS (
  SELECT name, stay, (epoch_us("timestamp") // 600000000 - k) * 600 AS start_s
  FROM s, range(0, 6) AS r(k) WHERE stay IS NOT NULL AND gender = 'female'
)
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 3600) AS window_end, name,
       CAST(SUM(stay) AS BIGINT) AS total
FROM spread GROUP BY start_s, name HAVING SUM(stay) > 3240
"""

PAYLOAD_ERROR_REPORT_SQL = _DISTINCT_LOG + """
, c AS (
  SELECT topic, value, try(decode(value)) AS txt FROM m
), k AS (
  SELECT topic,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN txt IS NULL THEN 'not_utf8'
         WHEN len(str_split(txt, ',')) >= 3
              AND regexp_full_match(str_split(txt, ',')[3], '[+-]?[0-9]+')
              AND TRY_CAST(str_split(txt, ',')[3] AS INTEGER) IS NOT NULL THEN 'valid'
         ELSE 'malformed' END AS cls
  FROM c
)
SELECT topic, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE cls = 'valid') AS valid,
       COUNT(*) FILTER (WHERE cls = 'null_value') AS null_value,
       COUNT(*) FILTER (WHERE cls = 'not_utf8') AS not_utf8,
       COUNT(*) FILTER (WHERE cls = 'malformed') AS malformed
FROM k GROUP BY topic
"""


TOPIC_RETENTION_REPORT_SQL = _DISTINCT_LOG + """
, j AS (
  SELECT m.topic, CAST(timezone('UTC', m."timestamp") AS DATE) AS day, octet_length(m.value) AS b,
         COALESCE(c.cleanup_policy = 'delete'
                  AND m."timestamp" < (SELECT MAX("timestamp") FROM message_log) - c.retention_hours * INTERVAL 1 HOUR,
                  false) AS expired
  FROM m LEFT JOIN topic_catalog c USING (topic)
)
SELECT topic, day, COUNT(*) AS messages, COALESCE(SUM(b), 0)::BIGINT AS bytes,
       COUNT(*) FILTER (WHERE expired) AS expired_messages,
       COALESCE(SUM(b) FILTER (WHERE expired), 0)::BIGINT AS expired_bytes
FROM j GROUP BY 1, 2
"""

CONSUMER_GROUP_SUMMARY_SQL = """
WITH c AS (SELECT group_id, topic, "partition", MAX(next_offset) AS committed
           FROM offset_commits GROUP BY 1, 2, 3),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
e AS (SELECT topic, "partition", MAX("offset") + 1 AS log_end FROM o GROUP BY 1, 2),
lag AS (
  SELECT c.group_id, e.log_end - c.committed AS offset_lag,
         (SELECT COUNT(*) FROM o WHERE o.topic = c.topic AND o."partition" = c."partition"
            AND o."offset" >= c.committed) AS behind
  FROM c LEFT JOIN e USING (topic, "partition")
),
d AS (SELECT DISTINCT group_id, topic, "partition", committed_at, next_offset FROM offset_commits),
p AS (
  SELECT *, MAX(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prev
  FROM d
),
r AS (SELECT group_id, COUNT(*) AS regressions FROM p WHERE next_offset < prev GROUP BY 1),
t AS (SELECT group_id, MIN(committed_at) AS first_commit, MAX(committed_at) AS last_commit FROM offset_commits GROUP BY 1)
SELECT l.group_id, COUNT(*) AS partitions, SUM(l.offset_lag)::BIGINT AS offset_lag, SUM(l.behind)::BIGINT AS messages_behind,
       COALESCE(MAX(r.regressions), 0) AS regressions, MAX(t.first_commit) AS first_commit, MAX(t.last_commit) AS last_commit
FROM lag l JOIN t USING (group_id) LEFT JOIN r USING (group_id)
GROUP BY l.group_id
"""


def topic_retention_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and day: messages and bytes, and what retention would remove now."""
    return messages.retention_report(log_table(spark, data_dir), catalog_table(spark, data_dir))


def consumer_group_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group: partitions, lag, messages behind, backward commits, commit times."""
    return offsets.consumer_group_summary(commits_table(spark, data_dir), log_table(spark, data_dir))


def dedup_message_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (topic, partition, offset), all columns unchanged."""
    return messages.distinct_messages(log_table(spark, data_dir))


def message_values_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message timestamp and payload text, key dropped."""
    return messages.message_values(log_table(spark, data_dir))


def decode_messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded keys and payloads; a key that is not 4 bytes fails the job."""
    return messages.decode_messages(read_table(spark, data_dir, "message_log_clean"), strict_keys=True)


def dump_messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer's printed line per message; a key that is not 4 bytes fails the job."""
    return messages.dump_messages(decode_messages_table(spark, data_dir))


def compact_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value per topic, partition and key; keys last set to null removed."""
    return messages.compact_log(log_table(spark, data_dir))


def expire_old_messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages inside their topic's retention period."""
    return messages.expire_old_messages(log_table(spark, data_dir), catalog_table(spark, data_dir))


def payload_error_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and invalid payloads per topic by fault class."""
    return log_health.payload_error_report(log_table(spark, data_dir))


def next_offsets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset to read per topic partition."""
    return offsets.next_offsets(log_table(spark, data_dir))


def merge_offsets_table(spark: SparkSession, data_dir: str, group_id: str = "stay-alerts") -> DataFrame:
    """The group's stored positions folded with the log's next offsets, never moving back."""
    stored = offsets.committed_positions(commits_table(spark, data_dir), group_id)
    return offsets.merge_offsets(stored, offsets.next_offsets(log_table(spark, data_dir)))


def consumer_lag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed position, log end, lag and messages behind per group and partition."""
    return offsets.consumer_lag(commits_table(spark, data_dir), log_table(spark, data_dir))


def offset_commit_regressions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits below an earlier committed position of the same group and partition."""
    return offsets.offset_commit_regressions(commits_table(spark, data_dir))


def offset_gaps_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return log_health.offset_gaps(log_table(spark, data_dir))


def partition_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions with messages per topic."""
    return log_health.partition_counts(log_table(spark, data_dir))


def partition_coverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared partitions against partitions holding messages, per topic."""
    return log_health.partition_coverage(log_table(spark, data_dir), catalog_table(spark, data_dir))


def partition_bounds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset and time bounds and distinct messages per topic partition."""
    return log_health.partition_bounds(log_table(spark, data_dir))


def key_partition_mismatch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose key is not their partition as 4 bytes."""
    return log_health.key_partition_mismatch(log_table(spark, data_dir))


def duplicate_deliveries_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message identities stored more than once, with their copies."""
    return log_health.duplicate_deliveries(log_table(spark, data_dir))


def retry_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries within 2 seconds and their originals."""
    return log_health.retry_duplicates(log_table(spark, data_dir), 2)


def late_messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than a minute behind earlier offsets of their partition."""
    return log_health.late_messages(log_table(spark, data_dir), 60)


def hourly_topic_volume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, payload bytes and null payloads per topic and UTC hour."""
    return log_health.hourly_topic_volume(log_table(spark, data_dir))


def hourly_volume_outliers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic hours more than three standard deviations from the hourly mean."""
    return log_health.hourly_volume_outliers(log_table(spark, data_dir), 3.0)


def partition_skew_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly each topic's messages spread over its partitions."""
    return log_health.partition_skew(log_table(spark, data_dir))


def producer_bursts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partition's traffic split at idle periods over five minutes."""
    return log_health.producer_bursts(log_table(spark, data_dir), 300)


def oversized_payloads_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with payloads over 1024 bytes."""
    return log_health.oversized_payloads(log_table(spark, data_dir), 1024)


def upsert_read_positions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position table the commit history folds into (batch form of the upsert job)."""
    return offsets.read_positions(commits_table(spark, data_dir))


def log_sessions(spark: SparkSession, data_dir: str, segment: str | None = None) -> DataFrame:
    """Valid payloads of distinct messages as session fields with the message timestamp."""
    return messages.distinct_sessions(log_table(spark, data_dir), keep=["timestamp"], segment=segment)


def heavy_users_from_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy users over the archived log: each message once, invalid payloads skipped."""
    return S.heavy_users(log_sessions(spark, data_dir, "female"), "female", LOG_THRESHOLD)


def replay_window_alerts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream job's window alerts recomputed in batch from the archive."""
    rows = log_sessions(spark, data_dir, "female")
    totals = windows.sliding_sum_incremental(rows, WINDOW_S, SLIDE_S, ts="timestamp")
    return windows.above_window_share(totals, WINDOW_S, SHARE)


def approx_distinct_names_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per topic and UTC day."""
    return approx.approx_distinct_names(log_table(spark, data_dir))


def approx_heavy_hitters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names sending at least 1 % of valid messages, with their share."""
    return approx.heavy_hitters(log_table(spark, data_dir), 0.01)


def alert_latency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and missed stay of the window alerts for several watermark delays."""
    log = read_table(spark, data_dir, "message_log_clean")
    times = messages.distinct_messages(log.select(*messages.IDENTITY, "timestamp", "landed_at"))
    sessions = messages.distinct_sessions(log, keep=["timestamp", "landed_at"], segment="female")
    return windows.alert_latency(times, sessions, window_s=WINDOW_S, slide_s=SLIDE_S, share=SHARE)
