"""Jobs on the delivery of stored messages, and on the time users were online.

Each ``*_table`` function takes a data folder and returns a DataFrame; ``*_SQL`` constants state
the same result for DuckDB over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.operators import delivery, names, presence
from staywatch.operators.messages import distinct_sessions
from staywatch.plans.log_reports import catalog_table, commits_table, log_table
from staywatch.sinks import messages as message_sink
from staywatch.sources.tables import read_table, run_dir

USER_TOPIC = "stay.users"
USER_PARTITIONS = 16

_DONE = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM message_log),
r AS (SELECT DISTINCT group_id, topic, "partition" FROM offset_commits),
d AS (
  SELECT r.group_id, m.*, (SELECT MIN(c.committed_at) FROM offset_commits c
    WHERE c.group_id = r.group_id AND c.topic = m.topic AND c."partition" = m."partition" AND c.next_offset > m."offset") AS done
  FROM m JOIN r USING (topic, "partition")
)
"""

CONSUMPTION_DELAY_SQL = _DONE + """
, w AS (SELECT group_id, topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, epoch_us(done) - epoch_us("timestamp") AS wait FROM d)
SELECT group_id, topic, day, COUNT(*) AS messages, COUNT(*) FILTER (WHERE wait IS NULL) AS undone,
       list_sort(list(wait) FILTER (WHERE wait IS NOT NULL))[(COUNT(wait) * 95 + 99) // 100] AS p95_wait_us, MAX(wait) AS max_wait_us
FROM w GROUP BY 1, 2, 3
"""

LOST_UNREAD_MESSAGES_SQL = _DONE + """
, e AS (SELECT d.*, "timestamp" + c.retention_hours * INTERVAL 1 HOUR AS expires_at
        FROM d JOIN topic_catalog c USING (topic) WHERE c.cleanup_policy = 'delete')
SELECT group_id, topic, "partition", "offset", "timestamp", expires_at, value FROM e
WHERE expires_at < (SELECT MAX("timestamp") FROM message_log) AND (done IS NULL OR done > expires_at)
"""

DAILY_PEAK_ONLINE_SQL = """
WITH s AS (SELECT DISTINCT name, epoch_us(ts) - stay_time::BIGINT * 1000000 AS a, epoch_us(ts) AS b FROM stay_records WHERE ts IS NOT NULL AND stay_time > 0),
n AS (SELECT *, MAX(b) OVER (PARTITION BY name ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM s),
i AS (SELECT *, SUM(CASE WHEN reached IS NULL OR a > reached THEN 1 ELSE 0 END) OVER (PARTITION BY name ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS k FROM n),
u AS (SELECT name, MIN(a) AS a, MAX(b) AS b FROM i GROUP BY name, k),
p AS (SELECT d, greatest(a, d * 86400000000) AS a, least(b, (d + 1) * 86400000000) AS b
      FROM (SELECT *, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS d FROM u)),
c AS (SELECT d, x, SUM(v) AS v FROM (SELECT d, a AS x, 1 AS v FROM p UNION ALL SELECT d, b, -1 FROM p) GROUP BY 1, 2),
o AS (SELECT d, x, SUM(v) OVER (PARTITION BY d ORDER BY x) AS users FROM c),
t AS (SELECT d, SUM(b - a)::BIGINT AS online_us FROM p GROUP BY 1)
SELECT DATE '1970-01-01' + d::INTEGER AS day, MAX(users)::BIGINT AS peak_users, make_timestamptz(arg_min(x, (-users, x))) AS peak_at, ANY_VALUE(online_us) AS online_us
FROM o JOIN t USING (d) GROUP BY d
"""


def consumption_delay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long messages waited for each consumer group, per topic and day."""
    return delivery.consumption_delay(log_table(spark, data_dir), commits_table(spark, data_dir))


def lost_unread_messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that retention removed before a consumer group had read them."""
    return delivery.lost_unread_messages(log_table(spark, data_dir), commits_table(spark, data_dir), catalog_table(spark, data_dir))


def republish_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored messages to the log of a topic keyed by user, each with its partition and offset."""
    path = run_dir(spark, f"republished/{USER_TOPIC}")
    delivery.keyed_by_user(log_table(spark, data_dir), USER_TOPIC, USER_PARTITIONS).write.parquet(path)
    return spark.read.parquet(path)


def send_by_user(log: DataFrame, sink: dict, partitions: int = USER_PARTITIONS) -> None:
    """Send a log written by :func:`republish_by_user_job` to a cluster; one writer for each partition keeps its order."""
    message_sink.write_messages(log.repartition(partitions, "partition").sortWithinPartitions("partition", "offset"), sink)


def daily_peak_online_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most users online at once per day, when, and the time all users spent online."""
    return presence.daily_peak_online(read_table(spark, data_dir, "stay_records"))


def shared_accounts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users online on several topics at once, per day."""
    return presence.shared_accounts(distinct_sessions(log_table(spark, data_dir), keep=["topic", "timestamp"]))


def user_profiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with its segment, and the stay that exact segment filters miss."""
    return names.user_profiles(distinct_sessions(log_table(spark, data_dir)))


def similar_user_names_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names one typing error apart, with the messages and stay of both."""
    return names.similar_names(distinct_sessions(read_table(spark, data_dir, "message_log_clean")))
