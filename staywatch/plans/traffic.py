"""Synthetic traffic and keyed publishing.

``generate_sessions_table`` expands the plans of ``traffic_plans`` into session
rows; ``generate_and_publish_table`` turns them into the keyed messages the
load producer sends; ``publish_keyed_table`` publishes stored stay records.
The ``run_*`` jobs write the messages to a sink (Kafka or a Parquet log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions import codec
from staywatch.operators import generate
from staywatch.sinks import messages as message_sink
from staywatch.sources.tables import read_table

REPLAY_TOPIC = "stay.replay"
REPLAY_PARTITIONS = 4

_GENERATED = """
WITH g AS (
  SELECT plan_id, topic, p, b, i, seed, start_at, period_s, (i + 314) % 27 AS j
  FROM traffic_plans, range(partitions) AS rp(p), range(bursts) AS rb(b), range(burst_rows) AS ri(i)
), s AS (
  SELECT plan_id, topic, p, b, i, j,
         'kafka' || CAST(j + 1 AS VARCHAR) AS name,
         CASE WHEN j < 9 THEN 'male' ELSE 'female' END AS gender,
         CAST(CAST('0x' || substr(md5(CAST(seed AS VARCHAR) || ':' || CAST(p AS VARCHAR) || ':' ||
              CAST(b AS VARCHAR) || ':' || CAST(i AS VARCHAR)), 1, 8) AS BIGINT) % 3 AS INTEGER) AS stay_time,
         start_at + to_seconds(b * period_s) AS ts
  FROM g
)
"""

GENERATE_SESSIONS_SQL = _GENERATED + """
SELECT plan_id, CAST(p AS INTEGER) AS "partition", CAST(b AS INTEGER) AS burst,
       CAST(i AS INTEGER) AS row_in_burst, name, gender, stay_time, ts
FROM s
"""

GENERATE_AND_PUBLISH_SQL = _GENERATED + """
SELECT topic, CAST(p AS INTEGER) AS "partition", unhex(lpad(printf('%X', p), 8, '0')) AS key,
       encode(name || ',' || gender || ',' || CAST(stay_time AS VARCHAR)) AS value, ts AS "timestamp"
FROM s
"""


def plans_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic plans."""
    return read_table(spark, data_dir, "traffic_plans")


def generate_sessions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every planned session row, one per (plan, partition, burst, row)."""
    return generate.generate_sessions(plans_table(spark, data_dir))


def planned_messages(plans: DataFrame) -> DataFrame:
    """The planned traffic as keyed messages on each plan's topic."""
    rows = generate.generate_sessions(plans, carry=("topic",))
    return generate.session_messages(rows, F.col("topic"), F.col("partition"))


def generate_and_publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the load producer sends for every plan."""
    return planned_messages(plans_table(spark, data_dir))


def keyed_messages(records: DataFrame, topic: str = REPLAY_TOPIC, partitions: int = REPLAY_PARTITIONS) -> tuple[DataFrame, DataFrame]:
    """(messages, rejected): records as keyed messages, and the records with a null field.

    The target partition is a hash of the whole record, so a hot name's
    reports spread over all partitions instead of piling onto one.
    """
    complete = F.col("name").isNotNull() & F.col("gender").isNotNull() & F.col("stay_time").isNotNull()
    accepted = records.where(complete)
    partition = F.pmod(F.xxhash64("name", "gender", "stay_time", "ts"), F.lit(partitions)).cast("int")
    messages = accepted.select(
        F.lit(topic).alias("topic"),
        partition.alias("partition"),
        "name", "gender", "stay_time", "ts",
    ).select(
        "topic",
        "partition",
        codec.key_bytes(F.col("partition")).alias("key"),
        codec.session_payload(F.col("name"), F.col("gender"), F.col("stay_time")).alias("value"),
        F.col("ts").alias("timestamp"),
    )
    rejected = records.where(~complete | complete.isNull())
    return messages, rejected


def publish_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay records as keyed messages for ``stay.replay`` (records with null fields left out)."""
    messages, _ = keyed_messages(read_table(spark, data_dir, "stay_records"))
    return messages


def run_publish_keyed(spark: SparkSession, data_dir: str, sink: dict, rejected_path: str,
                      topic: str = REPLAY_TOPIC, partitions: int = REPLAY_PARTITIONS) -> None:
    """Job: publish stay records with explicit partitions; write rejected records to a table."""
    messages, rejected = keyed_messages(read_table(spark, data_dir, "stay_records"), topic, partitions)
    message_sink.write_messages(messages, sink)
    rejected.write.mode("errorifexists").parquet(rejected_path)


def run_generate_and_publish(spark: SparkSession, data_dir: str, sink: dict) -> None:
    """Job: generate the planned traffic and write it as keyed messages, one writer per task."""
    message_sink.write_messages(planned_messages(plans_table(spark, data_dir)), sink)
