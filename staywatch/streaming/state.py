"""Keyed tables kept up to date by streaming queries.

* running per-name stay totals (a streaming aggregation);
* consumer read positions from commit history (an order-free merge: max of
  next_offset, earliest commit time for it);
* per-name totals from export files, merging each file name exactly once.

Every micro-batch appends only what it changed; the ``read_*`` functions combine
the changes into one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.timeutil import micros
from staywatch.operators import sessions as S
from staywatch.operators.offsets import GROUP_KEY
from staywatch.sources.tables import exists

FILE_TOTALS_SCHEMA = "file_name string, name string, total bigint, lines bigint"
LEDGER_SCHEMA = "file_name string"
RUNNING_SCHEMA = "name string, total bigint, batch bigint"
POSITIONS_SCHEMA = "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp"


def _start_changes(table: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Append the rows of an aggregation that each micro-batch changed, with the batch's number."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return (
        table.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(write)
        .start()
    )


def running_totals(records: DataFrame, segment: str = "female") -> DataFrame:
    """Per-name 64-bit stay totals of one segment over a stream of records."""
    kept = records.where((F.col("gender") == segment) & F.col("stay_time").isNotNull())
    return S.sum_by_key(kept)


def start_running_totals(records: DataFrame, table_path: str, checkpoint: str, segment: str = "female",
                         trigger: dict | None = None) -> StreamingQuery:
    """Maintain the running totals table; the checkpoint holds the state, so a
    restart continues the sums without counting any record twice. A table belongs
    to one checkpoint."""
    return _start_changes(running_totals(records, segment), table_path, checkpoint, trigger)


def read_running_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """``name`` and its latest ``total``."""
    changes = spark.read.schema(RUNNING_SCHEMA).parquet(table_path)
    return changes.groupBy("name").agg(F.max_by("total", "batch").alias("total"))


def position_updates(commits: DataFrame) -> DataFrame:
    """Read positions from commits: the greatest next_offset per
    (group, topic, partition) with the earliest commit time carrying it."""
    best = commits.groupBy(*GROUP_KEY).agg(
        F.max(F.struct(F.col("next_offset"), (-micros(F.col("committed_at"))).alias("neg_us"))).alias("_b")
    )
    return best.select(
        *GROUP_KEY,
        F.col("_b.next_offset").alias("next_offset"),
        F.timestamp_micros(-F.col("_b.neg_us")).alias("committed_at"),
    )


def start_read_positions(commits: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Upsert commits into the positions table keyed by group, topic and partition.

    The merge is associative and commutative, so order, batching and repeated
    commits do not change the table, and a rerun over the same commits, even from a
    new checkpoint, leaves it as it is.
    """
    return _start_changes(position_updates(commits), table_path, checkpoint, trigger)


def read_positions(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored position of every group, topic and partition."""
    return position_updates(spark.read.schema(POSITIONS_SCHEMA).parquet(table_path))


def file_totals_merger(totals_path: str, ledger_path: str):
    """``foreachBatch`` function merging export-file lines into per-name totals.

    The totals of each (file, name) are stored first and the file names join the
    ledger last. Files in the ledger are skipped, whichever run merged them; a batch
    that stopped midway only adds the (file, name) rows still missing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("file_name", "value")
        if exists(spark, ledger_path):
            lines = lines.join(spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path), "file_name", "left_anti")
        totals = S.parse_sessions_lenient(lines, keep=["file_name"]).groupBy("file_name", "name").agg(
            F.sum(F.col("stay_time").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("lines")
        )
        if exists(spark, totals_path):
            keys = ["file_name", "name"]
            stored = spark.read.schema(FILE_TOTALS_SCHEMA).parquet(totals_path)
            totals = totals.join(stored.select(*keys), keys, "left_anti")
        totals.write.mode("append").parquet(totals_path)
        lines.select("file_name").distinct().write.mode("append").parquet(ledger_path)

    return merge


def read_file_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """``name, total, lines, files`` over all merged files."""
    return spark.read.schema(FILE_TOTALS_SCHEMA).parquet(totals_path).groupBy("name").agg(
        F.sum("total").alias("total"), F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files")
    )


def start_file_totals(lines: DataFrame, totals_path: str, ledger_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Merge arriving export files into the totals table, each file name once."""
    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(file_totals_merger(totals_path, ledger_path))
        .start()
    )
