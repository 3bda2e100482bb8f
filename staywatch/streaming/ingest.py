"""Incremental loads: typed session tables, the message archive and a resumable consumer.

All of them are checkpointed streaming queries: a rerun over the same input
processes nothing new, and a restart after a stop resumes after the last
committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staywatch.operators import messages
from staywatch.operators.offsets import next_offsets
from staywatch.operators import sessions as S
from staywatch.streaming.batches import add_new, landed


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None,
               partition_by: list[str] | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .format("parquet")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def start_load_stay_records(lines: DataFrame, records_path: str, quarantine_path: str, checkpoint_dir: str,
                            trigger: dict | None = None) -> list[StreamingQuery]:
    """Load export lines into a typed session table and a quarantine table.

    Two queries over the same line stream, each an exactly-once file sink with
    its own checkpoint: valid lines become typed rows (with file and line
    number), invalid lines keep their raw text.
    """
    typed = S.parse_sessions_lenient(lines, keep=["file_name", "line_no"]).select(
        "name", "gender", "stay_time", "file_name", "line_no"
    )
    bad = S.invalid_lines(lines).select("file_name", "line_no", "value", "trimmed_ok", "reason")
    return [
        _file_sink(typed, records_path, f"{checkpoint_dir}/records", trigger),
        _file_sink(bad, quarantine_path, f"{checkpoint_dir}/quarantine", trigger),
    ]


def archive_writer(archive_path: str):
    """``foreachBatch`` function landing messages in the archive, one row per identity.

    The archive has a folder for each topic and day. Of the stored messages only those in the
    folders of the batch are looked at. Replays and reruns add nothing, and every row keeps its input columns.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        with landed(messages.with_day(messages.distinct_messages(batch))) as fresh:
            add_new(fresh, archive_path, messages.IDENTITY, ["topic", "day"])

    return land


def start_archive(log: DataFrame, archive_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land a message stream into an archive partitioned by topic and UTC day."""
    return (
        log.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(archive_writer(archive_path))
        .start()
    )


CONSUMED_SCHEMA = "topic string, partition int, offset bigint, key int, value string"


OFFSET_BLOCK = 1_000_000
"""Offsets of a partition in one folder of a consumer's output."""


def once_writer(sink_path: str, prepare: Callable[[DataFrame], DataFrame]):
    """``foreachBatch`` function adding ``prepare(batch)`` to a Parquet sink, each message once, however late it comes.

    A message is new if the sink doesn't hold its identity yet. The sink has a folder for each topic, partition and
    block of offsets, and only the folders of the batch are looked at: a partition that lags far behind the others
    costs no more than its own messages.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        with landed(prepare(batch).withColumn("block", F.floor(F.col("offset") / OFFSET_BLOCK))) as fresh:
            add_new(fresh, sink_path, messages.IDENTITY, ["topic", "partition", "block"])

    return land


def consumed(batch: DataFrame, strict_keys: bool = True) -> DataFrame:
    """Each message of a batch once, decoded."""
    return messages.decode_messages(messages.distinct_messages(batch.select(*messages.IDENTITY, "key", "value")), strict_keys)


def start_consumer(log: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hand each message of the stream to a Parquet sink exactly once across restarts."""
    return (
        log.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(once_writer(sink_path, consumed))
        .start()
    )


def read_consumed(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every message that a consumer handed on."""
    return spark.read.schema(CONSUMED_SCHEMA).parquet(sink_path).select("topic", "partition", "offset", "key", "value")


def read_positions_of(spark: SparkSession, sink_path: str) -> DataFrame:
    """Read positions of a consumer: next offset per topic partition of what it processed."""
    return next_offsets(read_consumed(spark, sink_path))
