"""Subscriptions to stay topics: a Kafka cluster, or a stored log read as a stream.

A source is a dict: ``{"format": "kafka", "options": {"kafka.bootstrap.servers":
..., ...}}`` or ``{"format": "parquet", "path": <log folder>}``. Either way the
stream has the Kafka source's columns (topic, partition, offset, timestamp,
timestamp_type, key, value). Options pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.sources.tables import MESSAGE_LOG

LOG_COLUMNS = [f.name for f in MESSAGE_LOG.fields]


def topic_list(topics: str | list[str]) -> list[str]:
    """Topic names from a comma-separated list, repeats dropped, order kept, names exact."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return list(dict.fromkeys(n for n in names if n != ""))


def kafka_source(servers: str, **options: str) -> dict:
    """A Kafka subscription source; extra options pass through unchanged."""
    return {"format": "kafka", "options": {"kafka.bootstrap.servers": servers, **options}}


def log_source(path: str, **options: str) -> dict:
    """A stored log folder (Parquet) read as a stream; every file arrives once."""
    return {"format": "parquet", "path": path, "options": options}


def from_kafka(messages: DataFrame) -> DataFrame:
    """Messages with the names of Spark's Kafka source, under the names of the stored log."""
    return messages.withColumnRenamed("timestampType", "timestamp_type").select(*LOG_COLUMNS)


def read_topics(spark: SparkSession, source: dict, topics: str | list[str], start: str = "latest") -> DataFrame:
    """Stream the raw messages of the listed topics.

    On Kafka, ``start`` is the starting offset policy (``latest`` or
    ``earliest``). A stored log has no live end, so all of its files are read;
    the topic filter on a log partitioned by topic prunes whole folders.
    """
    names = topic_list(topics)
    if source["format"] == "kafka":
        return (
            spark.readStream.format("kafka")
            .options(**source.get("options", {}))
            .option("subscribe", ",".join(names))
            .option("startingOffsets", start)
            .load()
            .transform(from_kafka)
        )
    stream = (
        spark.readStream.schema(MESSAGE_LOG)
        .options(**source.get("options", {}))
        .format(source["format"])
        .load(source["path"])
    )
    return stream.where(F.col("topic").isin(*names)).select(*LOG_COLUMNS)
