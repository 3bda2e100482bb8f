"""Operators over a message log with the Kafka source's columns.

``topic, partition, offset, timestamp, timestamp_type, key, value``. A message
is identified by (topic, partition, offset); an archive may store the same
message more than once as identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions import codec, grammar
from staywatch.functions.timeutil import utc_date

IDENTITY = ["topic", "partition", "offset"]


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a message are identical rows, so they stay identical in any choice
    of columns. Grouping by all columns is a hash aggregate with a map-side partial
    step: even a message stored a huge number of times collapses before the shuffle.
    """
    return log.distinct()


def message_values(log: DataFrame) -> DataFrame:
    """``ts`` and the payload as text (invalid UTF-8 replaced by U+FFFD); the key is dropped."""
    return log.select(F.col("timestamp").alias("ts"), codec.utf8_text(F.col("value")).alias("value"))


def decode_messages(log: DataFrame, strict_keys: bool = True) -> DataFrame:
    """Integer keys and text payloads, as a consumer deserialises them.

    A key that is not 4 bytes fails the job when ``strict_keys``; the check is
    also a filter of its own, so a count that reads no key still runs it.
    """
    if strict_keys:
        key = F.col("key")
        log = log.where(F.when(key.isNull() | (F.octet_length(key) == 4), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("message key is not 4 bytes but "), F.octet_length(key).cast("string")))
        ))
    return log.select(
        "topic",
        "partition",
        "offset",
        codec.int_key(F.col("key"), strict_keys).alias("key"),
        codec.utf8_text(F.col("value")).alias("value"),
    )


def dump_messages(decoded: DataFrame) -> DataFrame:
    """The consumer's printed line per message; null keys and values print as ``null``."""
    return decoded.select(
        F.format_string(
            "topic=%s, partition=%d, offset=%d, key=%s, value=%s",
            F.col("topic"),
            F.col("partition"),
            F.col("offset"),
            F.coalesce(F.col("key").cast("string"), F.lit("null")),
            F.coalesce(F.col("value"), F.lit("null")),
        ).alias("line")
    )


def payload_sessions(log: DataFrame, keep: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Session fields parsed from message payloads (UTF-8 with replacement).

    With ``strict`` any invalid payload (null included) fails the job;
    otherwise invalid payloads are skipped. ``keep`` names log columns carried along.
    """
    text = log.select(*(keep or []), codec.utf8_text(F.col("value")).alias("_payload"))
    parsed = grammar.parsed_fields(text, "_payload", keep or [], strict=strict, what="message payload")
    return parsed.where("valid").drop("valid")


def distinct_sessions(log: DataFrame, keep: list[str] | None = None, segment: str | None = None) -> DataFrame:
    """Session fields of valid payloads, each stored message counted once.

    Copies of a message are identical rows, so parsing (and the segment
    filter) run before the de-duplication: only the identity and the parsed
    fields of valid, kept messages are shuffled, never the raw payloads.
    """
    keep = keep or []
    parsed = payload_sessions(log, keep=[*IDENTITY, *[c for c in keep if c not in IDENTITY]])
    if segment is not None:
        parsed = parsed.where(F.col("gender") == segment)
    return parsed.distinct().select(*keep, "name", "gender", "stay_time")


def payload_class(log: DataFrame) -> DataFrame:
    """Adds ``payload_class``: null_value, not_utf8, malformed or valid (first match wins)."""
    value = F.col("value")
    return log.withColumn(
        "payload_class",
        F.when(value.isNull(), "null_value")
        .when(~codec.is_utf8(value), "not_utf8")
        .when(~grammar.line_is_valid(value.cast("string")), "malformed")
        .otherwise("valid"),
    )


def compact_log(log: DataFrame) -> DataFrame:
    """Latest value per (topic, partition, key bytes); keys whose latest value is null vanish.

    ``max_by`` over the offset keeps one running candidate per key and task,
    so the shuffle carries at most one row per key from each task.
    """
    latest = (
        log.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max_by(F.struct("offset", "value"), "offset").alias("_latest"))
    )
    return latest.where(F.col("_latest.value").isNotNull()).select(
        "topic", "partition", "key", F.col("_latest.offset").alias("offset"), F.col("_latest.value").alias("value")
    )


def expire_old_messages(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Messages inside their topic's retention period.

    Now is the greatest timestamp of the log (a scalar subquery, evaluated once).
    A message stays when its topic is not declared, its policy is not
    ``delete``, or it is at most ``retention_hours`` older than now.
    """
    now = log.select(F.max("timestamp")).scalar()
    policy = catalog.select(
        "topic", F.col("retention_hours").alias("_hours"), F.col("cleanup_policy").alias("_policy")
    )
    joined = distinct_messages(log.select(*IDENTITY, "timestamp")).join(policy, "topic", "left")
    horizon = now - F.make_dt_interval(hours=F.col("_hours"))
    keep = F.col("_policy").isNull() | (F.col("_policy") != "delete") | (F.col("timestamp") >= horizon)
    return joined.where(keep).select(*IDENTITY, "timestamp")


def with_day(log: DataFrame) -> DataFrame:
    """Adds ``day``, the UTC date of the message timestamp."""
    return log.withColumn("day", utc_date(F.col("timestamp")))


def retention_report(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per topic and UTC day: distinct messages and payload bytes, and how many of
    them the topic's retention rule would remove now (see :func:`expire_old_messages`).

    Sizes a clean-up before it runs; topics without a ``delete`` policy remove nothing.
    """
    now = log.select(F.max("timestamp")).scalar()
    policy = catalog.select(
        "topic", F.col("retention_hours").alias("_hours"), F.col("cleanup_policy").alias("_policy")
    )
    msgs = distinct_messages(log.select(*IDENTITY, "timestamp", F.octet_length("value").alias("_bytes")))
    joined = msgs.join(policy, "topic", "left")
    horizon = now - F.make_dt_interval(hours=F.col("_hours"))
    expired = (F.col("_policy") == "delete") & (F.col("timestamp") < horizon)
    expired = F.coalesce(expired, F.lit(False))
    return joined.groupBy("topic", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.sum(F.when(expired, 1).otherwise(0)).cast("bigint").alias("expired_messages"),
        F.coalesce(F.sum(F.when(expired, F.col("_bytes"))), F.lit(0)).cast("bigint").alias("expired_bytes"),
    )

