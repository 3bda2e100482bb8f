"""Delivery of messages to consumer groups: when a group had processed each message, what it
lost to retention, and copies of the log on a topic keyed by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions import codec, grammar
from staywatch.functions.timeutil import MICROS_PER_SECOND, micros, utc_date
from staywatch.operators import ordered
from staywatch.operators.messages import IDENTITY, distinct_messages, payload_sessions
from staywatch.operators.offsets import GROUP_KEY, POSITION_KEY
from staywatch.sources.tables import work_dir

OFFSET_CHUNK = 1 << 17
"""Offsets handled by one window partition."""
MINUTE = 60 * MICROS_PER_SECOND


def processed_at(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """``group_id`` and ``done_us`` for every row of ``messages`` and every group that commits for its partition.

    ``done_us`` is the earliest commit time, in microseconds, among the group's commits beyond the message's offset,
    null if there is none; repeated and backward commits change nothing. Messages and commits are put in one
    descending order of positions, in which the earliest commit so far is a running minimum.
    """
    readers = commits.select(*GROUP_KEY).distinct()
    rows = messages.join(readers, POSITION_KEY).withColumns({"_at": -F.col("offset"), "_time": F.lit(None).cast("long")})
    marks = commits.groupBy(*GROUP_KEY, "next_offset").agg(F.min("committed_at").alias("committed_at")).select(
        *GROUP_KEY, (-F.col("next_offset")).alias("_at"), (-micros(F.col("committed_at"))).alias("_time"))
    both = rows.unionByName(marks, allowMissingColumns=True)
    found = ordered.prefix_max_before(both, GROUP_KEY, "_at", "_time", "_done", OFFSET_CHUNK)
    return found.where(F.col("offset").isNotNull()).select("group_id", *messages.columns, (-F.col("_done")).alias("done_us"))


def consumption_delay(log: DataFrame, commits: DataFrame, percent: int = 95) -> DataFrame:
    """How long messages waited for each consumer group, per topic and UTC day of the message.

    Returns ``messages``, those ``undone`` so far, and over the others the greatest wait and the least
    one that ``percent`` % don't exceed, in microseconds.
    """
    keys = ["group_id", "topic", "day"]
    work_dir(log.sparkSession)  # sets the checkpoint folder if the session has none
    done = processed_at(distinct_messages(log.select(*IDENTITY, "timestamp")), commits)
    waits = done.select("group_id", "topic", utc_date(F.col("timestamp")).alias("day"), (F.col("done_us") - micros(F.col("timestamp"))).alias("wait")).checkpoint()
    totals = waits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("wait").isNull()).alias("undone"), F.max("wait").alias("max_wait_us"))
    usual = ordered.exact_percentile(waits.where("wait is not null"), keys, "wait", percent, f"p{percent}_wait_us")
    return totals.join(usual, keys, "left").select(*keys, "messages", "undone", f"p{percent}_wait_us", "max_wait_us")


def lost_unread_messages(log: DataFrame, commits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Messages that a topic's retention removed before a consumer group had read them, with their payload.

    Now is the greatest timestamp of the log. A message of a topic with policy ``delete`` expires ``retention_hours``
    after its timestamp. Payloads join only the lost messages; the search runs over offsets and times.
    """
    now = log.select(F.max("timestamp")).scalar()
    expiring = catalog.where("cleanup_policy = 'delete'").select("topic", "retention_hours")
    expires = F.col("timestamp") + F.make_dt_interval(hours=F.col("retention_hours"))
    gone = log.join(expiring, "topic").withColumn("expires_at", expires).where(F.col("expires_at") < now)
    found = processed_at(gone.select(*IDENTITY, "expires_at").distinct(), commits)
    lost = found.where(F.col("done_us").isNull() | (F.col("done_us") > micros(F.col("expires_at")))).select("group_id", *IDENTITY)
    payloads = gone.select(*IDENTITY, "timestamp", "expires_at", "value").distinct()
    return lost.join(payloads, IDENTITY).select("group_id", *IDENTITY, "timestamp", "expires_at", "value")


def keyed_by_user(log: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Valid messages of ``log`` for a new topic on which each user's messages share a partition and keep their order.

    Returns where each was stored (``source_*``), and its new ``topic``, ``partition``, gap-free ``offset`` from 0 on,
    ``key`` (the name), ``value`` and ``timestamp``. A partition is ordered by time; it is numbered minute by
    minute with the number of messages in earlier minutes added, so a very active user doesn't fill one task.
    """
    places = [f"source_{name}" for name in IDENTITY]
    source = [F.col(name).alias(place) for name, place in zip(IDENTITY, places)]
    target = F.pmod(F.xxhash64("name"), F.lit(partitions)).cast("int")
    valid = payload_sessions(log, keep=[*IDENTITY, "timestamp", "value"]).select(*source, "value", "timestamp", target.alias("partition")).distinct()
    # The join needs keys that are not null. Said here, it holds for both sides, which then share one scan and one shuffle.
    valid = valid.withColumn("_minute", ordered.chunk_of(micros(F.col("timestamp")), MINUTE)).where("partition is not null and _minute is not null")
    earlier = Window.partitionBy("partition").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = valid.groupBy("partition", "_minute").agg(F.count(F.lit(1)).alias("_n")).select(
        "partition", "_minute", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("partition", "_minute").orderBy("timestamp", *places))
    # the name is read from the payload again, which is less to shuffle
    return valid.join(minutes, ["partition", "_minute"]).select(
        *places, F.lit(topic).alias("topic"), "partition", (F.col("_before") + place - 1).alias("offset"),
        codec.text_bytes(grammar.name_text(codec.utf8_text(F.col("value")))).alias("key"), "value", "timestamp")
