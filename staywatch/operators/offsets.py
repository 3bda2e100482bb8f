"""Read positions: next offsets, merging positions, consumer lag and commit history.

Positions are tables ``(topic, partition, next_offset)``, never map columns, so
they join, merge and scale like any other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.timeutil import micros
from staywatch.operators import ordered

POSITION_KEY = ["topic", "partition"]
GROUP_KEY = ["group_id", "topic", "partition"]

# Commit time range (one day, in microseconds) handled by one window partition.
COMMIT_CHUNK = 86_400 * 1_000_000

# Offsets per chunk when counting messages behind a position.
OFFSET_CHUNK = 1 << 17


def next_offsets(log: DataFrame) -> DataFrame:
    """Next offset to read per topic partition: the greatest stored offset plus one."""
    return log.groupBy(*POSITION_KEY).agg((F.max("offset") + 1).alias("next_offset"))


def merge_offsets(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Fold new positions into stored ones, keeping the greater; never moves back."""
    both = stored.select(*POSITION_KEY, "next_offset").unionByName(new.select(*POSITION_KEY, "next_offset"))
    return both.groupBy(*POSITION_KEY).agg(F.max("next_offset").alias("next_offset"))


def committed_positions(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Greatest committed next_offset per (group, topic, partition), whatever the commit order."""
    if group_id is not None:
        commits = commits.where(F.col("group_id") == group_id)
    return commits.groupBy(*GROUP_KEY).agg(F.max("next_offset").alias("next_offset"))


def read_positions(commits: DataFrame) -> DataFrame:
    """Position table from commit history: greatest next_offset per (group, topic,
    partition), with the earliest commit time among commits carrying it.

    Order, batching and repeats do not matter: the result is a max over
    (next_offset, -commit time), an associative and commutative merge.
    """
    best = commits.groupBy(*GROUP_KEY).agg(
        F.max(F.struct(F.col("next_offset"), (-micros(F.col("committed_at"))).alias("neg_us"))).alias("_b")
    )
    return best.select(
        *GROUP_KEY,
        F.col("_b.next_offset").alias("next_offset"),
        F.timestamp_micros(-F.col("_b.neg_us")).alias("committed_at"),
    )


def consumer_lag(commits: DataFrame, log: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """How far each group's committed position trails the end of each partition.

    ``messages_behind`` counts distinct stored offsets at or above the
    committed position. Offsets are first counted per (partition, chunk of
    ``chunk`` offsets); chunks after the one holding a position add their
    count, and only the chunk holding the position is counted row by row. A
    partition holding a large share of the log is therefore never joined as a
    whole, and no per-message data is broadcast or collected.
    """
    committed = committed_positions(commits).withColumnRenamed("next_offset", "committed")
    offsets = log.select(*POSITION_KEY, "offset").distinct().withColumn("_chunk", ordered.chunk_of(F.col("offset"), chunk))
    chunks = offsets.groupBy(*POSITION_KEY, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    log_end = chunks.groupBy(*POSITION_KEY).agg((F.max("_hi") + 1).alias("log_end"))
    position_chunk = committed.withColumn("_at", ordered.chunk_of(F.col("committed"), chunk))
    later_chunks = (
        chunks.join(position_chunk, POSITION_KEY)
        .where(F.col("_chunk") > F.col("_at"))
        .groupBy(*GROUP_KEY)
        .agg(F.sum("_n").alias("_later"))
    )
    same_chunk = (
        offsets.join(position_chunk.withColumnRenamed("_at", "_chunk"), [*POSITION_KEY, "_chunk"])
        .where(F.col("offset") >= F.col("committed"))
        .groupBy(*GROUP_KEY)
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    return (
        committed.join(log_end, POSITION_KEY, "left")
        .join(later_chunks, GROUP_KEY, "left")
        .join(same_chunk, GROUP_KEY, "left")
        .select(
            *GROUP_KEY,
            "committed",
            "log_end",
            (F.col("log_end") - F.col("committed")).alias("offset_lag"),
            (F.coalesce(F.col("_later"), F.lit(0)) + F.coalesce(F.col("_same"), F.lit(0))).cast("bigint")
            .alias("messages_behind"),
        )
    )


def offset_commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits below the greatest position committed strictly earlier by the same
    group for the same partition, with that previous maximum and the distance."""
    distinct = commits.select(*GROUP_KEY, "committed_at", "next_offset").distinct()
    distinct = distinct.withColumn("_us", micros(F.col("committed_at")))
    with_prev = ordered.prefix_max_before(distinct, GROUP_KEY, "_us", "next_offset", "previous_max", COMMIT_CHUNK)
    return with_prev.where(F.col("next_offset") < F.col("previous_max")).select(
        *GROUP_KEY,
        "committed_at",
        "next_offset",
        "previous_max",
        (F.col("previous_max") - F.col("next_offset")).alias("behind"),
    )


def consumer_group_summary(commits: DataFrame, log: DataFrame) -> DataFrame:
    """One row per consumer group: partitions it commits for, total offset lag and
    messages behind, backward commits, and its first and last commit time."""
    lag = consumer_lag(commits, log).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("offset_lag").alias("offset_lag"),
        F.sum("messages_behind").alias("messages_behind"),
    )
    backward = offset_commit_regressions(commits).groupBy("group_id").agg(F.count(F.lit(1)).alias("regressions"))
    times = commits.groupBy("group_id").agg(
        F.min("committed_at").alias("first_commit"), F.max("committed_at").alias("last_commit")
    )
    return (
        lag.join(times, "group_id")
        .join(backward, "group_id", "left")
        .select(
            "group_id", "partitions", "offset_lag", "messages_behind",
            F.coalesce(F.col("regressions"), F.lit(0)).cast("bigint").alias("regressions"),
            "first_commit", "last_commit",
        )
    )

