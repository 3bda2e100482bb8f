"""Health reports over the stored message log: copies, retries, lateness, gaps,
partition spread, payload faults and traffic shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions import codec
from staywatch.functions.timeutil import micros, utc_hour
from staywatch.operators import ordered
from staywatch.operators.messages import IDENTITY, distinct_messages, payload_class
from staywatch.sources.tables import work_dir

# Offsets handled by one window partition in the order-dependent reports.
OFFSET_CHUNK = 1 << 17
# Length of the spans in which retries are looked for, in times the greatest distance of a retry.
NEAR_SPAN = 64


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Identities stored in more than one row, with the number of copies."""
    return (
        log.groupBy(*IDENTITY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def retry_duplicates(log: DataFrame, within_s: int = 2) -> DataFrame:
    """Producer retries: the same non-null key and value again at a later offset of
    the same partition, within ``within_s`` seconds in either direction.

    The original is the greatest such earlier offset. Messages without an identical message nearby in time are set
    aside first: messages of one content hash are put in order of time, within spans of ``NEAR_SPAN`` times ``within_s``
    seconds, and compared with the next one on both sides. Those close to the end of a span are looked at in
    the next one too. The others are cut into time buckets of ``within_s`` seconds. Identical messages of one
    bucket are all near each other, so the one before in offset order is a candidate. A greater offset can only come
    from a neighbouring bucket and must lie between these two; every message lies between two such neighbours in either
    bucket beside its own, so the comparisons grow with the number of messages, not with its square.
    """
    width = within_s * 1_000_000
    content = ["topic", "partition", "key", "value"]
    every = distinct_messages(
        log.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(*IDENTITY, "timestamp", "key", "value")
    ).select(*IDENTITY, "key", "value", micros(F.col("timestamp")).alias("_us"), F.xxhash64(*content).alias("_h"))
    # the span of a message, and those that hold the times up to ``width`` before and after it
    span, before, after = (ordered.chunk_of(F.col("_us") + d, NEAR_SPAN * width) for d in (0, -width, width))
    spread = every.withColumn("_own", span).withColumn("_span", F.explode(F.array_distinct(F.array("_own", before, after))))
    by_time = Window.partitionBy("_h", "_span").orderBy("_us")
    apart = F.least(F.col("_us") - F.lag("_us").over(by_time), F.lead("_us").over(by_time) - F.col("_us"))
    # The nearby part is small and read by every step below, so it is
    # checkpointed once to the shared checkpoint folder.
    work_dir(log.sparkSession)
    msgs = spread.withColumn("_apart", apart).where((F.col("_apart") <= width) & (F.col("_span") == F.col("_own"))).select(*IDENTITY, "key", "value", "_us").checkpoint()
    beside = msgs.withColumn("_bucket", ordered.chunk_of(F.col("_us"), width)).select(
        *content, "offset", "_us", F.explode(F.array(*[F.struct((F.col("_bucket") + d).alias("_bucket"), F.lit(d == 0).alias("_own")) for d in (-1, 0, 1)])).alias("_b")
    ).select(*content, "offset", "_us", "_b.*")
    own = F.when(F.col("_own"), F.struct("offset", "_us"))
    earlier = Window.partitionBy(*content, "_bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    placed = beside.withColumns({"_prev": F.max(own).over(earlier), "_gap": F.count(own).over(earlier)})
    between = placed.where(~F.col("_own")).select(*content, "_bucket", "_gap", F.struct("offset", "_us").alias("_other"))
    near = F.abs(F.col("_us") - F.col("_other._us")) <= width
    found = placed.where("_own").join(between, [*content, "_bucket", "_gap"], "left").groupBy("topic", "partition", "offset", "_us", "_prev").agg(
        F.max(F.when(near, F.col("_other"))).alias("_other"))
    original = F.greatest("_prev", "_other")
    return found.where(original.isNotNull()).select(
        *IDENTITY, original["offset"].alias("original_offset"), (F.col("_us") - original["_us"]).alias("gap_us"))


def late_messages(log: DataFrame, max_delay_s: int = 60) -> DataFrame:
    """Messages whose timestamp lies more than ``max_delay_s`` behind the latest
    timestamp of any lower offset in their partition."""
    msgs = distinct_messages(log.select(*IDENTITY, "timestamp")).withColumn("_us", micros(F.col("timestamp")))
    high = ordered.prefix_max_before(msgs, ["topic", "partition"], "offset", "_us", "_high", OFFSET_CHUNK)
    return high.where(F.col("_high") - F.col("_us") > F.lit(max_delay_s * 1_000_000)).select(
        *IDENTITY, "timestamp", (F.col("_high") - F.col("_us")).alias("delay_us")
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets between each partition's first and last offset."""
    offsets = log.select(*IDENTITY).distinct()
    prev = ordered.prefix_max_before(offsets, ["topic", "partition"], "offset", "offset", "_prev", OFFSET_CHUNK)
    return prev.where(F.col("offset") - F.col("_prev") > 1).select(
        "topic",
        "partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def partition_counts(log: DataFrame) -> DataFrame:
    """Partitions holding at least one message, per topic."""
    return log.select("topic", "partition").distinct().groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions")
    )


def partition_bounds(log: DataFrame) -> DataFrame:
    """First and last offset and time, and distinct messages, per topic partition."""
    return (
        distinct_messages(log.select(*IDENTITY, "timestamp"))
        .groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def partition_skew(log: DataFrame) -> DataFrame:
    """How unevenly each topic's distinct messages spread over its partitions."""
    per_partition = (
        distinct_messages(log.select(*IDENTITY)).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_partition.groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("partitions"),
            F.sum("n").alias("messages"),
            F.max("n").alias("max_messages"),
            F.min("n").alias("min_messages"),
        )
        .withColumn(
            "skew",
            F.col("max_messages").cast("double") / (F.col("messages").cast("double") / F.col("partitions")),
        )
    )


def partition_coverage(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Declared partitions against partitions that hold messages, per topic.

    Both sides are reduced to per-topic rows before the full outer join.
    """
    seen = log.select("topic", "partition").distinct()
    declared = catalog.select("topic", F.col("partitions").alias("declared"))
    flags = seen.join(declared, "topic", "left").groupBy("topic").agg(
        F.count(F.lit(1)).alias("seen"),
        F.first("declared", ignorenulls=True).alias("_declared"),
        F.sum(
            F.when((F.col("partition") < 0) | (F.col("partition") >= F.col("declared")), 1).otherwise(0)
        ).alias("_out"),
    )
    joined = declared.join(flags.drop("_declared"), "topic", "full")
    return joined.select(
        "topic",
        F.col("declared").cast("int").alias("declared"),
        F.coalesce(F.col("seen"), F.lit(0)).cast("bigint").alias("seen"),
        F.when(F.col("declared").isNotNull(), F.coalesce(F.col("_out"), F.lit(0))).cast("bigint").alias("out_of_range"),
        F.when(
            F.col("declared").isNotNull(),
            F.col("declared") - (F.coalesce(F.col("seen"), F.lit(0)) - F.coalesce(F.col("_out"), F.lit(0))),
        ).cast("bigint").alias("empty"),
    )


def key_partition_mismatch(log: DataFrame) -> DataFrame:
    """Messages whose key is not their partition number as 4 big-endian bytes."""
    msgs = distinct_messages(log.select(*IDENTITY, "key"))
    expected = codec.key_bytes(F.col("partition"))
    problem = (
        F.when(F.col("key").isNull(), "null_key")
        .when(F.octet_length("key") != 4, "bad_length")
        .when(F.col("key") != expected, "other_value")
    )
    return msgs.withColumn("problem", problem).where(F.col("problem").isNotNull())


def payload_error_report(log: DataFrame) -> DataFrame:
    """Per topic: distinct messages and how many are valid, null, not UTF-8 or malformed."""
    # Classified where read: only the identity and the class are shuffled to
    # drop copies, never the payloads.
    classes = distinct_messages(payload_class(log.select(*IDENTITY, "value")).drop("value"))

    def count_of(name: str):
        return F.sum(F.when(F.col("payload_class") == name, 1).otherwise(0)).cast("bigint")

    return classes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        count_of("valid").alias("valid"),
        count_of("null_value").alias("null_value"),
        count_of("not_utf8").alias("not_utf8"),
        count_of("malformed").alias("malformed"),
    )


def oversized_payloads(log: DataFrame, limit_bytes: int = 1024) -> DataFrame:
    """Messages whose payload is longer than ``limit_bytes``."""
    big = log.where(F.octet_length("value") > limit_bytes).select(
        *IDENTITY, "timestamp", F.octet_length("value").alias("bytes")
    )
    return distinct_messages(big)


def hourly_topic_volume(log: DataFrame) -> DataFrame:
    """Messages, payload bytes and null payloads per topic and UTC hour."""
    msgs = distinct_messages(log.select(*IDENTITY, "timestamp", F.octet_length("value").alias("_len")))
    return msgs.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("_len"), F.lit(0)).cast("bigint").alias("bytes"),
        F.sum(F.when(F.col("_len").isNull(), 1).otherwise(0)).cast("bigint").alias("null_values"),
    )


def hourly_volume_outliers(log: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Topic hours whose message count lies more than ``z_limit`` population standard
    deviations from the topic's mean hourly count (hours with messages only)."""
    hourly = distinct_messages(log.select(*IDENTITY, "timestamp")).groupBy(
        "topic", utc_hour(F.col("timestamp")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("messages"))
    per_topic = Window.partitionBy("topic")
    scored = hourly.withColumns(
        {
            "_mean": F.avg("messages").over(per_topic),
            "_sd": F.stddev_pop("messages").over(per_topic),
        }
    ).where(F.col("_sd") > 0)
    scored = scored.withColumn("z", (F.col("messages") - F.col("_mean")) / F.col("_sd"))
    return scored.where(F.abs("z") > z_limit).select("topic", "hour", "messages", "z")


def producer_bursts(log: DataFrame, idle_s: int = 300) -> DataFrame:
    """Each partition's traffic split at idle periods longer than ``idle_s`` seconds."""
    msgs = distinct_messages(log.select(*IDENTITY, "timestamp"))
    bursts = ordered.gap_sessions(msgs, ["topic", "partition"], "timestamp", idle_s)
    return bursts.select(
        "topic",
        "partition",
        F.col("session_start").alias("burst_start"),
        F.col("last_ts").alias("burst_end"),
        F.col("rows").alias("messages"),
    )
