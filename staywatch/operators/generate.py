"""Reproducible synthetic session traffic, sized by plan parameters.

Per plan, partition ``p``, burst ``b`` and row ``i`` of the burst:

* name index ``j = (i + 314) mod 27``; the name is ``kafka`` followed by ``j + 1``;
* gender ``male`` for ``j < 9``, otherwise ``female``;
* stay: the first eight hex digits of MD5(``"seed:p:b:i"``) as an unsigned
  integer, mod 3 (0, 1 or 2);
* timestamp: plan start plus ``b * period_s`` seconds.

Every value depends only on (plan, p, b, i), never on task layout, so any
number of tasks produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions import codec

# The producer's name rotation: 27 names, starting each burst 314 rows in, with
# the first nine indexes male and the rest female.
NAME_COUNT = 27
NAME_SHIFT = 314
MALE_NAMES = 9
NAME_PREFIX = "kafka"

# Rows generated by one task before the plan is split further.
ROWS_PER_SLICE = 200_000

def burst_slices(plans: DataFrame, slice_rows: int = ROWS_PER_SLICE, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (plan, partition, burst, slice of at most ``slice_rows`` rows); plans without any have none."""
    return slices_of_bursts(plans.select("*", F.explode(_numbers(_count("bursts"))).alias("burst")), slice_rows, carry)


def slices_of_bursts(bursts: DataFrame, slice_rows: int = ROWS_PER_SLICE, carry: tuple[str, ...] = ()) -> DataFrame:
    """The slices, in every partition, of plans with a column ``burst``."""
    partitions = bursts.select("plan_id", "seed", "start_at", "period_s", "burst_rows", *carry, "burst",
                               F.explode(_numbers(_count("partitions"))).alias("partition"))
    return partitions.select("*", F.explode(_numbers(F.ceil(_count("burst_rows") / F.lit(slice_rows)).cast("int"))).alias("slice"))


def _count(name: str) -> Column:
    return F.greatest(F.col(name), F.lit(0))


def _numbers(n: Column) -> Column:
    """Array of 0 to n - 1, empty for n = 0."""
    return F.slice(F.sequence(F.lit(0), n), 1, n)


def rows_of_slices(slices: DataFrame, slice_rows: int = ROWS_PER_SLICE, carry: tuple[str, ...] = ()) -> DataFrame:
    """Expand burst slices into session rows with the rotation and seeded stays."""
    first = F.col("slice") * F.lit(slice_rows)
    last = F.least(first + F.lit(slice_rows), F.col("burst_rows")) - 1
    rows = slices.select("*", F.explode(F.sequence(first, last)).alias("row_in_burst"))
    j = F.pmod(F.col("row_in_burst") + F.lit(NAME_SHIFT), F.lit(NAME_COUNT))
    digest = F.md5(F.concat_ws(":", "seed", "partition", "burst", "row_in_burst"))
    stay = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(3)).cast("int")
    return rows.select(
        F.col("plan_id").cast("bigint").alias("plan_id"),
        F.col("partition").cast("int").alias("partition"),
        F.col("burst").cast("int").alias("burst"),
        F.col("row_in_burst").cast("int").alias("row_in_burst"),
        F.concat(F.lit(NAME_PREFIX), (j + 1).cast("string")).alias("name"),
        F.when(j < MALE_NAMES, "male").otherwise("female").alias("gender"),
        stay.alias("stay_time"),
        (F.col("start_at") + F.make_dt_interval(secs=(F.col("burst") * F.col("period_s")).cast("decimal(18,6)"))).alias("ts"),
        *carry,
    )


def generate_sessions(plans: DataFrame, tasks: int | None = None, slice_rows: int = ROWS_PER_SLICE,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """All rows of every plan.

    The plan table is tiny, so it is first expanded to burst slices, which are
    spread round-robin over ``tasks`` tasks (default: the session's shuffle
    partitions) before the rows are generated; no task builds more than one
    slice at a time and the work grows with the plans, not with one task.
    ``carry`` names plan columns copied onto every row (such as ``topic``).
    """
    slices = burst_slices(plans, slice_rows, carry)
    n = tasks or int(plans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows_of_slices(slices.repartition(n), slice_rows, carry)


def session_messages(sessions: DataFrame, topic: F.Column, partition: F.Column) -> DataFrame:
    """Keyed messages: key = partition as 4 bytes, value = ``name,gender,stay``."""
    return sessions.select(
        topic.alias("topic"),
        partition.cast("int").alias("partition"),
        codec.key_bytes(partition).alias("key"),
        codec.session_payload(F.col("name"), F.col("gender"), F.col("stay_time")).alias("value"),
        F.col("ts").alias("timestamp"),
    )
