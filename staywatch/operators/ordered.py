"""Order-dependent steps that stay parallel when one key is very hot.

A window partitioned by a key puts every row of that key into one task. When a
single topic partition or user holds a large share of all rows, that task
becomes the whole job. The helpers here cut each key's order range into chunks
of fixed width, do the ordered work inside each (key, chunk) with a window, and
carry what earlier chunks contribute through a small per-chunk table that has
one row per non-empty chunk. The carry table is joined back on (key, chunk),
which is also the window's partitioning, so the large side is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunk_of(order: Column, width: int) -> Column:
    """Index of the width-``width`` range holding ``order`` (exact for negative values too)."""
    return ((order - F.pmod(order, F.lit(width))) / F.lit(width)).cast("bigint")


def prefix_max_before(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                      width: int) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``keys`` whose
    ``order`` (an integer column) is strictly lower than this row's; null if none.

    Rows with equal ``order`` do not see each other. ``width`` bounds the order
    range handled by one window partition.
    """
    chunked = df.withColumn("_chunk", chunk_of(F.col(order), width))
    local = Window.partitionBy(*keys, "_chunk").orderBy(F.col(order)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        chunked.groupBy(*keys, "_chunk")
        .agg(F.max(value).alias("_chunk_max"))
        .withColumn("_carry", F.max("_chunk_max").over(before))
        .drop("_chunk_max")
    )
    # A null-safe condition keeps the optimiser from adding not-null filters to
    # the carry side only, so both sides share one scan and one shuffle of df.
    carry = carry.select(*[F.col(k).alias(f"_c_{k}") for k in [*keys, "_chunk"]], "_carry")
    condition = [chunked[k].eqNullSafe(carry[f"_c_{k}"]) for k in [*keys, "_chunk"]]
    joined = chunked.join(carry, condition, "left").drop(*[f"_c_{k}" for k in [*keys, "_chunk"]])
    return joined.withColumn(
        out, F.greatest(F.max(value).over(local), F.col("_carry"))
    ).drop("_chunk", "_carry")


def gap_sessions(df: DataFrame, keys: list[str], ts: str, gap_s: int,
                 measures: dict[str, Column] | None = None) -> DataFrame:
    """Split each key's rows into sessions separated by silences longer than ``gap_s``.

    A new session starts at a key's first row and wherever a timestamp lies
    more than ``gap_s`` seconds after the previous one; equal timestamps share
    a session. Rows are first cut into time chunks exactly ``gap_s`` wide: no
    silence longer than ``gap_s`` fits inside one chunk, so each chunk lies in a
    single session and can be reduced by a plain grouped aggregate (with a
    map-side partial step, safe for hot keys). Sessions are then stitched from
    the per-chunk rows, of which a key has at most one per ``gap_s`` of time.

    Returns one row per session: ``keys``, ``session_start``, ``last_ts``,
    ``rows`` and one column per entry of ``measures`` (sums).
    """
    gap_us = gap_s * 1_000_000
    measures = measures or {}
    us = F.unix_micros(F.col(ts))
    per_chunk = (
        df.withColumn("_us", us)
        .withColumn("_chunk", chunk_of(F.col("_us"), gap_us))
        .groupBy(*keys, "_chunk")
        .agg(
            F.min("_us").alias("_first"),
            F.max("_us").alias("_last"),
            F.count(F.lit(1)).alias("_rows"),
            *[F.sum(expr).alias(name) for name, expr in measures.items()],
        )
    )
    order = Window.partitionBy(*keys).orderBy("_chunk")
    starts = per_chunk.withColumn(
        "_new",
        F.when(
            F.lag("_last").over(order).isNull()
            | (F.col("_first") - F.lag("_last").over(order) > F.lit(gap_us)),
            1,
        ).otherwise(0),
    ).withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        starts.groupBy(*keys, "_session")
        .agg(
            F.timestamp_micros(F.min("_first")).alias("session_start"),
            F.timestamp_micros(F.max("_last")).alias("last_ts"),
            F.sum("_rows").alias("rows"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .drop("_session")
    )


def running_total(df: DataFrame, keys: list[str], order: str, value: str, out: str, width: int) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``keys`` up to this row's ``order``, ties included.

    ``width`` bounds the order range handled by one window partition, as in :func:`prefix_max_before`.
    """
    chunked = df.withColumn("_chunk", chunk_of(F.col(order), width))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunked.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_sum")).withColumn("_carry", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    carry = carry.select(*[F.col(k).alias(f"_c_{k}") for k in [*keys, "_chunk"]], "_carry")
    condition = [chunked[k].eqNullSafe(carry[f"_c_{k}"]) for k in [*keys, "_chunk"]]
    local = Window.partitionBy(*keys, "_chunk").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    return chunked.join(carry, condition).withColumn(out, F.col("_carry") + F.sum(value).over(local)).drop(
        "_chunk", "_carry", *[f"_c_{k}" for k in [*keys, "_chunk"]])


def exact_percentile(df: DataFrame, keys: list[str], value: str, percent: int, out: str) -> DataFrame:
    """``keys`` and ``out``: the least ``value`` (a long, not null) of the group that at least ``percent`` % of its rows don't exceed.

    Values are counted in ranges of 2^24, then 2^12 inside the range that holds the wanted rank, then one
    by one, so a group of any size is never sorted or held in one task. ``df`` is read three times.
    """
    found = df.groupBy(*keys).agg(F.expr(f"(count(*) * {percent} + 99) div 100").alias("_rank")).withColumn("_in", F.lit(0).cast("long"))
    narrower = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    for shift, last in ((24, 63), (12, 24), (0, 12)):
        inside = F.lit(0).cast("long") if last == 63 else F.shiftright(value, last)
        counts = df.withColumn("_in", inside).join(found, [*keys, "_in"]).groupBy(
            *keys, "_rank", F.shiftright(value, shift).alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
        counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(narrower), F.lit(0)))
        found = counts.where((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_n"))).select(
            *keys, (F.col("_rank") - F.col("_before")).alias("_rank"), F.col("_part").alias("_in"))
    return found.select(*keys, F.col("_in").alias(out))
