"""The synthetic session traffic as a paced stream.

A ``rate-micro-batch`` source emits one tick per micro-batch; tick ``k`` stands
for ``k * tick_s`` seconds after the start, where ``tick_s`` divides every
plan's period. At tick ``k`` each plan emits burst ``b`` when
``b * period_s == k * tick_s``, for every one of its partitions. The ticks
are the source's checkpointed offsets, so a restart neither repeats nor skips
a burst. ``pace`` scales the trigger interval: 1 runs in real time, 0 as fast as
the cluster allows (for backfills and tests).
"""

from __future__ import annotations

import math
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staywatch.operators import generate


def tick_seconds(plans: DataFrame) -> int:
    """Greatest common divisor of the plans' periods (a handful of distinct values)."""
    periods = [r[0] for r in plans.select("period_s").distinct().collect()]
    return reduce(math.gcd, periods) if periods else 1


def last_tick(plans: DataFrame, tick_s: int) -> int:
    """Tick of the last burst of any plan."""
    row = plans.agg(F.max((F.col("bursts") - 1) * F.col("period_s"))).first()
    return int((row[0] or 0) // tick_s)


def burst_stream(spark: SparkSession, plans: DataFrame, tick_s: int, slice_rows: int = generate.ROWS_PER_SLICE,
                 tasks: int | None = None, ticks_per_batch: int = 1) -> DataFrame:
    """Session rows of every burst, released at the burst's tick.

    A plan's burst is due at every ``period_s / tick_s``-th tick until its last one. The plans join the ticks by
    that step, a number that few plans share, so a micro-batch makes only the bursts that are due; their
    slices are spread over ``tasks`` tasks before the rows are generated.
    """
    plans = plans.withColumn("step", (F.col("period_s") / F.lit(tick_s)).cast("bigint"))
    steps = sorted(row[0] for row in plans.select("step").distinct().collect())
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", ticks_per_batch)
        .option("numPartitions", 1)
        .load()
        .select(F.col("value").alias("tick"))
    )
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    due = ticks.withColumn("step", F.explode(F.array(*[F.lit(step).cast("bigint") for step in steps]))).where("tick % step = 0")
    bursts = due.join(plans, "step").withColumn("burst", (F.col("tick") / F.col("step")).cast("int")).where("burst < bursts")
    due = generate.slices_of_bursts(bursts, slice_rows).repartition(n)
    return generate.rows_of_slices(due, slice_rows)


def start_session_stream(spark: SparkSession, plans: DataFrame, sink_path: str, checkpoint: str,
                         pace: float = 1.0, ticks_per_batch: int | None = None) -> tuple[StreamingQuery, int]:
    """Start the paced generator writing to a Parquet sink.

    Returns the query and the id of the micro-batch that releases the last
    burst; :func:`run_until_batch` stops the query once it is committed.

    A paced stream releases one tick per micro-batch. Unpaced (``pace=0``) it
    releases ``ticks_per_batch`` ticks per micro-batch (default 32); a burst
    always lies whole inside one micro-batch. Keep the same value when
    restarting from a checkpoint.
    """
    tick_s = tick_seconds(plans)
    per_batch = ticks_per_batch or (1 if pace > 0 else 32)
    rows = burst_stream(spark, plans, tick_s, ticks_per_batch=per_batch)
    query = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{max(pace * tick_s, 0.0)} seconds")
        .format("parquet")
        .start(sink_path)
    )
    return query, last_tick(plans, tick_s) // per_batch


def committed_batch(query: StreamingQuery) -> int | None:
    """Id of the last micro-batch the query has committed, or None before the first."""
    progress = query.lastProgress
    return None if not progress else int(progress["batchId"])


def run_until_batch(query: StreamingQuery, batch_id: int, poll_s: float = 0.2, timeout_s: float | None = None) -> None:
    """Wait until the query has committed micro-batch ``batch_id``, then stop it."""
    started = time.monotonic()
    while query.isActive:
        done = committed_batch(query)
        if done is not None and done >= batch_id:
            break
        if timeout_s is not None and time.monotonic() - started > timeout_s:
            break
        query.awaitTermination(poll_s)
    query.stop()
    if query.exception():
        raise query.exception()
