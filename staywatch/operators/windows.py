"""Event-time window totals per name: sliding, incremental and tumbling.

Windows are ``[start, start + window)`` for every ``start`` that is a multiple
of the slide since 1970-01-01 UTC, so a row counts in ``window / slide``
windows. The window must be a multiple of the slide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions.timeutil import MICROS_PER_SECOND, micros

def check_window(window_s: int, slide_s: int) -> int:
    """Windows per row; raises when the window is not a positive multiple of the slide."""
    if window_s <= 0 or slide_s <= 0 or window_s % slide_s:
        raise ValueError(f"window {window_s}s must be a positive multiple of slide {slide_s}s")
    return window_s // slide_s


def segment_rows(records: DataFrame, segment: str = "female", ts: str = "ts") -> DataFrame:
    """Rows of the segment with a timestamp and a stay: the input of the window totals."""
    return records.where(
        (F.col("gender") == segment) & F.col(ts).isNotNull() & F.col("stay_time").isNotNull()
    )


def sliding_sum(df: DataFrame, window_s: int = 3_600, slide_s: int = 600, key: str = "name",
                measure: str = "stay_time", ts: str = "ts") -> DataFrame:
    """Per-key sum over sliding windows with Spark's ``window()``.

    Each row is expanded into its ``window / slide`` windows and summed with a
    partial aggregate before the shuffle. Works on streams as well (append mode
    after a watermark on ``ts``).
    """
    check_window(window_s, slide_s)
    win = F.window(F.col(ts), f"{window_s} seconds", f"{slide_s} seconds")
    return (
        df.groupBy(win.alias("w"), F.col(key).alias("name"))
        .agg(F.sum(F.col(measure).cast("bigint")).alias("total"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "name", "total")
    )


def sliding_sum_incremental(df: DataFrame, window_s: int = 3_600, slide_s: int = 600, key: str = "name",
                            measure: str = "stay_time", ts: str = "ts") -> DataFrame:
    """The same totals built from per-slide partial sums.

    Rows are first summed per (slide, key), which shrinks the data to at most
    one row per key and slide. In a batch, a key's windows are then a running sum over its slides (see
    :func:`slide_windows`). On a stream the partial sums are copied into the ``window / slide`` windows that contain
    them, by event-time windows chained through ``window_time`` (append mode after a watermark on ``ts``).
    Equals :func:`sliding_sum`.
    """
    check_window(window_s, slide_s)
    partial = df.groupBy(F.window(F.col(ts), f"{slide_s} seconds").alias("_slide"), F.col(key).alias("name")).agg(
        F.sum(F.col(measure).cast("bigint")).alias("_part")
    )
    if not df.isStreaming:
        return slide_windows(partial.select("name", F.unix_seconds("_slide.start").alias("start"), F.col("_part").alias("part")), window_s, slide_s)
    win = F.window(F.window_time("_slide"), f"{window_s} seconds", f"{slide_s} seconds")
    return (
        partial.groupBy(win.alias("w"), "name")
        .agg(F.sum("_part").alias("total"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "name", "total")
    )


def sliding_sum_grouped(df: DataFrame, window_s: int = 3_600, slide_s: int = 600, key: str = "name",
                        measure: str = "stay_time", ts: str = "ts", together: int = 12) -> DataFrame:
    """The same totals, with ``together`` consecutive windows of a name held in one row.

    A row is copied into one or two such groups (more if a window is longer than a group), not into all of its
    ``window / slide`` windows, so a stream keeps far less state. In return it emits a window only when the last one
    of its group closes: this suits replays, whose windows all close at the end of input. Windows without any
    ``measure`` are left out.
    """
    held = check_window(window_s, slide_s)
    group = F.window(F.col(ts), f"{together * slide_s + window_s - slide_s} seconds", f"{together * slide_s} seconds")
    rows = df.select(group.alias("_group"), F.col(key).alias("name"), F.col(ts).alias("_ts"), F.col(measure).cast("bigint").alias("_part"))
    slide = F.floor((micros(F.col("_ts")) - micros(F.col("_group.start"))) / (slide_s * MICROS_PER_SECOND))
    totals = rows.withColumn("_slide", slide).groupBy("_group", "name").agg(
        *[F.sum(F.when(F.col("_slide").between(i, i + held - 1), F.col("_part"))).alias(f"_{i}") for i in range(together)])
    start = F.unix_seconds("_group.start")
    windows = F.array(*[F.struct((start + i * slide_s).alias("start"), F.col(f"_{i}").alias("total")) for i in range(together)])
    return totals.select("name", F.explode(windows).alias("_w")).where(F.col("_w.total").isNotNull()).select(
        F.timestamp_seconds("_w.start").alias("window_start"), F.timestamp_seconds(F.col("_w.start") + window_s).alias("window_end"),
        "name", F.col("_w.total").alias("total"))


def slide_windows(slides: DataFrame, window_s: int, slide_s: int) -> DataFrame:
    """Window totals from ``name, start, part``: one sum for each name and slide, ``start`` in seconds since 1970.

    A slide enters the totals at the first window end after it and leaves them one window later, so a running sum
    over both changes gives each total. Only names and slides are shuffled and sorted, not their copies in every
    window, and a filter on ``total`` applies before the windows are listed. A name has at most one row per slide.
    """
    first = F.col("start") + slide_s
    part, known = F.col("part"), F.col("part").isNotNull().cast("int")
    changes = slides.repartition("name").select("name", F.explode(F.array(
        F.struct(first.alias("end"), part.alias("part"), known.alias("known"), F.lit(1).alias("slides")),
        F.struct((first + window_s).alias("end"), (-part).alias("part"), (-known).alias("known"), F.lit(-1).alias("slides")),
    )).alias("_c")).select("name", "_c.*")
    order = Window.partitionBy("name").orderBy("end")
    so_far = order.rangeBetween(Window.unboundedPreceding, 0)
    held = changes.select(
        "name", "end", F.lead("end").over(order).alias("_next"), F.sum("slides").over(so_far).alias("_slides"),
        F.when(F.sum("known").over(so_far) > 0, F.sum("part").over(so_far)).alias("total"),
    ).where((F.col("_slides") > 0) & (F.col("_next") > F.col("end")))
    ends = F.sequence("end", F.col("_next") - slide_s, F.lit(slide_s).cast("bigint"))
    return held.select("name", "total", F.explode(ends).alias("_end")).select(
        F.timestamp_seconds(F.col("_end") - window_s).alias("window_start"), F.timestamp_seconds("_end").alias("window_end"), "name", "total")


def tumbling_sum(df: DataFrame, window_s: int = 3_600, key: str = "name", measure: str = "stay_time",
                 ts: str = "ts") -> DataFrame:
    """Per-key sums in fixed, non-overlapping windows."""
    return sliding_sum(df, window_s, window_s, key, measure, ts)


def above_window_share(totals: DataFrame, window_s: int = 3_600, share: float = 0.9) -> DataFrame:
    """Window totals strictly above ``share`` of the window length in seconds.

    For integer totals the comparison is exact: the cut-off is compared as a
    decimal, not a binary fraction.
    """
    cutoff = F.lit(share).cast("decimal(20,6)") * F.lit(window_s)
    return totals.where(F.col("total").cast("decimal(38,6)") > cutoff)


def window_alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerting windows per name, with the first and last alerting window end."""
    return alerts.groupBy("name").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("window_end").alias("first_end"),
        F.max("window_end").alias("last_end"),
    )


def sustained_heavy_streaks(alerts: DataFrame, slide_s: int = 600) -> DataFrame:
    """Runs of a name's alerting windows whose starts step by exactly one slide.

    A streak number is the window start (in slides) minus the alert's rank
    among the name's windows: constant along a run, different between runs.
    The ranking runs over alerts only, one row per alerting window.
    """
    step = slide_s * MICROS_PER_SECOND
    us = micros(F.col("window_start"))
    order = Window.partitionBy("name").orderBy("window_start")
    runs = alerts.withColumn(
        "_run", (us / F.lit(step)).cast("bigint") - F.row_number().over(order)
    )
    return runs.groupBy("name", "_run").agg(
        F.min("window_start").alias("streak_start"),
        F.max("window_end").alias("streak_end"),
        F.count(F.lit(1)).alias("windows"),
    ).drop("_run")


def alert_latency(messages: DataFrame, sessions: DataFrame, delays_s: tuple[int, ...] = (0, 600, 3_600, 21_600),
                  window_s: int = 3_600, slide_s: int = 600, share: float = 0.9) -> DataFrame:
    """When a stream would emit each window alert, and what it would miss, for several watermark delays.

    ``messages`` holds ``timestamp, landed_at`` of every distinct message, ``sessions`` the same and
    ``name, stay_time`` of those that count. A window is emitted when the first message lands whose timestamp
    is at or after its end plus the delay; ``total`` sums the stays landed by then, ``full_total`` all of them.
    Windows that would never be emitted have a null ``emitted_at`` and ``total``. Delays are multiples of ``slide_s``.

    No total exceeds the sum of the positive stays of its window. That sum is formed first, and only stays in
    windows where it is above the share are compared with the times of emission.
    """
    check_window(window_s, slide_s)
    least = F.lit(share).cast("decimal(20,6)") * window_s
    slot = F.floor(F.unix_micros("timestamp") / (slide_s * 1_000_000))
    landed = messages.groupBy(slot.alias("slot")).agg(F.min("landed_at").alias("landed_at"))
    stays = sessions.select("name", slot.alias("slot"), "landed_at", F.col("stay_time").cast("bigint").alias("stay"))
    slides = stays.groupBy("name", "slot").agg(F.sum(F.greatest("stay", F.lit(0))).alias("part"))
    high = slide_windows(slides.select("name", (F.col("slot") * slide_s).alias("start"), "part"), window_s, slide_s).where(F.col("total") > least)
    end = F.floor(F.unix_seconds("window_end") / slide_s)
    high = high.select(F.col("name").alias("_name"), end.alias("end")).select(
        "_name", "end", F.explode(F.sequence(F.col("end") - window_s // slide_s, F.col("end") - 1)).alias("_slot"))
    parts = stays.join(high, F.col("name").eqNullSafe(F.col("_name")) & F.col("slot").eqNullSafe(F.col("_slot"))).select("name", "landed_at", "stay", "end")
    ends = landed.select(F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + window_s // slide_s)).alias("end")).distinct()
    ends = ends.withColumn("delay_s", F.explode(F.array(*[F.lit(d) for d in delays_s])))
    # Due times and landing times in one order, in which the first message to land from a slot on is a running minimum.
    # There is one row for each slide of event time, and one for each window end and delay.
    due = F.col("end") + (F.col("delay_s") / slide_s).cast("bigint")
    onwards = Window.orderBy("slot").rangeBetween(0, Window.unboundedFollowing)
    both = landed.unionByName(ends.select(due.alias("slot"), "end", "delay_s"), allowMissingColumns=True)
    emitted = both.select("end", "delay_s", F.min("landed_at").over(onwards).alias("emitted_at")).where(F.col("end").isNotNull())
    emitted = emitted.groupBy("end").agg(F.collect_list(F.struct("delay_s", "emitted_at")).alias("runs"))
    in_time = F.sum(F.when(F.col("landed_at") <= F.col("run.emitted_at"), F.col("stay")))
    totals = parts.join(F.broadcast(emitted), "end").select("name", "landed_at", "stay", "end", F.explode("runs").alias("run")).groupBy(
        "run.delay_s", "end", "name", "run.emitted_at").agg(in_time.alias("total"), F.sum("stay").alias("full_total"))
    end = F.timestamp_seconds(F.col("end") * slide_s)
    total = F.when(F.col("emitted_at").isNotNull(), F.coalesce("total", F.lit(0)))
    return totals.withColumn("total", total).where((F.col("total") > least) | (F.col("full_total") > least)).select(
        "delay_s", (end - F.make_dt_interval(secs=F.lit(window_s))).alias("window_start"), end.alias("window_end"), "name", "total", "full_total",
        "emitted_at", (F.unix_micros("emitted_at") - F.unix_micros(end)).alias("latency_us"))
