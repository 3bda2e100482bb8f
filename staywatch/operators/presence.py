"""When users were online, from reports that each cover the seconds before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_SECOND, micros
from staywatch.operators import ordered

MINUTE = 60 * MICROS_PER_SECOND


def online_pieces(reports: DataFrame, keys: list[str], ts: str = "ts") -> DataFrame:
    """``keys, start, end`` (microseconds, end exclusive) of the time that ``reports`` cover, each instant once a key.

    A report covers ``stay_time`` seconds before ``ts``; those without a time or a positive stay cover none. Reports are
    cut at full hours and merged within each hour, so a key of many reports is spread over as many tasks as it
    has hours, and no piece crosses midnight. Pieces of one key neither overlap nor touch except at full hours.
    """
    end = micros(F.col(ts))
    spans = reports.where((F.col("stay_time") > 0) & F.col(ts).isNotNull()).select(
        *keys, (end - F.col("stay_time").cast("long") * MICROS_PER_SECOND).alias("start"), end.alias("end"))
    hour = lambda us: ordered.chunk_of(us, MICROS_PER_HOUR)
    cut = spans.withColumn("hour", F.explode(F.sequence(hour(F.col("start")), hour(F.col("end") - 1))))
    edge = F.col("hour") * MICROS_PER_HOUR
    # of reports that start together only the longest matters
    cut = cut.groupBy(*keys, "hour", F.greatest("start", edge).alias("start")).agg(F.max(F.least("end", edge + MICROS_PER_HOUR)).alias("end"))
    order = Window.partitionBy(*keys, "hour").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    cut = cut.withColumn("new", (reached.isNull() | (F.col("start") > reached)).cast("int"))
    cut = cut.withColumn("piece", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return cut.groupBy(*keys, "hour", "piece").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("hour", "piece")


def _day(us: Column) -> Column:
    return F.date_from_unix_date(ordered.chunk_of(us, 24 * MICROS_PER_HOUR).cast("int"))


def daily_peak_online(reports: DataFrame) -> DataFrame:
    """Per UTC day with anyone online: the greatest number of ``name`` online at once, when it was first reached, and the
    microseconds online of all together.

    Starts and ends are added up per instant, then swept in order; the running number is carried from minute to
    minute, so no task sweeps more than one.
    """
    pieces = online_pieces(reports, ["name"])
    steps = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = pieces.select(F.explode(steps).alias("step")).groupBy("step.at").agg(F.sum("step.change").alias("change"))
    online = ordered.running_total(changes, [], "at", "change", "users", MINUTE)
    # a number that lasts over midnight counts from 00:00 on: pieces are cut there, so that is an instant of its own
    peaks = online.where("users > 0").groupBy(_day(F.col("at")).alias("day")).agg(F.max(F.struct("users", -F.col("at"))).alias("peak"))
    spent = pieces.groupBy(_day(F.col("start")).alias("day")).agg(F.sum(F.col("end") - F.col("start")).alias("online_us"))
    return peaks.join(spent, "day").select(
        "day", F.col("peak.users").alias("peak_users"), F.timestamp_micros(-F.col("peak")["col2"]).alias("peak_at"), "online_us")


def shared_accounts(sessions: DataFrame) -> DataFrame:
    """Per UTC day and ``name``: time online on at least one ``topic`` and on several at once, and the most topics at once.

    Only days with an instant on two topics or more are returned. Each hour of a name is swept alone.
    """
    pieces = online_pieces(sessions, ["name", "topic"], ts="timestamp")
    steps = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    # an end at a full hour belongs to the hour it closes, so that each hour starts and ends with nobody online
    changes = pieces.select("name", ordered.chunk_of(F.col("start"), MICROS_PER_HOUR).alias("hour"), F.explode(steps).alias("step")).groupBy(
        "name", "hour", "step.at").agg(F.sum("step.change").alias("change"))
    order = Window.partitionBy("name", "hour").orderBy("at")
    spans = changes.select("name", "at", F.sum("change").over(order).alias("topics"), (F.lead("at").over(order) - F.col("at")).alias("lasts"))
    return spans.where("topics > 0").groupBy(_day(F.col("at")).alias("day"), "name").agg(
        F.sum("lasts").alias("online_us"), F.sum(F.when(F.col("topics") > 1, F.col("lasts"))).alias("parallel_us"),
        F.max("topics").cast("int").alias("most_topics")).where("most_topics > 1")
