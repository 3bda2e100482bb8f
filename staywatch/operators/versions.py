"""Daily stay totals with all their earlier states, so that a past report can be computed again.

A stored table has two folders. ``states`` holds one row for each state that a user's total of a day
took on, in a folder for each run and day. ``dates`` lists the landing dates added and the run that added each. It
is written last: states of a run that stopped midway are never read, and its dates are added anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywatch.sources.tables import exists, work_dir

STATES_SCHEMA = "name string, known_from date, total bigint, run string, day date"
DATES_SCHEMA = "landed date, run string"
KEY = ["day", "name"]


def _dates(spark: SparkSession, path: str) -> DataFrame:
    folder = f"{path}/dates"
    return spark.read.schema(DATES_SCHEMA).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], DATES_SCHEMA)


def _states(spark: SparkSession, path: str) -> DataFrame:
    folder = f"{path}/states"
    if not exists(spark, folder):
        return spark.createDataFrame([], STATES_SCHEMA)
    return spark.read.schema(STATES_SCHEMA).parquet(folder).join(_dates(spark, path).select("run").distinct(), "run", "left_semi")


def add_landing_dates(sessions: DataFrame, path: str) -> int:
    """Add the landing dates of ``sessions(day, name, stay_time, landed)`` that the table at ``path`` lacks; returns how many.

    A date is added once and whole, so ``sessions`` must hold all messages that landed on it. Dates come in
    order: one before the last date added is an error. Only stored states of the days that the new
    messages belong to are read. One run may write to a table at a time.
    """
    spark = sessions.sparkSession
    work_dir(spark)  # names the folder of checkpoints
    known = _dates(spark, path)
    last = known.agg(F.max("landed")).first()[0]
    # one row for each user, day and landing date, however many messages a user sends
    sums = sessions.join(known, "landed", "left_anti").groupBy(*KEY, "landed").agg(F.sum(F.col("stay_time").cast("bigint")).alias("stay")).checkpoint()
    first, dates, day = sums.agg(F.min("landed"), F.count_distinct("landed"), F.min("day")).first()
    if not dates:
        return 0
    if last is not None and first < last:
        raise ValueError(f"landing date {first} comes after {last} was added")
    stored = _states(spark, path).where(F.col("day") >= F.lit(day)).groupBy(*KEY).agg(F.max_by("total", "known_from").alias("stored"))
    order = Window.partitionBy(*KEY).orderBy("landed")
    totals = sums.join(stored, KEY, "left").withColumn("total", F.coalesce("stored", F.lit(0)) + F.sum("stay").over(order))
    before = F.coalesce(F.lag("total").over(order), "stored")
    changed = totals.withColumn("before", before).where(~F.col("total").eqNullSafe(F.col("before")))
    run = f"run-{uuid.uuid4().hex}"
    changed.select("name", F.col("landed").alias("known_from"), "total", "day").hint("rebalance", "day").write.partitionBy("day").parquet(f"{path}/states/run={run}")
    sums.select("landed").distinct().withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{path}/dates")
    return dates


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """``day, name, known_from, known_to, total``: every state, and when the next one began (null for the present one)."""
    following = F.lead("known_from").over(Window.partitionBy(*KEY).orderBy("known_from"))
    return _states(spark, path).select(*KEY, "known_from", following.alias("known_to"), "total")


def totals_as_known(versions: DataFrame, date: str) -> DataFrame:
    """``day, name, total`` as they were known at the end of ``date``."""
    at = F.lit(date).cast("date")
    return versions.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))).select(*KEY, "total")
