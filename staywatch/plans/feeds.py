"""Comparison of the feeds that report the same stays: message log, exported files, typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.timeutil import utc_date
from staywatch.operators import sessions as S
from staywatch.plans.log_reports import log_sessions
from staywatch.plans.text_reports import lines_table
from staywatch.sources.tables import read_table


def file_stays(lines: DataFrame) -> DataFrame:
    """``day, name, stay_time`` (minutes) of the valid lines of every export file.

    A file named like another one plus ``.1`` was delivered again and is left out. The day
    is the date after the first ``dt=`` of the file name; files without one are left out.
    """
    again = lines.select(F.concat("file_name", F.lit(".1")).alias("file_name")).distinct()
    valid = S.parse_sessions_lenient(lines.distinct(), keep=["file_name"]).join(again, "file_name", "left_anti")
    at = F.instr("file_name", "dt=")
    date = F.when(at > 0, F.substring("file_name", at + 3, F.lit(10)))
    day = F.when(date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date, "yyyy-MM-dd"))
    return valid.select(day.alias("day"), "name", "stay_time").where("day is not null")


def reconcile(**feeds: DataFrame) -> DataFrame:
    """One row per (day, name) of any feed, with the 64-bit stay sum of each; null where a feed has no row.

    Each feed holds ``day, name, stay``. The feeds are stacked and summed in one shuffle.
    """
    stacked = None
    for feed, rows in feeds.items():
        sums = [F.when(F.lit(feed == other), F.col("stay").cast("bigint")).alias(other) for other in feeds]
        rows = rows.select("day", "name", *sums)
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked.groupBy("day", "name").agg(*[F.sum(feed).alias(feed) for feed in feeds])


def feed_reconciliation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds that each user was online per UTC day, by the log, the files and the typed records."""
    records = read_table(spark, data_dir, "stay_records").where("ts is not null and stay_time is not null")
    return reconcile(
        log_s=log_sessions(spark, data_dir).select(utc_date(F.col("timestamp")).alias("day"), "name", F.col("stay_time").alias("stay")),
        file_s=file_stays(lines_table(spark, data_dir)).select("day", "name", (F.col("stay_time").cast("bigint") * 60).alias("stay")),
        record_s=records.select(utc_date(F.col("ts")).alias("day"), "name", F.col("stay_time").alias("stay")),
    )
