"""Jobs that keep history: versioned daily totals, and a message archive laid out for its readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.timeutil import utc_date
from staywatch.operators import archive_layout, versions
from staywatch.operators.messages import distinct_sessions
from staywatch.plans.log_reports import log_table
from staywatch.sources.tables import read_table, run_dir


def landed_sessions(log: DataFrame) -> DataFrame:
    """``day, name, stay_time, landed`` of each valid message: the UTC dates of its timestamp and of its landing."""
    return distinct_sessions(log, keep=["timestamp", "landed_at"]).select(
        utc_date(F.col("timestamp")).alias("day"), "name", "stay_time", utc_date(F.col("landed_at")).alias("landed"))


def versioned_daily_totals_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Each user's daily stay with all earlier states. ``table`` is a table of an earlier run, to which new landing dates are added."""
    path = table or run_dir(spark, "versioned_totals")
    versions.add_landing_dates(landed_sessions(read_table(spark, data_dir, "message_log_clean")), path)
    return versions.read_versions(spark, path)


def archive_by_user_and_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the message archive for readers of one user or one hour; returns its messages, each with its file."""
    path = run_dir(spark, "archive_by_user")
    archive_layout.write_by_user_and_time(log_table(spark, data_dir), path)
    return spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file"))
