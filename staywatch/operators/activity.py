"""Reports over typed stay records ``(name, gender, stay_time, ts)``.

Names and gender labels compare exactly: case, blanks and Unicode form all
count. Stays are summed as 64-bit integers.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywatch.functions.timeutil import utc_date, utc_hour
from staywatch.operators import ordered


def daily_stay_totals(records: DataFrame) -> DataFrame:
    """Reports and stay total per UTC day and name (rows with a timestamp)."""
    return (
        records.where(F.col("ts").isNotNull())
        .groupBy(utc_date(F.col("ts")).alias("day"), "name")
        .agg(F.count(F.lit(1)).alias("reports"), F.sum(F.col("stay_time").cast("bigint")).alias("total"))
    )


def heavy_users_daily(records: DataFrame, segment: str = "female", threshold: int = 7_200) -> DataFrame:
    """Names of the segment whose stay within one UTC day is strictly above ``threshold``."""
    kept = records.where(
        (F.col("gender") == segment) & F.col("ts").isNotNull() & F.col("stay_time").isNotNull()
    )
    totals = kept.groupBy(utc_date(F.col("ts")).alias("day"), "name").agg(
        F.sum(F.col("stay_time").cast("bigint")).alias("total")
    )
    return totals.where(F.col("total") > threshold)


def top_users(records: DataFrame, segment: str = "female", k: int = 10) -> DataFrame:
    """The ``k`` names of the segment with the most stay, ties by name.

    Totals are a grouped sum (partial aggregation first); the ranking runs
    over one row per name, and each task only keeps its own top ``k`` before
    the final ordering, so no task ever sees all names.
    """
    totals = (
        records.where((F.col("gender") == segment) & F.col("stay_time").isNotNull())
        .groupBy("name")
        .agg(F.sum(F.col("stay_time").cast("bigint")).alias("total"))
    )
    top = totals.orderBy(F.col("total").desc(), F.col("name").asc()).limit(k)
    rank = Window.orderBy(F.col("total").desc(), F.col("name").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "name", "total")


def stay_time_histogram(records: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Reports per gender label and stay bucket (stay rounded down to a multiple of ``bucket_s``)."""
    stay = F.col("stay_time")
    bucket = (stay - F.pmod(stay, F.lit(bucket_s))).cast("int")
    return (
        records.where(stay.isNotNull())
        .groupBy("gender", bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def segment_totals(records: DataFrame) -> DataFrame:
    """Rows, distinct names and stay total per exact gender label, null being its own label."""
    per_name = records.groupBy("gender", "name").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("stay_time").cast("bigint")).alias("_total")
    )
    return per_name.groupBy("gender").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("names"), F.sum("_total").alias("total")
    )


def name_gender_conflicts(records: DataFrame) -> DataFrame:
    """Names recorded with two or more distinct gender labels."""
    per_pair = (
        records.where(F.col("gender").isNotNull())
        .groupBy("name", "gender")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_pair.groupBy("name")
        .agg(F.array_sort(F.collect_list("gender")).alias("genders"), F.sum("_rows").alias("rows"))
        .where(F.size("genders") > 1)
    )


@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each name (null stays null)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def unicode_name_variants(records: DataFrame) -> DataFrame:
    """Names stored in more than one Unicode form of the same NFC text.

    Only distinct names reach the Python normaliser, in Arrow batches.
    """
    per_name = records.groupBy("name").agg(F.count(F.lit(1)).alias("_rows"))
    normal = per_name.withColumn("nfc_name", nfc(F.col("name")))
    return (
        normal.groupBy("nfc_name")
        .agg(F.array_sort(F.collect_list("name")).alias("variants"), F.sum("_rows").alias("rows"))
        .where(F.size("variants") > 1)
    )


def user_first_last_seen(records: DataFrame) -> DataFrame:
    """First and last report, active UTC days and reports per name."""
    per_day = (
        records.where(F.col("ts").isNotNull())
        .groupBy("name", utc_date(F.col("ts")).alias("_day"))
        .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    return per_day.groupBy("name").agg(
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("_n").alias("reports"),
    )


def hourly_active_names(records: DataFrame) -> DataFrame:
    """Exact distinct names and reports per UTC hour and gender label."""
    per_name = (
        records.where(F.col("ts").isNotNull())
        .groupBy(utc_hour(F.col("ts")).alias("hour"), "gender", "name")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_name.groupBy("hour", "gender").agg(
        F.count(F.lit(1)).alias("names"), F.sum("_n").alias("reports")
    )


def continuous_online_sessions(records: DataFrame, gap_s: int = 1_800) -> DataFrame:
    """Each name's reports grouped into sessions split by silences longer than ``gap_s``.

    ``session_end`` is the last report plus ``gap_s``.
    """
    kept = records.where(F.col("ts").isNotNull() & F.col("stay_time").isNotNull())
    sessions = ordered.gap_sessions(
        kept, ["name"], "ts", gap_s, {"total": F.col("stay_time").cast("bigint")}
    )
    return sessions.select(
        "name",
        "session_start",
        (F.col("last_ts") + F.make_dt_interval(secs=F.lit(gap_s))).alias("session_end"),
        F.col("rows").alias("reports"),
        "total",
    )


def file_redeliveries(lines: DataFrame) -> DataFrame:
    """Files whose content (the set of distinct (line_no, value) pairs) equals
    another file's, with the least such other name.

    Each file is reduced to a fingerprint: the line count plus two independent
    64-bit hash sums over its distinct lines, summed as exact decimals so no
    overflow or order matters. Files sharing a fingerprint are the same
    content; the least other name comes from the two smallest names of the
    group (two grouped minimums), so no pairs of files are ever formed.
    """
    # Lines are hashed where they are read, so only (file, line, two hashes)
    # is shuffled to drop repeated lines, never the text itself.
    hashed = lines.select(
        "file_name",
        "line_no",
        F.xxhash64(F.lit("a"), "line_no", "value").alias("_l1"),
        F.xxhash64("value", "line_no", F.lit("b")).alias("_l2"),
    ).distinct()
    prints = hashed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_l1").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.col("_l2").cast("decimal(38,0)")).alias("_h2"),
    )
    group = ["lines", "_h1", "_h2"]
    least = (
        prints.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("_files"), F.min("file_name").alias("_least"))
        .where(F.col("_files") > 1)
        .drop("_files")
    )
    members = prints.join(least, group)
    second = (
        members.where(F.col("file_name") > F.col("_least"))
        .groupBy(*group)
        .agg(F.min("file_name").alias("_second"))
    )
    return members.join(second, group).select(
        "file_name",
        F.when(F.col("file_name") == F.col("_least"), F.col("_second"))
        .otherwise(F.col("_least"))
        .alias("same_as"),
        "lines",
    )


def user_retention(records: DataFrame) -> DataFrame:
    """Of the users first seen on each UTC day, how many are active on each later day.

    ``day_number`` counts days from ``cohort_day``; rows without a time are left out.
    """
    days = records.where("ts is not null").select("name", utc_date(F.col("ts")).alias("day")).distinct()
    cohorts = days.groupBy("name").agg(F.min("day").alias("cohort_day"))
    active = days.join(cohorts, "name").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(
        F.count("*").alias("active_users"))
    sizes = active.where("day_number = 0").select("cohort_day", F.col("active_users").alias("cohort_users"))
    return active.join(sizes, "cohort_day").select(
        "cohort_day", "day_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("share"))
