"""Behaviour models over stay records, trained and applied with Spark ML.

* Activity clusters: each user's share of stay per hour of the UTC day is a
  24-dimensional profile; k-means groups users with similar daily rhythms
  (night-time heavy users, evening users, ...).
* Heavy-use forecast: from a user's daily totals of the past week, a logistic
  regression predicts whether tomorrow's total will exceed the heavy-use
  threshold.

Features are built with grouped aggregates and windows over one row per user
and day, so the models see compact per-user data however many reports there
are; both estimators run distributed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions.timeutil import MICROS_PER_HOUR, micros, utc_date
from staywatch.sources.tables import work_dir

NIGHT_HOURS = [0, 1, 2, 3, 4, 5]


def hourly_profiles(records: DataFrame) -> DataFrame:
    """Per name: ``total`` positive stay and ``shares``, its split over the 24 UTC hours of day."""
    hour = F.pmod(F.floor(micros(F.col("ts")) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")
    kept = records.where(F.col("ts").isNotNull() & (F.col("stay_time") > 0))
    per_hour = kept.groupBy("name", hour.alias("hour")).agg(F.sum(F.col("stay_time").cast("bigint")).alias("stay"))
    per_name = per_hour.groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "stay"))).alias("_by_hour"),
        F.sum("stay").alias("total"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.coalesce(F.element_at(F.col("_by_hour"), h), F.lit(0)).cast("double") / F.col("total"),
    )
    return per_name.where(F.col("total") > 0).select("name", "total", shares.alias("shares"))


def activity_clusters(records: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Cluster users by their hour-of-day stay profile.

    Returns one row per user with positive stay: ``name, cluster, total,
    night_share, peak_hour`` and the cluster centre's night share, so each
    cluster can be read as a behaviour group.
    """
    work_dir(records.sparkSession)
    profiles = hourly_profiles(records).checkpoint()
    data = profiles.withColumn("features", array_to_vector("shares"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(data)
    assigned = model.transform(data)
    night = F.aggregate(F.slice("shares", 1, len(NIGHT_HOURS)), F.lit(0.0), lambda acc, x: acc + x)
    peak = F.array_position(F.col("shares"), F.array_max("shares")) - 1
    out = assigned.select(
        "name",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("total").cast("bigint").alias("total"),
        night.alias("night_share"),
        peak.cast("int").alias("peak_hour"),
    )
    centres = assigned.sparkSession.createDataFrame(
        [(i, float(sum(c[h] for h in NIGHT_HOURS))) for i, c in enumerate(model.clusterCenters())],
        "cluster int, cluster_night_share double",
    )
    return out.join(F.broadcast(centres), "cluster")


def daily_history(records: DataFrame, segment: str | None = "female") -> DataFrame:
    """One row per (name, day) with the day's total, plus each active day's next
    day (total 0 when the user was silent), so a silent tomorrow is a sample too."""
    kept = records.where(F.col("ts").isNotNull() & F.col("stay_time").isNotNull())
    if segment is not None:
        kept = kept.where(F.col("gender") == segment)
    daily = kept.groupBy("name", utc_date(F.col("ts")).alias("day")).agg(
        F.sum(F.col("stay_time").cast("bigint")).alias("total")
    )
    following = daily.select("name", F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("total"))
    return daily.unionByName(following).groupBy("name", "day").agg(F.sum("total").alias("total")).withColumn(
        "day_no", F.unix_date("day")
    )


def forecast_features(history: DataFrame, threshold: int) -> DataFrame:
    """Features of each (name, day) from the seven days before it, and its label."""
    by_day = Window.partitionBy("name").orderBy("day_no")

    def past(days: int):
        return by_day.rangeBetween(-days, -1)

    heavy = (F.col("total") > threshold).cast("double")
    return history.select(
        "name",
        "day",
        "day_no",
        "total",
        heavy.alias("label"),
        F.coalesce(F.sum("total").over(by_day.rangeBetween(-1, -1)), F.lit(0)).cast("double").alias("last_day"),
        F.coalesce(F.sum("total").over(past(3)), F.lit(0)).cast("double").alias("last_3"),
        F.coalesce(F.sum("total").over(past(7)), F.lit(0)).cast("double").alias("last_7"),
        F.coalesce(F.sum(heavy).over(past(7)), F.lit(0)).cast("double").alias("heavy_days_7"),
        F.coalesce(F.sum((F.col("total") > 0).cast("double")).over(past(7)), F.lit(0)).alias("active_days_7"),
    )


FEATURES = ["last_day", "last_3", "last_7", "heavy_days_7", "active_days_7"]


def fit_forecast(samples: DataFrame, max_iter: int = 50):
    """Logistic regression over the history features."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(samples)
    return LogisticRegression(maxIter=max_iter, regParam=0.01, featuresCol="features", labelCol="label").fit(assembled)


def apply_forecast(model, rows: DataFrame) -> DataFrame:
    """Scored rows with ``p_heavy``, the probability of crossing the threshold."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return model.transform(assembled).withColumn("p_heavy", vector_to_array("probability")[1])


def heavy_user_forecast(records: DataFrame, threshold: int = 7_200, segment: str | None = "female") -> DataFrame:
    """Probability that each recently active user's stay tomorrow exceeds ``threshold``.

    Trained on every (user, day) whose outcome is known; tomorrow is the day
    after the last day in the data. Returns ``name, forecast_day, p_heavy,
    heavy_tomorrow, last_day_total, week_total``.
    """
    history = daily_history(records, segment)
    last_day = history.agg(F.max(F.when(F.col("total") != 0, F.col("day_no")))).first()[0]
    if last_day is None:
        schema = "name string, forecast_day date, p_heavy double, heavy_tomorrow boolean, "
        return records.sparkSession.createDataFrame([], schema + "last_day_total bigint, week_total bigint")
    recent = (
        history.where((F.col("day_no") > last_day - 7) & (F.col("day_no") <= last_day) & (F.col("total") != 0))
        .select("name")
        .distinct()
        .select("name", F.date_from_unix_date(F.lit(last_day + 1)).alias("day"), F.lit(0).cast("bigint").alias("total"),
                F.lit(last_day + 1).alias("day_no"))
    )
    rows = history.unionByName(recent).groupBy("name", "day", "day_no").agg(F.sum("total").alias("total"))
    work_dir(records.sparkSession)
    features = forecast_features(rows, threshold).checkpoint()
    model = fit_forecast(features.where(F.col("day_no") <= last_day))
    tomorrow = features.where(F.col("day_no") == last_day + 1)
    scored = apply_forecast(model, tomorrow)
    return scored.select(
        "name",
        F.col("day").alias("forecast_day"),
        F.col("p_heavy"),
        (F.col("p_heavy") >= 0.5).alias("heavy_tomorrow"),
        F.col("last_day").cast("bigint").alias("last_day_total"),
        F.col("last_7").cast("bigint").alias("week_total"),
    )
