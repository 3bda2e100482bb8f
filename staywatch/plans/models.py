"""Behaviour models over the stored stay records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.operators import models
from staywatch.sources.tables import read_table


def activity_clusters_table(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Users grouped by their hour-of-day activity profile."""
    return models.activity_clusters(read_table(spark, data_dir, "stay_records"), k=k)


def heavy_user_forecast_table(spark: SparkSession, data_dir: str, threshold: int = 7_200) -> DataFrame:
    """Users likely to exceed the daily heavy-use threshold tomorrow."""
    return models.heavy_user_forecast(read_table(spark, data_dir, "stay_records"), threshold)
