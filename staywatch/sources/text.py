"""Text-file scans: one row per line with its file and 1-based line number.

Spark's text source splits large files at byte offsets; each line belongs to
the split where it starts, and rows of one split keep file order inside their
task. The line number is therefore the row's position within its split plus
the number of lines in earlier splits of the same file. How files are split
can change between two scans, so the lines are stored once with their position
and numbered from that copy. No file is ever read by a single task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywatch.sources.tables import run_dir


def plain_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """``value`` of every line of every text file under ``path``, in one scan."""
    return spark.read.option("lineSep", line_sep).text(path).select("value")


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Lines of every text file under ``path`` as ``file_name, line_no, value``.

    Only ``line_sep`` ends a line, so a CR left by CRLF files stays at the end
    of the value, and empty lines are kept as empty strings.
    """
    raw = spark.read.option("lineSep", line_sep).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    copy = run_dir(spark, "text_lines")
    raw.write.parquet(copy)
    raw = spark.read.schema(raw.schema).parquet(copy)
    per_split = raw.groupBy("file_name", "_block").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_id") - F.col("_first_id") + F.col("_before") + 1).cast("bigint").alias("line_no"),
        "value",
    )
