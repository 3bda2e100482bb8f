"""File sinks: text reports and Parquet tables.

Writes go through Spark's commit protocol: a failed or retried task leaves no
visible output, and a path only shows the files of committed jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of lines as text files, one file per task, no order.

    The target folder must not exist yet: a report is never written over
    earlier output.
    """
    lines.write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a Parquet table, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Write the rows of one partition into a partitioned table, in place of what it held.

    Without rows the partition becomes empty; every other one stays as it was.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")
