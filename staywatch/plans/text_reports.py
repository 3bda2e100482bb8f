"""Heavy-user reports and parsing jobs over exported text lines.

Each ``*_table`` function takes a data folder holding ``activity_lines`` (one
row per line: ``file_name, line_no, value``) and returns a DataFrame. The
``run_*`` functions are the jobs proper: they read a folder of text files and
write their output.

``*_SQL`` constants state the same results for DuckDB over the stored tables
(registered as views under their names); the test suite compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.operators import activity
from staywatch.operators import sessions as S
from staywatch.sinks import files
from staywatch.sources import text
from staywatch.sources.tables import read_table

SEGMENT = "female"
THRESHOLD = 120

# Parsed lines in DuckDB: name, gender, stay (null when invalid) and validity.
_PARSED_LINES = """
WITH parts AS (
  SELECT file_name, line_no, value, str_split(value, ',') AS p FROM activity_lines
), parsed AS (
  SELECT file_name, line_no, value, p[1] AS name, p[2] AS gender,
         CASE WHEN len(p) >= 3 AND regexp_full_match(p[3], '[+-]?[0-9]+')
              THEN TRY_CAST(p[3] AS INTEGER) END AS stay
  FROM parts
)
"""

HEAVY_USERS_LENIENT_SQL = _PARSED_LINES + """
SELECT name, CAST(SUM(stay) AS BIGINT) AS total
FROM parsed WHERE stay IS NOT NULL AND gender = 'female'
GROUP BY name HAVING SUM(stay) > 120
"""

HEAVY_USERS_STRICT_SQL = _PARSED_LINES.replace("FROM activity_lines", "FROM activity_lines_clean") + """
, checked AS (
  SELECT name, gender,
         CASE WHEN stay IS NULL THEN error('invalid session line') ELSE stay END AS stay
  FROM parsed
)
SELECT name, CAST(SUM(stay) AS BIGINT) AS total
FROM checked WHERE gender = 'female'
GROUP BY name HAVING SUM(stay) > 120
"""

HEAVY_USERS_BY_SEGMENT_SQL = _PARSED_LINES + """
SELECT gender, name, CAST(SUM(stay) AS BIGINT) AS total
FROM parsed WHERE stay IS NOT NULL
GROUP BY gender, name HAVING SUM(stay) > 120
"""

LOADED_STAY_RECORDS_SQL = _PARSED_LINES + """
SELECT name, gender, stay AS stay_time, file_name, line_no FROM parsed WHERE stay IS NOT NULL
"""

READ_LINES_SQL = "SELECT file_name, line_no, value FROM activity_lines"


def lines_table(spark: SparkSession, data_dir: str, table: str = "activity_lines") -> DataFrame:
    """Every stored line of the exported files, unchanged.

    The strict jobs read exports that were checked before: ``activity_lines_clean``, or
    ``activity_lines_padded`` where blanks may surround the stay.
    """
    return read_table(spark, data_dir, table).select("file_name", "line_no", "value")


def read_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored image of the export folder: one row per line, nothing dropped."""
    return lines_table(spark, data_dir)


def heavy_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict heavy-user report: any bad line, in any segment, fails the job."""
    return S.heavy_users(S.parse_sessions(lines_table(spark, data_dir, "activity_lines_clean")), SEGMENT, THRESHOLD)


def heavy_users_sql_table(spark: SparkSession, data_dir: str, view: str = "stay_lines") -> DataFrame:
    """The strict report through SQL over a registered view of parsed lines.

    The stay field is trimmed of U+0000..U+0020 at both ends; name and gender never are.
    """
    S.register_sessions(S.parse_sessions_trimmed(lines_table(spark, data_dir, "activity_lines_padded")), view)
    return S.heavy_users_sql_over(spark, view, SEGMENT, THRESHOLD)


def heavy_users_lenient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-user report that skips invalid lines."""
    return S.heavy_users(S.parse_sessions_lenient(lines_table(spark, data_dir)), SEGMENT, THRESHOLD)


def heavy_users_by_segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy users of every exact gender label at once, over valid lines."""
    valid = S.parse_sessions_lenient(lines_table(spark, data_dir))
    totals = valid.groupBy("gender", "name").agg(F.sum(F.col("stay_time").cast("bigint")).alias("total"))
    return S.above_threshold(totals, THRESHOLD)


def quarantine_bad_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (file, line) that breaks the grammar, with ``trimmed_ok`` and a reason."""
    bad = S.invalid_lines(lines_table(spark, data_dir))
    return bad.dropDuplicates(["file_name", "line_no"]).select(
        "file_name", "line_no", "value", "trimmed_ok", "reason"
    )


def parse_sessions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed lines; fails on any bad line."""
    return S.parse_sessions(lines_table(spark, data_dir, "activity_lines_clean"))


def parse_sessions_trimmed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines with the stay field trimmed; fails on any line still bad."""
    return S.parse_sessions_trimmed(lines_table(spark, data_dir, "activity_lines_padded"))


def loaded_stay_records(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid lines, with their file and line number."""
    return S.parse_sessions_lenient(lines, keep=["file_name", "line_no"]).select(
        "name", "gender", "stay_time", "file_name", "line_no"
    )


def load_stay_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed session table from the valid lines (invalid ones go to quarantine in the job)."""
    return loaded_stay_records(lines_table(spark, data_dir))


def file_redeliveries_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered again under another name with identical content."""
    return activity.file_redeliveries(lines_table(spark, data_dir))


def run_heavy_users(spark: SparkSession, input_path: str, output_path: str,
                    segment: str = SEGMENT, threshold: int = THRESHOLD) -> DataFrame:
    """Job: read a folder of text files, validate every line, write ``name,total`` lines.

    Any bad line fails the job before anything is written.
    """
    lines = text.plain_lines(spark, input_path)
    report = S.heavy_users(S.parse_sessions(lines), segment, threshold)
    files.write_text_lines(S.report_lines(report), output_path)
    return report


def run_heavy_users_sql(spark: SparkSession, input_path: str, output_path: str,
                        view: str = "stay_lines", segment: str = SEGMENT, threshold: int = THRESHOLD) -> DataFrame:
    """Job: the SQL form of :func:`run_heavy_users`, stay field trimmed."""
    lines = text.plain_lines(spark, input_path)
    S.register_sessions(S.parse_sessions_trimmed(lines), view)
    report = S.heavy_users_sql_over(spark, view, segment, threshold)
    files.write_text_lines(S.report_lines(report), output_path)
    return report


def run_heavy_users_lenient(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str,
                            segment: str = SEGMENT, threshold: int = THRESHOLD) -> DataFrame:
    """Job: skip bad lines into a quarantine table and write the report as text lines.

    The two outputs are two passes over the files (scans are cheaper than
    holding a copy of all lines in executor storage).
    """
    lines = text.read_lines(spark, input_path)
    parsed = S.split_sessions(lines, keep=["file_name", "line_no", "value"])
    bad = parsed.where(~F.col("valid")).select("file_name", "line_no", "value")
    files.write_table(bad, quarantine_path)
    report = S.heavy_users(parsed.where("valid"), segment, threshold)
    files.write_text_lines(S.report_lines(report), output_path)
    return report


def run_quarantine_bad_lines(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Job: write every distinct bad line of a folder of text files to a quarantine table."""
    bad = S.invalid_lines(text.read_lines(spark, input_path)).dropDuplicates(["file_name", "line_no"])
    out = bad.select("file_name", "line_no", "value", "trimmed_ok", "reason")
    files.write_table(out, output_path)
    return out
