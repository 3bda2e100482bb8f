"""Session records: parsing, segment filter, per-name totals and the threshold.

These are the building blocks of the heavy-user report. Each takes and returns
a DataFrame (batch or streaming) and is built from Catalyst expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions import grammar


def parse_sessions(lines: DataFrame, value: str = "value", keep: list[str] | None = None,
                   trimmed: bool = False) -> DataFrame:
    """Strictly parse session lines; any bad line fails the job.

    Every line is validated before any later filter can skip it: the check sits
    in a filter of its own and inside every parsed field, so neither a pruned
    projection nor a pushed-down segment filter can avoid it. ``keep`` names
    input columns carried along (for example ``file_name`` and ``line_no``).
    With ``trimmed`` the stay field loses U+0000 to U+0020 at both ends first.
    """
    what = "session line (trimmed stay)" if trimmed else "session line"
    parsed = grammar.parsed_fields(lines, value, keep or [], trimmed=trimmed, strict=True, what=what)
    return parsed.drop("valid")


def parse_sessions_trimmed(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """As :func:`parse_sessions`, but the stay field is trimmed of U+0000..U+0020 first."""
    return parse_sessions(lines, value, keep, trimmed=True)


def split_sessions(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse without failing: every row with ``valid``, ``name``, ``gender``, ``stay_time``.

    Invalid rows keep ``valid = false`` and null fields, so callers can route
    them to a quarantine table and the rest to the totals in the same pass.
    """
    return grammar.parsed_fields(lines, value, keep or [])


def parse_sessions_lenient(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Valid lines only, typed; invalid lines are skipped."""
    return split_sessions(lines, value, keep).where("valid").drop("valid")


def invalid_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose line breaks the grammar, with ``trimmed_ok`` and ``reason``."""
    line = F.col(value)
    return lines.where(~grammar.line_is_valid(line)).withColumns(
        {
            "trimmed_ok": grammar.line_is_valid(line, trimmed=True),
            "reason": grammar.fault_reason(line),
        }
    )


def register_sessions(sessions: DataFrame, view: str = "stay_view") -> str:
    """Expose session records under a temporary view name; returns the name."""
    sessions.createOrReplaceTempView(view)
    return view


def filter_segment(df: DataFrame, column: str = "gender", value: str = "female") -> DataFrame:
    """Rows whose segment label equals ``value`` exactly (case, blanks and Unicode form count)."""
    return df.where(F.col(column) == F.lit(value))


def project_key_measure(df: DataFrame, key: str = "name", measure: str = "stay_time",
                        extra: list[str] | None = None) -> DataFrame:
    """Only the key and measure columns (plus ``extra``, such as a timestamp on streams)."""
    return df.select(key, measure, *(extra or []))


def sum_by_key(df: DataFrame, key: str = "name", measure: str = "stay_time", total: str = "total") -> DataFrame:
    """64-bit sum of the measure per key; null when every measure of the key is null.

    A plain grouped sum: Spark adds a partial aggregate before the shuffle, so a
    hot key is combined on the map side and only one row per key and task moves.
    """
    return df.groupBy(key).agg(F.sum(F.col(measure).cast("bigint")).alias(total))


def above_threshold(totals: DataFrame, threshold: int = 120, total: str = "total") -> DataFrame:
    """Totals strictly above ``threshold``; a null total never passes."""
    return totals.where(F.col(total) > F.lit(threshold))


# The segment aggregate as SQL over a registered view. The view name and the
# segment are bound as parameters, never spliced into the text.
SUM_BY_KEY_SQL = """
SELECT name, CAST(SUM(stay_time) AS BIGINT) AS total
FROM IDENTIFIER(:view)
WHERE gender = :segment
GROUP BY name
"""

# The whole heavy-user report in one statement: an outer threshold over the
# aggregating derived table.
HEAVY_USERS_SQL = """
SELECT name, total
FROM (
  SELECT name, CAST(SUM(stay_time) AS BIGINT) AS total
  FROM IDENTIFIER(:view)
  WHERE gender = :segment
  GROUP BY name
) AS per_name
WHERE total > :threshold
"""


def sum_by_key_sql(spark: SparkSession, view: str, segment: str = "female") -> DataFrame:
    """Per-name totals of one segment through SQL, usable as a derived table."""
    return spark.sql(SUM_BY_KEY_SQL, args={"view": view, "segment": segment})


def heavy_users_sql_over(spark: SparkSession, view: str, segment: str = "female", threshold: int = 120) -> DataFrame:
    """The heavy-user report as one SQL statement over a registered view."""
    return spark.sql(HEAVY_USERS_SQL, args={"view": view, "segment": segment, "threshold": threshold})


def heavy_users(sessions: DataFrame, segment: str = "female", threshold: int = 120) -> DataFrame:
    """Names of the segment whose summed stay is strictly above ``threshold``."""
    kept = project_key_measure(filter_segment(sessions, "gender", segment))
    return above_threshold(sum_by_key(kept), threshold)


def report_lines(totals: DataFrame, key: str = "name", total: str = "total") -> DataFrame:
    """Render ``key,total`` text lines in no particular order.

    Rows with a null key or total are not rendered (concatenation would drop or
    null them silently); names are not escaped.
    """
    return totals.where(F.col(key).isNotNull() & F.col(total).isNotNull()).select(
        F.concat(F.col(key), F.lit(","), F.col(total).cast("string")).alias("value")
    )
