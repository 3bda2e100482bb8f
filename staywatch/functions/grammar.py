"""The session-line grammar as Column expressions.

A session line is ``name,gender,stay``: the text before the first comma is the
name, the text between the first two commas the gender, and the text after the
second comma, up to the next comma or the end, the stay. The stay must be an
optional ``+`` or ``-`` followed by ASCII digits that fit a signed 32-bit
integer. Nothing is trimmed and there is no quoting, header or blank-line rule:
such lines are simply invalid. Fields after the third are ignored.

Everything here is a built-in expression, so parsing stays inside whole-stage
codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The stay field: optional sign, then ASCII digits, anchored at both ends of the
# text (\z, not $, which would also match before a final line break).
STAY_PATTERN = r"\A[+-]?[0-9]+\z"

# Characters U+0000 to U+0020 at either end of a field, as Java's String.trim()
# removes them (tabs, carriage returns and blanks included).
CONTROL_EDGES = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _parts(line: Column) -> Column:
    # At most four pieces: name, gender, stay and an ignored remainder.
    return F.split(line, ",", 4)


def name_text(line: Column) -> Column:
    """The name of a valid line."""
    return F.substring_index(line, ",", 1)


def stay_text(line: Column) -> Column:
    """The raw stay field of a line, or null when the line has fewer than two commas."""
    return F.get(_parts(line), 2)


def trim_controls(text: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends of ``text``."""
    return F.regexp_replace(text, CONTROL_EDGES, "")


def stay_value(text: Column) -> Column:
    """The stay as INT when ``text`` obeys the stay grammar, else null."""
    return F.when(text.rlike(STAY_PATTERN), text.try_cast("int"))


def line_is_valid(line: Column, trimmed: bool = False) -> Column:
    """True when the line obeys the grammar, false otherwise (never null).

    With ``trimmed`` the stay field first loses U+0000 to U+0020 at both ends;
    name and gender are never trimmed.
    """
    text = stay_text(line)
    if trimmed:
        text = trim_controls(text)
    return F.coalesce(stay_value(text).isNotNull(), F.lit(False))


def fault_reason(line: Column) -> Column:
    """A short text naming why a line breaks the grammar; null for valid lines."""
    text = stay_text(line)
    return (
        F.when(line.isNull(), F.lit("null line"))
        .when(line == "", F.lit("empty line"))
        .when(text.isNull(), F.lit("fewer than two commas"))
        .when(text == "", F.lit("empty stay field"))
        .when(
            trim_controls(text).rlike(STAY_PATTERN) & ~text.rlike(STAY_PATTERN),
            F.lit("blank or control character around stay"),
        )
        .when(~text.rlike(STAY_PATTERN), F.lit("stay is not an integer"))
        .when(text.try_cast("int").isNull(), F.lit("stay beyond 32 bits"))
    )


def parsed_fields(df: DataFrame, line: str, keep: list[str], trimmed: bool = False,
                  strict: bool = False, what: str = "session line") -> DataFrame:
    """``keep`` columns plus ``valid``, ``name``, ``gender``, ``stay_time`` for each row.

    The line is split once in a projection of its own, and the fields are
    read from that array in the next one, so the split is never repeated per
    field. With ``strict`` an invalid line raises an error inside the parsed
    struct, which every field and the validity filter read, so no later
    filter or pruned projection can skip the check; invalid rows never reach
    the output. Otherwise invalid rows keep ``valid = false`` and null fields.
    """
    split_rows = df.select(*keep, F.col(line).alias("_line"), F.split(F.col(line), ",", 4).alias("_parts"))
    text = F.get(F.col("_parts"), 2)
    if trimmed:
        text = trim_controls(text)
    with_text = split_rows.select(*keep, "_line", "_parts", text.alias("_stay_text"))
    stay = stay_value(F.col("_stay_text"))
    valid = F.coalesce(stay.isNotNull(), F.lit(False))
    fields = F.struct(
        valid.alias("valid"),
        F.when(valid, F.get(F.col("_parts"), 0)).alias("name"),
        F.when(valid, F.get(F.col("_parts"), 1)).alias("gender"),
        stay.alias("stay_time"),
    )
    if strict:
        message = F.concat(
            F.lit(f"invalid {what} ("),
            F.coalesce(F.length("_line").cast("string"), F.lit("null")),
            F.lit(" chars): "),
            F.coalesce(F.substring("_line", 1, 120), F.lit("<null>")),
        )
        fields = F.when(valid, fields).otherwise(F.raise_error(message))
    out = with_text.select(*keep, fields.alias("_s"))
    if strict:
        out = out.where(F.col("_s.valid"))
    return out.select(*keep, *[F.col(f"_s.{name}").alias(name) for name in ("valid", "name", "gender", "stay_time")])
