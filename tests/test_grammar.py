"""Session-line grammar: strict, trimmed and lenient parsing."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staywatch.operators import sessions as S

# (line, strict result, trimmed result); None means the line is rejected.
CASES = [
    ("a,female,5", 5, 5),
    ("a,female,+007", 7, 7),
    ("a,female,-5", -5, -5),
    ("a,female, 5", None, 5),
    ("a,female,\t5", None, 5),
    ("a,female,5\r", None, 5),
    ("a,female,5,x", 5, 5),
    (",female,7", 7, 7),
    ("a,,5", 5, 5),
    ("a, female,5", 5, 5),
    ("a,Female,5", 5, 5),
    ("a,female,", None, None),
    ("a,female,5.0", None, None),
    ("a,female,2147483648", None, None),
    ("a,female,-2147483648", -2147483648, -2147483648),
    ("a,female,2147483647", 2147483647, 2147483647),
    ('"a,b",female,5', None, None),
    ("name,gender,time", None, None),
    ("b,male,oops", None, None),
    ("", None, None),
    ("a;female;5", None, None),
    ("a,female,٣", None, None),
    ("a,female,5\n", None, 5),
]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")


@pytest.mark.parametrize("line,strict,trimmed", CASES)
def test_each_case(spark, line, strict, trimmed):
    df = _lines(spark, [line])
    got = S.split_sessions(df).collect()[0]
    assert (got.stay_time if got.valid else None) == strict
    if strict is None:
        with pytest.raises(PySparkException):
            S.parse_sessions(df).collect()
    else:
        row = S.parse_sessions(df).collect()[0]
        assert row.stay_time == strict
        assert row.name == line.split(",")[0]
        assert row.gender == line.split(",")[1]
    if trimmed is None:
        with pytest.raises(PySparkException):
            S.parse_sessions_trimmed(df).collect()
    else:
        assert S.parse_sessions_trimmed(df).collect()[0].stay_time == trimmed


def test_bad_line_outside_segment_still_fails(spark):
    df = _lines(spark, ["a,female,5", "b,male,oops"])
    parsed = S.parse_sessions(df)
    with pytest.raises(PySparkException):
        S.filter_segment(parsed).collect()
    with pytest.raises(PySparkException):
        S.heavy_users(parsed).collect()
    with pytest.raises(PySparkException):
        parsed.count()
    with pytest.raises(PySparkException):
        parsed.select("name").where(F.col("name") == "a").collect()


def test_line_without_commas_fails_even_under_a_filter(spark):
    df = _lines(spark, ["a,female,5", "junk"])
    with pytest.raises(PySparkException):
        S.filter_segment(S.parse_sessions(df)).select("name").collect()


def test_quarantine_reasons(spark):
    df = _lines(spark, ["a,female,5", "a,female, 5", "oops", "a,female,9999999999", ""])
    bad = {r.value: r for r in S.invalid_lines(df).collect()}
    assert set(bad) == {"a,female, 5", "oops", "a,female,9999999999", ""}
    assert bad["a,female, 5"].trimmed_ok is True
    assert bad["oops"].trimmed_ok is False
    assert all(r.reason for r in bad.values())


def test_thresholds(spark):
    rows = [
        ("edge", "female", 60), ("edge", "female", 60),
        ("over", "female", 60), ("over", "female", 61),
        ("other", "male", 500),
        ("mixed", "female", 100), ("mixed", "male", 100),
        ("refund", "female", 200), ("refund", "female", -80),
        ("big", "female", 2147483647), ("big", "female", 1),
    ]
    df = spark.createDataFrame(rows, "name string, gender string, stay_time int")
    got = {r.name: r.total for r in S.heavy_users(df).collect()}
    assert got == {"over": 121, "big": 2147483648}
