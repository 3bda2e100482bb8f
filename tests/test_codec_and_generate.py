"""Key and payload codecs, and the synthetic traffic generator."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staywatch.functions import codec
from staywatch.operators import generate, messages

KEYS = [(0, "00000000"), (258, "00000102"), (2147483647, "7FFFFFFF"), (-1, "FFFFFFFF"), (-2147483648, "80000000")]


def test_key_table(spark):
    df = spark.createDataFrame([(k,) for k, _ in KEYS], "k int")
    got = df.select("k", F.hex(codec.key_bytes(F.col("k"))).alias("h"), codec.int_key(codec.key_bytes(F.col("k"))).alias("back"))
    assert {(r.k, r.h, r.back) for r in got.collect()} == {(k, h, k) for k, h in KEYS}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=50))
def test_key_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "k int")
    back = df.select(codec.int_key(codec.key_bytes(F.col("k"))).alias("k"))
    assert sorted(r.k for r in back.collect()) == sorted(values)


def test_bad_key_length_fails_decode(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\x01"),)], "key binary")
    with pytest.raises(PySparkException):
        df.select(codec.int_key(F.col("key"))).collect()
    assert df.select(codec.int_key(F.col("key"), strict=False).alias("k")).first().k is None


def test_utf8_replacement(spark):
    # Deliberately broken UTF-8 bytes, made up for the test.
    df = spark.createDataFrame([(bytearray(b"\xff\xfeab,female,1"),), (None,)], "value binary")
    got = [r.value for r in df.select(codec.utf8_text(F.col("value")).alias("value")).collect()]
    assert got[0] == b"\xff\xfeab,female,1".decode("utf-8", errors="replace")
    assert got[1] is None


def test_dump_prints_null_key(spark):
    df = spark.createDataFrame([("t", 1, 5, None, "a,b,1")], "topic string, partition int, offset bigint, key int, value string")
    assert messages.dump_messages(df).first().line == "topic=t, partition=1, offset=5, key=null, value=a,b,1"


def _plans(spark, rows):
    return spark.createDataFrame(
        rows,
        "plan_id bigint, topic string, partitions int, bursts int, burst_rows int, period_s int, seed bigint, start_at timestamp",
    )


START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def test_burst_rotation_and_measures(spark):
    plans = _plans(spark, [(1, "stay.web", 1, 1, 10_000, 30, 42, START)])
    rows = generate.generate_sessions(plans).collect()
    assert len(rows) == 10_000
    counts = Counter(r.name for r in rows)
    assert all(counts[f"kafka{j}"] == 370 for j in range(1, 18))
    assert all(counts[f"kafka{j}"] == 371 for j in range(18, 28))
    first = sorted(rows, key=lambda r: r.row_in_burst)
    assert first[0].name == "kafka18"
    assert [r.stay_time for r in first[:8]] == [2, 1, 2, 2, 0, 2, 2, 0]
    assert {r.gender for r in rows if int(r.name[5:]) <= 9} == {"male"}
    assert {r.gender for r in rows if int(r.name[5:]) > 9} == {"female"}


def test_generator_is_layout_free_and_matches_md5(spark):
    plans = _plans(spark, [(7, "stay.tv", 3, 2, 1_000, 10, 5, START)])
    a = generate.generate_sessions(plans, tasks=1, slice_rows=1_000).collect()
    b = generate.generate_sessions(plans, tasks=13, slice_rows=77).collect()
    assert sorted(a) == sorted(b)
    for r in a[:50]:
        digest = hashlib.md5(f"5:{r.partition}:{r.burst}:{r.row_in_burst}".encode()).hexdigest()
        assert r.stay_time == int(digest[:8], 16) % 3
        assert r.ts.timestamp() == (START + dt.timedelta(seconds=10 * r.burst)).timestamp()


def test_planned_messages_keys_are_partitions(spark):
    from staywatch.plans.traffic import planned_messages

    plans = _plans(spark, [(1, "stay.web", 3, 1, 5, 30, 42, START)])
    msgs = planned_messages(plans)
    decoded = msgs.select("partition", codec.int_key(F.col("key")).alias("k"), "topic").collect()
    assert all(r.partition == r.k and r.topic == "stay.web" for r in decoded)
    assert len(decoded) == 15
