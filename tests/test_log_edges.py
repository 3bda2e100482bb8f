"""Edge cases of the message-log operators on small made-up logs."""

from __future__ import annotations

import datetime as dt

from staywatch.operators import log_health, messages, offsets
from staywatch.plans import log_reports as L

T0 = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
LOG = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"


def _log(spark, rows):
    return spark.createDataFrame(
        [(t, p, o, T0 + dt.timedelta(hours=h), 0, None if k is None else bytearray(k), None if v is None else bytearray(v))
         for t, p, o, h, k, v in rows],
        LOG,
    )


def test_expiry_boundaries(spark):
    log = _log(spark, [
        ("d", 0, 1, -24, b"\x00\x00\x00\x00", b"x"),   # exactly at the horizon: kept
        ("d", 0, 2, -25, b"\x00\x00\x00\x00", b"x"),   # older: removed
        ("c", 0, 1, -999, b"\x00\x00\x00\x00", b"x"),  # compact policy: kept
        ("u", 0, 1, -999, b"\x00\x00\x00\x00", b"x"),  # undeclared topic: kept
        ("d", 0, 3, 0, b"\x00\x00\x00\x00", b"x"),     # now
        ("d", 0, 3, 0, b"\x00\x00\x00\x00", b"x"),     # its copy
    ])
    catalog = spark.createDataFrame([("d", 24, "delete"), ("c", 1, "compact")], "topic string, retention_hours int, cleanup_policy string")
    got = sorted((r.topic, r.offset) for r in messages.expire_old_messages(log, catalog).collect())
    assert got == [("c", 1), ("d", 1), ("d", 3), ("u", 1)]
    report = {(r.topic, str(r.day)): (r.messages, r.expired_messages) for r in messages.retention_report(log, catalog).collect()}
    assert report[("d", "2025-03-08")] == (1, 1)


def test_compaction_drops_null_keys_and_deleted_keys(spark):
    log = _log(spark, [
        ("t", 0, 1, 0, b"k1", b"a"), ("t", 0, 2, 0, b"k1", b"b"),
        ("t", 0, 3, 0, b"k2", b"a"), ("t", 0, 4, 0, b"k2", None),
        ("t", 0, 5, 0, None, b"z"), ("t", 1, 6, 0, b"k2", b"c"),
    ])
    got = sorted((r.partition, bytes(r.key), r.offset, bytes(r.value)) for r in messages.compact_log(log).collect())
    assert got == [(0, b"k1", 2, b"b"), (1, b"k2", 6, b"c")]


def test_key_mismatch_with_negative_partition(spark):
    log = _log(spark, [
        ("t", -1, 1, 0, b"\xff\xff\xff\xff", b"x"), ("t", 2, 2, 0, b"\x00\x00\x00\x03", b"x"),
        ("t", 2, 3, 0, b"\x00\x02", b"x"), ("t", 2, 4, 0, None, b"x"), ("t", 2, 5, 0, b"\x00\x00\x00\x02", b"x"),
    ])
    got = {r.offset: r.problem for r in log_health.key_partition_mismatch(log).collect()}
    assert got == {2: "other_value", 3: "bad_length", 4: "null_key"}


def test_regressions_ignore_commits_at_the_same_time(spark):
    commits = spark.createDataFrame(
        [("g", "t", 0, 10, T0), ("g", "t", 0, 5, T0), ("g", "t", 0, 7, T0 + dt.timedelta(seconds=1)),
         ("g", "t", 0, 7, T0 + dt.timedelta(seconds=1)), ("g", "t", 1, 3, T0)],
        "group_id string, topic string, partition int, next_offset long, committed_at timestamp",
    )
    got = [(r.next_offset, r.previous_max, r.behind) for r in offsets.offset_commit_regressions(commits).collect()]
    assert got == [(7, 10, 3)]


def test_no_outliers_without_deviation(spark):
    log = _log(spark, [("t", 0, i, i, b"\x00\x00\x00\x00", b"x") for i in range(30)])
    assert log_health.hourly_volume_outliers(log).count() == 0


def test_dump_reads_the_checked_log(spark, scratch_dir):
    """Made-up messages: the raw log has a key of 2 bytes, which the checked log leaves out."""
    rows = [("t", 0, 1, bytearray(b"\x00\x00\x01\x02"), bytearray(b"a,b,1")), ("t", 0, 2, bytearray(b"\x00\x01"), bytearray(b"a,b,2"))]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    log.write.parquet(f"{scratch_dir}/message_log.parquet")
    log.where("offset = 1").write.parquet(f"{scratch_dir}/message_log_clean.parquet")
    assert [r.line for r in L.dump_messages_table(spark, scratch_dir).collect()] == ["topic=t, partition=0, offset=1, key=258, value=a,b,1"]
