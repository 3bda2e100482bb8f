"""Streaming jobs: several micro-batches, restarts from checkpoints, late rows and idle tails."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from staywatch.operators import generate
from staywatch.sources import topics as topic_source
from staywatch.sources.tables import ACTIVITY_LINES, MESSAGE_LOG, STAY_RECORDS
from staywatch.streaming import generator, ingest, state

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _at(second: int) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=second)


def _messages(spark, rows, folder):
    """Append made-up stay messages (offset, second, payload) to a log folder."""
    data = [
        ("stay.web", 0, offset, _at(second), 0, bytearray(b"\x00\x00\x00\x00"),
         None if payload is None else bytearray(payload.encode()))
        for offset, second, payload in rows
    ]
    spark.createDataFrame(data, MESSAGE_LOG).coalesce(1).write.mode("append").parquet(folder)


def _drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def _records(spark, rows, folder):
    spark.createDataFrame(rows, STAY_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def test_running_totals_restart_without_double_counting(spark, scratch_dir):
    src, table, ck = (os.path.join(scratch_dir, p) for p in ("src", "t", "ck"))

    def run():
        records = spark.readStream.schema(STAY_RECORDS).parquet(src)
        _drain(state.start_running_totals(records, table, ck))
        return {r.name: r.total for r in state.read_running_totals(spark, table).collect()}

    _records(spark, [("a", "female", 5, _at(1)), ("a", "female", None, _at(2)), ("b", "male", 9, _at(3))], src)
    assert run() == {"a": 5}
    _records(spark, [("a", "female", 7, _at(4)), ("c", "female", -2, None), ("a", "female", 7, _at(4))], src)
    assert run() == {"a": 19, "c": -2}
    assert run() == {"a": 19, "c": -2}


def _lines(spark, rows, folder):
    spark.createDataFrame(rows, ACTIVITY_LINES).coalesce(1).write.mode("append").parquet(folder)


def test_file_totals_merge_each_file_once(spark, scratch_dir):
    src, totals, ledger, ck = (os.path.join(scratch_dir, p) for p in ("src", "tot", "led", "ck"))

    def run(checkpoint=ck):
        lines = spark.readStream.schema(ACTIVITY_LINES).parquet(src)
        _drain(state.start_file_totals(lines, totals, ledger, checkpoint))
        return {r.name: (r.total, r.lines, r.files) for r in state.read_file_totals(spark, totals).collect()}

    _lines(spark, [("f1", 1, "a,female,5"), ("f1", 2, "a,male,1"), ("f1", 3, "bad"), ("f1", 3, "bad")], src)
    assert run() == {"a": (6, 2, 1)}
    # f1 is offered again with other content: it was merged already and is skipped.
    _lines(spark, [("f1", 1, "a,female,500"), ("f2", 1, "a,female,2"), ("f2", 2, "b,x,3"), ("f2", 2, "b,x,3")], src)
    assert run() == {"a": (8, 3, 2), "b": (6, 2, 1)}
    assert run() == {"a": (8, 3, 2), "b": (6, 2, 1)}
    assert sorted(r.file_name for r in spark.read.parquet(ledger).collect()) == ["f1", "f2"]
    # A new checkpoint offers every file again and adds the new one only.
    _lines(spark, [("f3", 1, "a,female,7")], src)
    assert run(ck + "2") == {"a": (15, 4, 3), "b": (6, 2, 1)}


def test_file_totals_complete_a_batch_that_stopped_midway(spark, scratch_dir):
    totals, ledger = os.path.join(scratch_dir, "tot"), os.path.join(scratch_dir, "led")
    lines = spark.createDataFrame([("f1", 1, "a,female,5"), ("f1", 2, "b,male,1")], ACTIVITY_LINES)
    spark.createDataFrame([("f1", "a", 5, 1)], state.FILE_TOTALS_SCHEMA).write.parquet(totals)
    state.file_totals_merger(totals, ledger)(lines, 0)
    assert sorted(tuple(r) for r in state.read_file_totals(spark, totals).collect()) == [("a", 5, 1, 1), ("b", 1, 1, 1)]


def test_load_rerun_leaves_tables_unchanged(spark, scratch_dir):
    src, recs, quar, ck = (os.path.join(scratch_dir, p) for p in ("src", "r", "q", "ck"))
    _lines(spark, [("f1", 1, "a,female,5"), ("f1", 2, "x"), ("f1", 2, "x"), ("f1", 3, ",,+07")], src)

    def run():
        lines = spark.readStream.schema(ACTIVITY_LINES).parquet(src)
        _drain(ingest.start_load_stay_records(lines, recs, quar, ck))
        return sorted(spark.read.parquet(recs).collect()), sorted(spark.read.parquet(quar).collect())

    first = run()
    assert [(r.name, r.stay_time, r.line_no) for r in first[0]] == [("", 7, 3), ("a", 5, 1)]
    assert len(first[1]) == 2
    assert run() == first


def test_archive_keeps_one_row_per_message(spark, scratch_dir):
    src, archive = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "arch")
    _messages(spark, [(1, 101, "a,female,5"), (1, 101, "a,female,5"), (2, 90_000, "b,male,1")], src)
    for ck in ("ck1", "ck2"):
        log = spark.readStream.schema(MESSAGE_LOG).parquet(src)
        _drain(ingest.start_archive(log, archive, os.path.join(scratch_dir, ck)))
    got = spark.read.parquet(archive)
    assert got.count() == 2
    assert {(r.offset, str(r.day)) for r in got.collect()} == {(1, "1970-01-01"), (2, "1970-01-02")}


def test_consumer_resumes_and_hands_each_message_once(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    _messages(spark, [(1, 10, "a,female,1"), (2, 11, "b,female,2")], src)

    def run():
        raw = topic_source.read_topics(spark, topic_source.log_source(src), "stay.web", "earliest")
        _drain(ingest.start_consumer(raw, out, ck))

    run()
    # Offset 4 is ten days older than what was read before the restart.
    _messages(spark, [(2, 11, "b,female,2"), (3, 12, "c,female,3"), (4, 10 - 864_000, "d,female,4")], src)
    run()
    got = sorted((r.offset, r.key, r.value) for r in spark.read.parquet(out).collect())
    assert got == [(1, 0, "a,female,1"), (2, 0, "b,female,2"), (3, 0, "c,female,3"), (4, 0, "d,female,4")]
    assert ingest.read_positions_of(spark, out).first().next_offset == 5


def test_consumer_reads_only_the_folders_of_its_batch(spark, scratch_dir):
    import shutil

    out = os.path.join(scratch_dir, "out")
    land = ingest.once_writer(out, ingest.consumed)
    message = lambda partition, offset: ("stay.web", partition, offset, _at(offset), 0, None, bytearray(b"a,female,1"))
    batch = lambda *rows: spark.createDataFrame([message(*r) for r in rows], MESSAGE_LOG)
    land(batch((0, 5), (1, 7_000_000)), 0)
    # made unreadable for this test: a partition's earlier block must not be opened for later offsets
    folder = os.path.join(out, "topic=stay.web", "partition=1", "block=7")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(folder, name), os.path.join(scratch_dir, name))
            with open(os.path.join(folder, name), "wb") as file:
                file.write(b"not parquet")
    land(batch((0, 5), (0, 6), (1, 8_000_000)), 1)
    with pytest.raises(Exception):
        land(batch((1, 7_000_001)), 2)


def test_read_positions_ignore_order_and_repeats(spark, scratch_dir):
    src, table = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "pos")
    commits = [("g", "t", 0, 10, _at(5), "m"), ("g", "t", 0, 7, _at(9), "m"), ("g", "t", 0, 10, _at(3), "m")]
    for i, row in enumerate([commits[1], commits[0], commits[2], commits[2]]):
        spark.createDataFrame([row], "group_id string, topic string, partition int, next_offset bigint, "
                              "committed_at timestamp, member_id string").write.mode("append").parquet(src)
        stream = spark.readStream.schema(
            "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp, member_id string"
        ).parquet(src)
        _drain(state.start_read_positions(stream, table, os.path.join(scratch_dir, "ck")))
    row = state.read_positions(spark, table).first()
    assert (row.next_offset, row.committed_at.timestamp()) == (10, _at(3).timestamp())


def test_paced_stream_equals_generated_rows(spark, scratch_dir):
    plans = spark.createDataFrame(
        [(1, "stay.web", 2, 3, 50, 30, 42, _at(0)), (2, "stay.tv", 1, 4, 7, 10, 9, _at(100))],
        "plan_id bigint, topic string, partitions int, bursts int, burst_rows int, period_s int, seed bigint, start_at timestamp",
    )
    query, last = generator.start_session_stream(spark, plans, os.path.join(scratch_dir, "s"),
                                                 os.path.join(scratch_dir, "ck"), pace=0.0, ticks_per_batch=1)
    assert last == 6
    generator.run_until_batch(query, last, timeout_s=300)
    streamed = sorted(spark.read.parquet(os.path.join(scratch_dir, "s")).collect())
    assert streamed == sorted(generate.generate_sessions(plans).collect())
    assert len(streamed) == 2 * 3 * 50 + 4 * 7


def test_generator_keeps_its_pace(spark, scratch_dir):
    import time

    plans = spark.createDataFrame(
        [(1, "stay.web", 1, 4, 5, 2, 42, _at(0)), (2, "stay.tv", 2, 2, 3, 4, 9, _at(100))],
        "plan_id bigint, topic string, partitions int, bursts int, burst_rows int, period_s int, seed bigint, start_at timestamp",
    )
    sink, started = os.path.join(scratch_dir, "s"), time.monotonic()
    query, last = generator.start_session_stream(spark, plans, sink, os.path.join(scratch_dir, "ck"), pace=1.0)
    generator.run_until_batch(query, last, timeout_s=120)
    assert last == 3 and time.monotonic() - started >= 3 * 2 - 2  # the first trigger may start within its interval
    assert sorted(spark.read.parquet(sink).collect()) == sorted(generate.generate_sessions(plans).collect())


def test_incremental_windows_on_a_stream_equal_batch(spark, scratch_dir):
    from staywatch.operators import windows

    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    rows = [("a", "female", s, _at(100 + s)) for s in range(0, 40, 3)] + [("b", "female", 7, _at(111))]
    _records(spark, rows, src)

    def run():
        stream = spark.readStream.schema(STAY_RECORDS).parquet(src).withWatermark("ts", "0 seconds")
        totals = windows.sliding_sum_incremental(stream, 10, 5)
        _drain(totals.writeStream.outputMode("append").option("checkpointLocation", ck)
               .trigger(availableNow=True).format("parquet").start(out))

    run()
    _records(spark, [("z", "female", 0, _at(10_000))], src)
    run()
    streamed = {(r.window_start, r.name, r.total) for r in spark.read.parquet(out).collect() if r.name != "z"}
    batch = windows.sliding_sum(spark.createDataFrame(rows, STAY_RECORDS), 10, 5).collect()
    assert streamed == {(r.window_start, r.name, r.total) for r in batch}


@pytest.mark.parametrize("window_s, slide_s, together", [(10, 5, 12), (10, 10, 3), (30, 5, 2), (30, 5, 1)])
def test_grouped_windows_equal_sliding_sum(spark, window_s, slide_s, together):
    from staywatch.operators import windows

    rows = [(f"n{i % 3}", "female", i % 7 - 2, _at(i * i % 211 - 50)) for i in range(60)] + [(None, "female", 5, _at(3))]
    records = spark.createDataFrame(rows, STAY_RECORDS)
    grouped = windows.sliding_sum_grouped(records, window_s, slide_s, together=together)
    want = windows.sliding_sum(records, window_s, slide_s)
    assert grouped.columns == want.columns
    assert Counter(grouped.collect()) == Counter(want.collect())


def test_published_records_decode_back(spark, small):
    from pyspark.sql import functions as F

    from staywatch.functions import codec
    from staywatch.plans import traffic

    records = spark.read.parquet(os.path.join(small, "stay_records.parquet"))
    messages, rejected = traffic.keyed_messages(records)
    decoded = messages.select("partition", codec.int_key(F.col("key")).alias("k"),
                              codec.utf8_text(F.col("value")).alias("v"), "timestamp").collect()
    assert all(r.k == r.partition and 0 <= r.partition < 4 for r in decoded)
    kept = records.where("name IS NOT NULL AND gender IS NOT NULL AND stay_time IS NOT NULL").collect()
    assert sorted(r.v for r in decoded) == sorted(f"{r.name},{r.gender},{r.stay_time}" for r in kept)
    assert rejected.count() + len(kept) == records.count()


def test_dataframe_and_sql_reports_agree_on_unpadded_lines(spark):
    from staywatch.operators import sessions as S

    # Made-up unpadded lines, including a sign, leading zeros and an empty name.
    lines = spark.createDataFrame(
        [("a,female,100",), ("a,female,+021",), ("b,female,120",), (",female,121",), ("c,male,500",), ("d,Female,999",)],
        "value string",
    )
    frame = S.heavy_users(S.parse_sessions(lines)).collect()
    S.register_sessions(S.parse_sessions_trimmed(lines), "unpadded_lines")
    sql = S.heavy_users_sql_over(spark, "unpadded_lines").collect()
    assert sorted(frame) == sorted(sql) == sorted([("a", 121), ("", 121)])


def test_paced_stream_restart_neither_repeats_nor_skips(spark, scratch_dir):
    plans = spark.createDataFrame(
        [(3, "stay.app", 2, 5, 11, 30, 7, _at(0))],
        "plan_id bigint, topic string, partitions int, bursts int, burst_rows int, period_s int, seed bigint, start_at timestamp",
    )
    sink, ck = os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "ck")
    query, last = generator.start_session_stream(spark, plans, sink, ck, pace=0.0, ticks_per_batch=1)
    generator.run_until_batch(query, 1, timeout_s=300)
    first = spark.read.parquet(sink).select("burst").distinct().count()
    assert first >= 2
    query, last = generator.start_session_stream(spark, plans, sink, ck, pace=0.0, ticks_per_batch=1)
    generator.run_until_batch(query, last, timeout_s=300)
    streamed = sorted(spark.read.parquet(sink).collect())
    assert streamed == sorted(generate.generate_sessions(plans).collect())
