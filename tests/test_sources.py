"""Text-file scans keep every line, its file and its number, even when files are split."""

from __future__ import annotations

import os

from staywatch.sources import text, topics


def test_read_lines_round_trip(spark, scratch_dir):
    # Made-up export files: a CRLF file, empty lines, a header and a long line.
    files = {
        "a.txt": ["a,female,1", "", "b,male,2", "x" * 5000 + ",female,3"],
        "crlf.txt": ["name,gender,stay_time\r", "c,female,4\r", "\r"],
        "big.txt": [f"u{i},female,{i % 7}" for i in range(3000)],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = text.read_lines(spark, scratch_dir)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = lines.collect()  # with another split size than when the lines were read
    assert text.plain_lines(spark, scratch_dir).count() == len(got)
    have = sorted((os.path.basename(r.file_name), r.line_no, r.value) for r in got)
    want = sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
    assert have == want


def test_kafka_columns_take_the_names_of_the_log(spark):
    # The columns that Spark documents for its Kafka source.
    kafka = spark.createDataFrame(
        [(bytearray(b"\0\0\0\1"), bytearray(b"a,female,1"), "stay.web", 1, 7, None, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    row = topics.from_kafka(kafka).first()
    assert (row.topic, row.partition, row.offset, row.timestamp_type) == ("stay.web", 1, 7, 0)
