"""Batch jobs over folders of text files, driven through the command line."""

from __future__ import annotations

import os

import pytest

from staywatch.__main__ import main


def _write(folder, name, lines, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(newline.join(lines) + newline)


def _report(spark, folder):
    return sorted(r.value for r in spark.read.text(folder).collect())


def test_strict_and_sql_reports_from_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    # Made-up export files.
    _write(src, "a.txt", ["a,female,100", "a,female,21", "b,female,120", "c,male,900"])
    _write(src, "b.txt", ["a,female,1", ",female,121"])
    main(["heavy-users", src, os.path.join(scratch_dir, "out")])
    assert _report(spark, os.path.join(scratch_dir, "out")) == [",121", "a,122"]
    main(["heavy-users-sql", src, os.path.join(scratch_dir, "out_sql")])
    assert _report(spark, os.path.join(scratch_dir, "out_sql")) == [",121", "a,122"]


def test_strict_report_writes_nothing_on_a_bad_line(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _write(src, "a.txt", ["a,female,500", "b,male,oops"])
    with pytest.raises(Exception):
        main(["heavy-users", src, os.path.join(scratch_dir, "out")])
    assert not os.path.exists(os.path.join(scratch_dir, "out", "_SUCCESS"))


def test_lenient_report_quarantines_bad_lines(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _write(src, "crlf.txt", ["name,gender,stay_time", "a,female,200", "a,female, 1"], newline="\r\n")
    main(["heavy-users-lenient", src, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "q")])
    # Every CRLF line keeps its CR, so all three lines are invalid.
    assert _report(spark, os.path.join(scratch_dir, "out")) == []
    bad = spark.read.parquet(os.path.join(scratch_dir, "q")).collect()
    assert sorted(r.line_no for r in bad) == [1, 2, 3]
    assert all(r.value.endswith("\r") for r in bad)


def test_report_lines_job(spark, small, scratch_dir):
    from staywatch.plans import record_reports

    record_reports.run_report_lines(spark, small, os.path.join(scratch_dir, "lines"))
    written = _report(spark, os.path.join(scratch_dir, "lines"))
    assert written == sorted(r.value for r in record_reports.report_lines_table(spark, small).collect())


def test_quarantine_job_from_files(spark, scratch_dir):
    from staywatch.plans import text_reports

    src = os.path.join(scratch_dir, "in")
    _write(src, "a.txt", ["a,female,1", "a,female, 2", "junk", ""])
    text_reports.run_quarantine_bad_lines(spark, src, os.path.join(scratch_dir, "q"))
    got = sorted((r.line_no, r.value, r.trimmed_ok) for r in spark.read.parquet(os.path.join(scratch_dir, "q")).collect())
    assert got == [(2, "a,female, 2", True), (3, "junk", False), (4, "", False)]
