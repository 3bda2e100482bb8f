"""Feed comparison on made-up messages, lines and records."""

from __future__ import annotations

import datetime as dt

from staywatch.plans import feeds
from staywatch.sources.tables import ACTIVITY_LINES, MESSAGE_LOG, STAY_RECORDS

LATE = dt.datetime(2025, 3, 3, 23, 59, 59, tzinfo=dt.timezone.utc)
NEXT = LATE + dt.timedelta(seconds=1)


def test_feeds_are_summed_per_day_and_name(spark, scratch_dir):
    message = lambda offset, ts, value: ("stay.web", 0, offset, ts, 0, None, value)
    tables = {
        "message_log": ([message(1, LATE, b"a,female,5"), message(1, LATE, b"a,female,5"), message(2, NEXT, b"a,male,7"),
                         message(3, NEXT, b"a,male,oops"), message(4, NEXT, None)], MESSAGE_LOG),
        "activity_lines": ([("x/dt=2025-03-03/f.txt", 1, "a,f,2"), ("x/dt=2025-03-03/f.txt", 1, "a,f,2"),
                            ("x/dt=2025-03-03/f.txt", 2, "a,f,2"), ("x/dt=2025-03-03/f.txt.1", 1, "a,f,2"),
                            ("x/dt=2025-03-03/g.txt.1", 1, "b,f,-1"), ("x/dt=2025-02-30/f.txt", 1, "a,f,9"),
                            ("x/dt=no/dt=2025-03-03/f.txt", 1, "a,f,9"), ("f.txt", 1, "a,f,9"),
                            ("x/dt=2025-03-03/h.txt", 1, "c,f,2147483647")], ACTIVITY_LINES),
        "stay_records": ([("a", None, 3, LATE), ("a", None, 3, LATE), ("a", "f", None, LATE), ("a", "f", 3, None), ("b", "f", 0, NEXT)], STAY_RECORDS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = {(r.day.day, r.name): (r.log_s, r.file_s, r.record_s) for r in feeds.feed_reconciliation_table(spark, scratch_dir).collect()}
    assert got == {
        (3, "a"): (5, 240, 6), (4, "a"): (7, None, None), (3, "b"): (None, -60, None),
        (3, "c"): (None, 2147483647 * 60, None), (4, "b"): (None, None, 0),
    }
