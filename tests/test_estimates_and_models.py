"""Approximate summaries against exact answers, brute-force checks of the grouping
reports, and held-out accuracy of the forecast."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pandas as pd

from staywatch.operators import activity, models
from staywatch.plans import log_reports as L
from staywatch.plans import record_reports as R
from staywatch.plans import text_reports as T


def _pandas(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _valid_log_names(folder):
    log = _pandas(folder, "message_log").drop_duplicates(["topic", "partition", "offset"])
    out = []
    for topic, ts, value in zip(log.topic, log.timestamp, log.value):
        if value is None:
            continue
        parts = value.decode("utf-8", errors="replace").split(",")
        if len(parts) < 3:
            continue
        stay = parts[2]
        body = stay[1:] if stay[:1] in "+-" else stay
        if not body or not body.isascii() or not body.isdigit() or not -(2**31) <= int(stay) < 2**31:
            continue
        out.append((topic, ts.date(), parts[0]))
    return out


def test_heavy_hitters_exact_shares(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    names = Counter(n for _, _, n in _valid_log_names(folder))
    total = sum(names.values())
    want = {n: c / total for n, c in names.items() if c / total >= 0.01}
    got = {r.name: r.share for r in L.approx_heavy_hitters_table(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(abs(got[n] - want[n]) <= 0.1 * want[n] for n in want)


def test_distinct_names_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = defaultdict(set)
    for topic, day, name in _valid_log_names(folder):
        exact[(topic, day)].add(name)
    got = {(r.topic, r.day): r.names for r in L.approx_distinct_names_table(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rec = _pandas(folder, "stay_records")
    got = {r.gender: r for r in R.approx_stay_quantiles_table(spark, folder).collect()}
    assert set(got) == {"female", "male"}
    for gender, row in got.items():
        values = sorted(rec[(rec.gender == gender) & rec.stay_time.notna()].stay_time.astype(int))
        n = len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_file_redeliveries_brute_force(spark, odd):
    lines = _pandas(odd, "activity_lines")
    content = defaultdict(set)
    for f, n, v in zip(lines.file_name, lines.line_no, lines.value):
        content[f].add((n, v))
    frozen = {f: frozenset(c) for f, c in content.items()}
    by_content = defaultdict(list)
    for f, c in frozen.items():
        by_content[c].append(f)
    want = {}
    for files in by_content.values():
        for f in files:
            others = sorted(x for x in files if x != f)
            if others:
                want[f] = (others[0], len({n for n, _ in frozen[f]}))
    got = {r.file_name: (r.same_as, r.lines) for r in T.file_redeliveries_table(spark, odd).collect()}
    assert got == want


def test_unicode_variants_brute_force(spark, odd):
    rec = _pandas(odd, "stay_records")
    groups = defaultdict(Counter)
    for name in rec.name:
        groups[unicodedata.normalize("NFC", name)][name] += 1
    want = {k: (sorted(v), sum(v.values())) for k, v in groups.items() if len(v) > 1}
    got = {r.nfc_name: (list(r.variants), r.rows) for r in R.unicode_name_variants_table(spark, odd).collect()}
    assert got == want and want


def test_clusters_cover_every_active_user(spark, small):
    records = spark.read.parquet(os.path.join(small, "stay_records.parquet"))
    got = models.activity_clusters(records, k=3).collect()
    rec = _pandas(small, "stay_records")
    active = set(rec[(rec.stay_time > 0) & rec.ts.notna()].name)
    assert {r.name for r in got} == active
    assert {r.cluster for r in got} <= {0, 1, 2}
    assert all(0.0 <= r.night_share <= 1.0 + 1e-9 and 0 <= r.peak_hour < 24 for r in got)


def test_forecast_beats_yesterday_rule_on_a_held_out_day(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    records = spark.read.parquet(os.path.join(folder, "stay_records.parquet"))
    # A threshold that about one user-day in seven crosses, so the held-out day
    # has enough of both outcomes to tell the rules apart.
    threshold = 100
    rows = models.forecast_features(models.daily_history(records, "female"), threshold)
    last = rows.agg({"day_no": "max"}).first()[0] - 1
    model = models.fit_forecast(rows.where(rows.day_no < last))
    test = models.apply_forecast(model, rows.where(rows.day_no == last)).collect()
    positives = sum(r.label == 1.0 for r in test)
    assert 0.05 * len(test) < positives < 0.5 * len(test)
    accuracy = sum((r.p_heavy >= 0.5) == (r.label == 1.0) for r in test) / len(test)
    yesterday = sum((r.last_day > threshold) == (r.label == 1.0) for r in test) / len(test)
    majority = 1 - positives / len(test)
    assert accuracy > yesterday and accuracy > majority


def test_forecast_rows_are_recent_users(spark, small):
    records = spark.read.parquet(os.path.join(small, "stay_records.parquet"))
    got = models.heavy_user_forecast(records).collect()
    assert got and len({r.name for r in got}) == len(got)
    assert len({r.forecast_day for r in got}) == 1


def test_sessions_keep_all_reports(spark, odd):
    records = spark.read.parquet(os.path.join(odd, "stay_records.parquet"))
    got = activity.continuous_online_sessions(records).agg({"reports": "sum"}).first()[0]
    rec = _pandas(odd, "stay_records")
    assert got == int((rec.ts.notna() & rec.stay_time.notna()).sum())


def _stay_ok(text):
    if text is None:
        return False
    parts = text.split(",", 3)
    if len(parts) < 3:
        return False
    stay = parts[2]
    body = stay[1:] if stay[:1] in ("+", "-") else stay
    return bool(body) and body.isascii() and body.isdigit() and -(2**31) <= int(stay) < 2**31


def _trim(text):
    return text.strip("".join(chr(c) for c in range(0x21)))


def test_quarantine_brute_force(spark, odd):
    lines = _pandas(odd, "activity_lines")
    want = {}
    for f, n, v in zip(lines.file_name, lines.line_no, lines.value):
        if not _stay_ok(v):
            parts = v.split(",", 3)
            trimmed = len(parts) >= 3 and _stay_ok(",".join([parts[0], parts[1], _trim(parts[2])]))
            want[(f, n)] = (v, trimmed)
    got = {(r.file_name, r.line_no): (r.value, r.trimmed_ok) for r in T.quarantine_bad_lines_table(spark, odd).collect()}
    assert got == want
    assert all(r.reason for r in T.quarantine_bad_lines_table(spark, odd).collect())


def test_decoded_messages_brute_force(spark, data_root):
    from staywatch.operators import messages

    folder = os.path.join(data_root, "sf0.001")
    log, clean = _pandas(folder, "message_log"), _pandas(folder, "message_log_clean")

    def text(v):
        return None if v is None else v.decode("utf-8", errors="replace")

    def key(k):
        return None if k is None else int.from_bytes(k, "big", signed=True)

    def decoded(log):
        return Counter((t, p, o, key(k), text(v)) for t, p, o, k, v in zip(log.topic, log.partition, log.offset, log.key, log.value))

    want = decoded(clean)
    got = Counter(tuple(r) for r in L.decode_messages_table(spark, folder).collect())
    assert got == want
    dumped = Counter(r.line for r in L.dump_messages_table(spark, folder).collect())
    assert dumped == Counter(
        f"topic={t}, partition={p}, offset={o}, key={'null' if k is None else k}, value={'null' if v is None else v}"
        for (t, p, o, k, v), n in want.items() for _ in range(n)
    )
    values = Counter((r.ts, r.value) for r in messages.message_values(spark.read.parquet(os.path.join(folder, "message_log.parquet"))).collect())
    assert sum(values.values()) == len(log)
