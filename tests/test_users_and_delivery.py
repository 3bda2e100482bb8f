"""Users' names and presence, republishing, and archive comparison against plain Python on made-up messages."""

from __future__ import annotations

import datetime as dt
import os
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from staywatch.operators import audit, delivery, names, presence
from staywatch.operators.messages import distinct_sessions
from staywatch.sources.tables import MESSAGE_LOG

START = dt.datetime(2025, 3, 3, 23, 30, tzinfo=dt.timezone.utc)
SECOND = dt.timedelta(seconds=1)


def log(spark, rows):
    """Messages (topic, partition, offset, second, payload) as a stored log."""
    return spark.createDataFrame(
        [(t, p, o, START + s * SECOND, 0, None, None if v is None else bytearray(v.encode())) for t, p, o, s, v in rows], MESSAGE_LOG)


def made_up(rng, n, payloads, topics=("web", "app", "tv")):
    rows = [(rng.choice(topics), rng.randrange(2), k, rng.randrange(7200), rng.choice(payloads)) for k in range(n)]
    return rows + rows[: n // 5]


def test_each_user_keeps_one_partition_and_order(spark):
    rows = made_up(random.Random(1), 400, ["hot,female,1"] * 6 + ["b,male,2", ",x,3", "ü,f,+4,more", "bad", None, "a,female,"])
    got = delivery.keyed_by_user(log(spark, rows), "by_user", 3).collect()
    valid = {(t, p, o): (START + s * SECOND, v) for t, p, o, s, v in rows if v and v not in ("bad", "a,female,")}
    assert {(r.source_topic, r.source_partition, r.source_offset): (r.timestamp.replace(tzinfo=dt.timezone.utc), bytes(r.value).decode()) for r in got} == valid
    assert len(got) == len(valid)
    by_partition, of_name = defaultdict(list), defaultdict(set)
    for r in sorted(got, key=lambda r: r.offset):
        by_partition[r.partition].append(r)
        of_name[bytes(r.key).decode()].add(r.partition)
    assert set(of_name) == {"hot", "b", "", "ü"} and all(len(p) == 1 for p in of_name.values())
    for held in by_partition.values():
        assert [r.offset for r in held] == list(range(len(held)))
        order = [(r.timestamp, r.source_topic, r.source_partition, r.source_offset) for r in held]
        assert order == sorted(order)


def test_shared_accounts_equal_a_count_of_seconds(spark):
    rows = made_up(random.Random(2), 60, [f"{n},female,{s}" for n in "abc" for s in (-3, 0, 5, 200, 4000)])
    seconds = defaultdict(set)
    for t, _, _, s, v in rows:
        name, _, stay = v.split(",")
        for k in range(s - int(stay), s):
            seconds[name, k].add(t)
    want = defaultdict(lambda: [0, 0, 0])
    for (name, k), topics in seconds.items():
        day = want[(START + k * SECOND).date(), name]
        day[0] += 1_000_000
        day[1] += 1_000_000 * (len(topics) > 1)
        day[2] = max(day[2], len(topics))
    got = presence.shared_accounts(distinct_sessions(log(spark, rows), keep=["topic", "timestamp"])).collect()
    assert {(r.day, r.name): [r.online_us, r.parallel_us, r.most_topics] for r in got} == {k: v for k, v in want.items() if v[2] > 1}
    assert len(got) == len(want) == 6


def test_profiles_agree_on_a_segment_and_count_what_reports_miss(spark):
    rng = random.Random(3)
    users = ["a", "é", unicodedata.normalize("NFD", "é"), "A ", ""]
    rows = made_up(rng, 300, [f"{u},{g},{rng.randrange(-5, 50)}" for u in users for g in ("female", "female", " Female", "f", "M\t", "male", "unknown", "")])
    want = {}
    for row in set(rows):
        name, gender, stay = row[4].split(",")
        user = want.setdefault(unicodedata.normalize("NFC", name), (Counter(), set(), []))
        meaning = {"female": "female", "f": "female", "male": "male", "m": "male"}.get(gender.strip("\t ").lower())
        user[0][meaning] += 1
        user[1].add(name)
        user[2].append((gender, int(stay)))
    got = {r.name: tuple(r)[1:] for r in names.user_profiles(distinct_sessions(log(spark, rows), keep=["topic", "partition", "offset"])).collect()}
    assert set(got) == set(want)
    for name, (votes, spellings, stays) in want.items():
        segment = "female" if votes["female"] > votes["male"] else "male" if votes["male"] > votes["female"] else None
        missed = None if segment is None else sum(s for g, s in stays if g != segment)
        assert got[name] == (segment, len(spellings), len(stays), sum(s for _, s in stays), missed)


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_similar_names_equal_a_comparison_of_all(spark):
    rng = random.Random(4)
    users = {"".join(rng.choice("abü") for _ in range(rng.randint(0, 6))) for _ in range(150)} | {"", "x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499}
    rows = [("t", 0, k, k, f"{u},female,{k % 7}") for k, u in enumerate([*users, *list(users)[:50]])]
    stays = defaultdict(list)
    for *_, v in rows:
        stays[v.split(",")[0]].append(int(v.split(",")[2]))
    want = {(a, b, len(stays[a]), len(stays[b]), sum(stays[a]), sum(stays[b])) for a in users for b in users if a < b and near(a, b)}
    got = list(map(tuple, names.similar_names(distinct_sessions(log(spark, rows), keep=["offset"])).collect()))
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("width", [4, 16, 1 << 14])
def test_audit_lists_the_longest_runs_of_each_fault(spark, width):
    rng = random.Random(width)
    offsets = sorted(rng.sample(range(300), 200))
    fault = {}
    for o in offsets:
        fault[o] = rng.choice([None, None, "missing", "changed", fault.get(offsets[max(0, offsets.index(o) - 1)])] + [fault.get(offsets[offsets.index(o) - 1])] * 9)
    rows = [("t", 0, o, o, "a,female,1" if o % 3 else None) for o in offsets] + [("gone", 1, o, o, "b") for o in range(50)]
    archive = [(t, p, o, s, "other" if fault[o] == "changed" else v) for t, p, o, s, v in rows if t == "t" and fault[o] != "missing"] + [("new", 0, 1, 1, "c")]
    want, last = [("gone", 1, 0, 49, "missing", 50)], None
    for o in offsets:
        if fault[o] and fault[o] == last:
            want[-1] = (*want[-1][:3], o, fault[o], want[-1][5] + 1)
        elif fault[o]:
            want.append(("t", 0, o, o, fault[o], 1))
        last = fault[o]
    got = audit.archive_audit(log(spark, rows + rows[:9]), log(spark, archive), width)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert audit.archive_audit(log(spark, rows), log(spark, rows[::-1] + rows[:9]), width).count() == 0


def test_audit_tells_a_moved_value_from_a_sound_message(spark):
    """Made-up messages: the archive holds the payload as the key."""
    stored = spark.createDataFrame([("web", 0, 1, START, 0, None, bytearray(b"x"))], MESSAGE_LOG)
    damaged = spark.createDataFrame([("web", 0, 1, START, 0, bytearray(b"x"), None)], MESSAGE_LOG)
    assert [(r.first_offset, r.status, r.messages) for r in audit.archive_audit(stored, damaged).collect()] == [(1, "changed", 1)]
