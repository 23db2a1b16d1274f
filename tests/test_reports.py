"""Reports over whole topics against plain-Python versions of the same rules. Built rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest

from helpers import T0, env, topic_df
from pyspark.sql import functions as F
from streamfold.operators.intervals import open_per_hour
from streamfold.operators.tables import audit_counts
from streamfold.operators.words import trending
from streamfold.plans import messaging, records, tasks, words
from test_jobs_on_tables import _header, _records, _tokens, folder

HOUR = dt.timedelta(hours=1)
MICRO = dt.timedelta(microseconds=1)
_ = folder


def swept(calls):
    """Per hour (start, number started, most open, open at its end), by looking at every moment at which something changes."""
    spans = [(a, b) for a, b in calls if b is None or b > a]
    first, last = (f(a for a, _ in calls).replace(minute=0, second=0, microsecond=0) for f in (min, max))

    def open_at(t):
        return sum(a <= t and (b is None or t < b) for a, b in spans)

    rows, hour = [], first
    while hour <= last:
        inside = {hour} | {t for s in spans for t in s if t is not None and hour <= t < hour + HOUR}
        rows.append((hour, sum(hour <= a < hour + HOUR for a, _ in calls), max(map(open_at, inside)), open_at(hour + HOUR - MICRO)))
        hour += HOUR
    return rows


def test_open_per_hour_equals_a_plain_sweep(spark):
    rng = random.Random(4)
    calls = []
    for _ in range(300):
        start = T0 + dt.timedelta(hours=rng.choice([0, 0, 0, 1, 5]), seconds=rng.choice([0, 1, 3599]), microseconds=rng.choice([0, 1, 999_999]))
        calls.append((start, rng.choice([None, start, start - HOUR, start + MICRO, start + HOUR, T0 + HOUR, T0 + 3 * HOUR, start + 30 * HOUR])))
    frame = spark.createDataFrame([*calls, (None, T0)], "a timestamp, b timestamp")
    got = open_per_hour(frame, "a", "b").orderBy("hour").collect()
    assert [tuple(r) for r in got] == swept(calls)
    assert open_per_hour(frame.limit(0), "a", "b").collect() == []


def test_calls_in_flight_job(spark, folder):
    first = {}
    for r in sorted(_records(folder, "replies_topic"), key=lambda r: (r["partition"], r["offset"])):
        first.setdefault((r["topic"], _header(r["headers"], "correlation_id")), r["timestamp"])
    calls = []
    for r in _records(folder, "requests_topic"):
        cid, route = _header(r["headers"], "correlation_id"), _header(r["headers"], "return_topic")
        if cid is not None and route not in (None, "NO"):
            calls.append((r["timestamp"].replace(tzinfo=None), (t := first.get((route, cid))) and t.replace(tzinfo=None)))
    got = messaging.calls_in_flight(spark, folder).orderBy("hour").collect()
    assert [tuple(r) for r in got] == swept(calls)


def wrong_updates(rows):
    count, found = {}, []
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is None or (r["value"] is not None and len(r["value"]) != 8):
            continue
        n = None if r["value"] is None else int.from_bytes(r["value"], "big", signed=True)
        due = (count.get(r["key"]) or 0) + 1
        if n is not None and n != due:
            found.append((r["partition"], r["offset"], r["key"].decode("utf-8", "replace"), n, due))
        count[r["key"]] = n
    return sorted(found)


@pytest.mark.parametrize("ranges", [1, 7])
def test_audit_follows_a_key_over_ranges(spark, ranges):
    counts = [1, 2, 4, 5, 5, None, 1, *range(2, 60), 61, None, None, 2]
    rows = [env(None if n is None else n.to_bytes(8, "big"), key="hot", offset=i) for i, n in enumerate(counts)]
    rows += [env((i + 1).to_bytes(8, "big"), key=f"w{k}", partition=1, offset=10 * k + i) for k in range(5) for i in range(3)]
    rows += [env(b"\0\0\0\1", key="hot", partition=2), env((9).to_bytes(8, "big"), partition=2, offset=1)]
    got = audit_counts(topic_df(spark, rows), ranges=ranges).collect()
    assert sorted(tuple(r) for r in got) == [(0, 2, "hot", 4, 3), (0, 4, "hot", 5, 6), (0, 65, "hot", 61, 60), (0, 68, "hot", 2, 1)]


def test_count_changelog_audit_job(spark, folder):
    assert sorted(map(tuple, words.count_changelog_audit(spark, folder).collect())) == wrong_updates(_records(folder, "counts_topic"))


def risen(days, k):
    """Per day, the best ``k`` (word, count, score), ties by word."""
    out = {}
    for day, now in days.items():
        before = days.get(day - dt.timedelta(days=1))
        if not before:
            continue
        all_a, all_b, scores = sum(now.values()), sum(before.values()), []
        for word, a in now.items():
            b = before.get(word, 0)
            if a * all_b > b * all_a:
                m = (a + b) / (all_a + all_b)
                scores.append((-2 * (a * math.log(a / (all_a * m)) + (b * math.log(b / (all_b * m)) if b else 0)), word.encode(), a))
        out[day] = sorted(scores)[:k]
    return out


def test_trending_ranks_ties_and_skips_days_without_a_day_before(spark):
    day = dt.date(2026, 3, 1)
    tokens = [(day, w) for w in "a a b c c c".split()] + [(day + dt.timedelta(days=1), w) for w in "a x y z b b b".split()]
    tokens += [(day + dt.timedelta(days=3), "late")]
    got = trending(spark.createDataFrame(tokens, "day date, word string"), k=3).orderBy("day", "rank").collect()
    assert [(r.day.day, r.rank, r.word, r["count"]) for r in got] == [(2, 1, "x", 1), (2, 2, "y", 1), (2, 3, "z", 1)]
    assert got[1].score == got[2].score


def test_trending_words_job(spark, folder):
    days = defaultdict(Counter)
    for r in _records(folder, "lines_topic"):
        days[r["timestamp"].date()].update(_tokens(r["value"]))
    got = defaultdict(list)
    for r in words.trending_words(spark, folder).orderBy("day", "rank").collect():
        got[r.day].append((r.rank, -r.score, r["count"]))
    want = {d: [(i, s, n) for i, (s, _, n) in enumerate(rows, 1)] for d, rows in risen({d: c for d, c in days.items() if c}, 20).items() if rows}
    assert got.keys() == want.keys()
    for d, rows in want.items():
        assert [(i, n) for i, _, n in got[d]] == [(i, n) for i, _, n in rows]
        assert [s for _, s, _ in got[d]] == pytest.approx([s for _, s, _ in rows])


def _json(value):
    text = None if value is None else value.decode()
    return json.loads(text) if text and text.strip() not in ("", "null") else {}


def test_task_status_audit_job(spark, folder):
    last = {}
    for r in sorted(_records(folder, "status_topic"), key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is not None:
            last[r["key"].decode("utf-8", "replace")] = r["value"]
    replies = Counter(_json(r["value"]).get("id") for r in _records(folder, "returns_topic"))
    want = []
    for task, value in last.items():
        published, n = _json(value).get("state"), replies[task]
        expected = "INITIAL" if n == 0 else "PENDING" if n == 1 else "OK"
        if value is not None and published != expected:
            want.append((task, published, expected, n))
    assert sorted(map(tuple, tasks.task_status_audit(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_custom_record_type(spark, scratch):
    values = ['{"id":"a","extra":12,"meta":{"src":"x","n":[1,2],"more":{}},"worker":1.50,"unknown":[{}]}', "{id:'b',state:\"x\",state:null}", "null", "", None,
              '{"meta":{"n":[]},"action":"{not an object}, but text"}', "{}"]
    topic_df(spark, [env(v, offset=i) for i, v in enumerate(values)]).write.parquet(f"{scratch}/tasks_topic.parquet")
    rows = {r.offset: r for r in records.json_custom_type(spark, scratch).collect()}
    assert rows[0][2:8] == ("a", None, None, "1.50", 12, ("x", [1, 2]))
    assert json.loads(rows[0].value) == {"id": "a", "worker": "1.50", "extra": 12, "meta": {"src": "x", "n": [1, 2]}}
    assert (rows[1].id, rows[1].state, json.loads(rows[1].value)) == ("b", None, {"id": "b"})
    assert [rows[i].value for i in (2, 3, 4)] == [None] * 3
    assert rows[5].meta == (None, []) and rows[5].action == "{not an object}, but text" and rows[6].value == "{}"


def test_custom_record_type_job_keeps_its_law(spark, folder, scratch):
    got = records.json_custom_type(spark, folder)
    again = got.select("partition", "offset", F.lit("t").alias("topic"), F.col("value").cast("binary").alias("value"))
    again.write.parquet(f"{scratch}/tasks_topic.parquet")
    assert sorted(map(str, records.json_custom_type(spark, scratch).collect())) == sorted(map(str, got.collect()))
