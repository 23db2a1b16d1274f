"""Line search, state history and field inventory against plain-Python versions of their rules. Built rows are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import json
import math
import random
import re

import pyarrow.parquet as pq
import pytest

from helpers import T0, lines, topic_df, env
from streamfold.functions.codec import STATUS, TASK
from streamfold.operators import search
from streamfold.operators.fields import field_inventory, field_paths, known_paths
from streamfold.operators.history import state_spells
from streamfold.operators.search import search_lines, write_line_index
from streamfold.plans import records, tasks, words
from test_jobs_by_rules import decode
from test_jobs_on_tables import _records, folder

_ = folder


def ranked(texts, wanted, k=10):
    """Per lookup (id, text), its best lines by scoring every line; ``texts`` maps positions to texts."""
    split = lambda t: re.findall("[a-z0-9_]+", (t or "").lower())
    held = {at: collections.Counter(split(t)) for at, t in texts.items() if split(t)}
    df = collections.Counter(w for c in held.values() for w in c)
    mean = sum(sum(c.values()) for c in held.values()) / max(1, len(held))
    rows = {}
    for i, text in wanted:
        terms = set(split(text))
        scores = []
        for at, c in held.items():
            if terms & c.keys():
                length = sum(c.values())
                scores.append((-round(math.fsum(
                    math.log(1 + (len(held) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * length / mean))
                    for w in terms if w in c), 9), at))
        rows |= {(i, n): (*at, -s) for n, (s, at) in enumerate(sorted(scores)[:k], 1)}
    return rows


def same_ranking(got, expected):
    found = {(r[0], r[1]): tuple(r)[2:] for r in got}
    assert found.keys() == expected.keys()
    for at, (partition, offset, score) in expected.items():
        assert found[at][:2] == (partition, offset) and found[at][2] == pytest.approx(score, abs=2e-9)


def test_line_search_job(spark, folder):
    texts = {(r["partition"], r["offset"]): None if r["value"] is None else r["value"].decode("utf-8", "replace")
             for r in _records(folder, "lines_topic")}
    asked = pq.read_table(f"{folder}/lookup_words.parquet").to_pylist()
    same_ranking(words.line_search(spark, folder).collect(), ranked(texts, [(r["lookup_id"], r["word"]) for r in asked]))


def test_search_ties_repeats_and_texts_without_words(spark, scratch):
    texts = ["red fox", "Red FOX", "fox fox fox", "", None, "?!", "a red\tred hen", "x" * 5000 + " fox"]
    wanted = [(1, "fox"), (2, "FOX fox"), (3, "red hen"), (4, "?"), (5, None), (6, "wolf"), (7, "fox")]
    write_line_index(lines(spark, texts), f"{scratch}/index")
    lookups = spark.createDataFrame(wanted, "id long, text string")
    same_ranking(search_lines(spark, f"{scratch}/index", lookups, "id", "text", 3).collect(),
                 ranked({(0, i): t for i, t in enumerate(texts)}, wanted, 3))
    write_line_index(lines(spark, texts).limit(0), f"{scratch}/empty")
    assert search_lines(spark, f"{scratch}/empty", lookups, "id", "text").collect() == []


def test_tasks_of_the_line_index_follow_the_topic(spark, scratch, monkeypatch):
    rnd = random.Random(5)
    texts = [" ".join(rnd.choice(["the", "the", "The", "a", "fox", "hen", "b7"]) for _ in range(rnd.randint(0, 12))) for _ in range(200)]
    wanted = [(1, "the fox"), (2, "hen"), (3, "a b7 the")]
    monkeypatch.setattr(search, "ROWS_PER_TASK", 50)
    write_line_index(lines(spark, texts), f"{scratch}/index")
    files = [pq.read_table(f).to_pylist() for f in sorted(glob.glob(f"{scratch}/index/postings/*.parquet"))]
    held = {(w, i): n for i, t in enumerate(texts) for w, n in collections.Counter(t.lower().split()).items()}
    assert {(r["word"], r["offset"]): r["tf"] for rows in files for r in rows} == held and sum(map(len, files)) == len(held)
    assert len(files) > 8 and max(map(len, files)) < 150
    lookups = spark.createDataFrame(wanted, "id long, text string")
    same_ranking(search_lines(spark, f"{scratch}/index", lookups, "id", "text").collect(), ranked({(0, i): t for i, t in enumerate(texts)}, wanted))


def spells(changes):
    """Spells of (key, partition, offset, timestamp, state, deleted) rows, one record after another."""
    done, by_key = [], collections.defaultdict(list)
    for row in sorted(changes, key=lambda r: r[:3]):
        by_key[row[0]].append(row)
    for key, rows in by_key.items():
        now, latest = None, rows[0][3]
        for _, partition, offset, at, state, deleted in rows:
            latest = max(latest, at)
            if now and (deleted or now[3] != state):
                done.append((*now, latest))
                now = None
            if not deleted:
                now = now or [partition, offset, key, state, 0, latest]
                now[4] += 1
        if now:
            done.append((*now, None))
    return sorted(done, key=lambda r: r[:3])


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_spells_over_any_ranges(spark, ranges):
    rng = random.Random(ranges)
    changes = [(rng.choice([b"hot"] * 6 + [b"a", b"b", b"", b"z"]), i % 2, i, T0 + dt.timedelta(seconds=rng.randint(0, 900)),
                state := rng.choice(["OK"] * 9 + ["ok", None, "gone"]), state == "gone") for i in range(400)]
    changes = [(*c[:4], None if c[5] else c[4], c[5]) for c in changes]
    # A long stretch without any change goes over several ranges.
    changes += [(b"steady", 0, 1000 + i, T0, "OK", False) for i in range(150)]
    frame = spark.createDataFrame(changes, "key binary, partition int, offset long, timestamp timestamp, state string, deleted boolean")
    got = [(r.partition, r.offset, bytes(r.key), r.state, r.records, r.valid_from, r.valid_to) for r in state_spells(frame, ranges).collect()]
    assert sorted(got, key=lambda r: r[:3]) == spells(changes)
    assert state_spells(frame.limit(0)).collect() == []


def test_status_history_job(spark, folder):
    changes = [(r["key"], r["partition"], r["offset"], r["timestamp"].replace(tzinfo=None), (decode(r["value"]) or {}).get("state"), r["value"] is None)
               for r in _records(folder, "status_topic") if r["key"] is not None]
    expected = [(p, o, k.decode("utf-8", "replace"), *rest) for p, o, k, *rest in spells(changes)]
    assert sorted(map(tuple, tasks.status_history(spark, folder).collect()), key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])


def test_field_paths():
    assert field_paths(b'{"id":"a","n":[1,2]}') == {("id", "string"), ("n", "array"), ("n[]", "number")}
    assert field_paths(b'{id : "b: c", a:{b:[[{}],null]}, a:true, "a":-1.5e3}') == {
        ("id", "string"), ("a", "object"), ("a.b", "array"), ("a.b[]", "array"), ("a.b[][]", "object"), ("a.b[]", "null"),
        ("a", "boolean"), ("a", "number")}
    assert field_paths(None) == field_paths(b"") == field_paths(b" null ") == field_paths(b"{}") == set()
    assert field_paths(b'{"n":' + b"9" * 5000 + b"}") == {("n", "number")}
    for malformed in (b"[1]", b'{"a":1},"b":2', b'"a"', b"{"):
        with pytest.raises(ValueError):
            field_paths(malformed)
    assert known_paths(TASK) == ["id", "action", "state", "worker"]
    assert known_paths(STATUS) == ["id", "action", "state", "tasks", "tasks[]", "tasks[].id", "tasks[].action", "tasks[].state", "tasks[].worker"]


def test_field_inventory_counts_records_once(spark):
    rows = topic_df(spark, [env('{"id":"a","id":"b","State":"x"}', offset=0), env('{"id":null,"t":[1,2,"\\ud800"]}', offset=1), env(None, offset=2)])
    got = {tuple(r) for r in field_inventory(rows, TASK).collect()}
    assert got == {("t", "id", "string", 1, True), ("t", "id", "null", 1, True), ("t", "State", "string", 1, False),
                   ("t", "t", "array", 1, False), ("t", "t[]", "number", 1, False), ("t", "t[]", "string", 1, False)}
    assert field_inventory(rows.limit(0), TASK).collect() == []


def test_json_field_inventory_job(spark, folder):
    got = {(r.topic, r.path, r.type): (r.records, r.known) for r in records.json_field_inventory(spark, folder).collect()}
    kept = [r for r in _records(folder, "returns_topic") if (r["value"] or b"").strip() not in (b"", b"null")]
    # Replies are compact JSON with text fields only, so the standard reader finds the same fields.
    expected = collections.Counter((r["topic"], name, "string") for r in kept for name in json.loads(r["value"]))
    assert {k: n for k, (n, _) in got.items() if k[0] == "task-status_return"} == expected
    assert got["tasks-in", "State", "string"][1] is False and got["task-status", "tasks[].worker", "string"][1] is True
