"""Whole jobs over the sf0.001 and odd tables, checked against plain-Python versions of the same rules."""

from __future__ import annotations

import collections
import os
import re

import pyarrow.parquet as pq
import pytest

from streamfold.plans import messaging, tasks, topics, words


def _records(folder, name):
    seen = {}
    for r in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _tokens(value):
    if value is None:
        return []
    t = value.decode("utf-8", "replace").lower()
    if t == "":
        return [""]
    parts = re.split(r"[^a-z0-9_]+", t)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _header(headers, name):
    value = None
    for h in headers or []:
        if h["key"] == name:
            value = h["value"]
    return None if value is None else value.decode("utf-8", "replace")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


def test_word_count_job(spark, folder):
    exp = collections.Counter(w for r in _records(folder, "lines_topic") for w in _tokens(r["value"]))
    got = {r.word: r["count"] for r in words.word_count(spark, folder).collect()}
    assert got == dict(exp)
    assert spark.table("word_counts").count() == len(exp)


def test_count_changelog_table_job(spark, folder):
    last = {}
    for r in sorted(_records(folder, "counts_topic"), key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is not None:
            last[r["key"]] = r["value"]
    exp = {k.decode("utf-8", "replace"): int.from_bytes(v, "big", signed=True)
           for k, v in last.items() if v is not None and len(v) == 8}
    assert {r.word: r["count"] for r in words.table_scan(spark, folder).collect()} == exp


def test_partition_offsets_job(spark, folder):
    per = collections.defaultdict(collections.Counter)
    for t in topics.TOPIC_TABLES:
        for r in pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist():
            per[(r["topic"], r["partition"])][r["offset"]] += 1
    exp = {k: (min(c), max(c), len(c), max(c) - min(c) + 1 - len(c), sum(c.values()) - len(c)) for k, c in per.items()}
    got = {(r.topic, r.partition): tuple(r)[2:] for r in topics.partition_offsets(spark, folder).collect()}
    assert got == exp


def test_task_rollup_job(spark, folder):
    import json
    per = collections.defaultdict(list)
    for r in _records(folder, "returns_topic"):
        v = r["value"]
        if v is None or v.strip() in (b"", b"null"):
            continue
        task = json.loads(v)
        if task.get("id") is not None:
            per[task["id"]].append((r["timestamp"], r["partition"], r["offset"]))
    got = {r.id: (r.state, r.replies) for r in tasks.task_rollup(spark, folder).collect()}
    assert got == {i: ("OK" if len(v) >= 2 else "PENDING", len(v)) for i, v in per.items()}


def test_correlate_replies_job(spark, folder):
    first = {}
    for r in sorted(_records(folder, "replies_topic"), key=lambda r: (r["partition"], r["offset"])):
        c = _header(r["headers"], "correlation_id")
        if c is not None:
            first.setdefault((r["topic"], c), None if r["value"] is None else r["value"].decode("utf-8", "replace"))
    exp = {}
    for r in _records(folder, "requests_topic"):
        c = _header(r["headers"], "correlation_id")
        if c is None:
            continue
        route = _header(r["headers"], "return_topic")
        route = None if route in (None, "NO") else route
        exp[(r["partition"], r["offset"])] = first.get((route, c)) if route else None
    got = {(r.partition, r.offset): r.reply for r in messaging.correlate_replies(spark, folder).collect()}
    assert got == exp


def test_latency_jobs(spark, folder):
    import json
    statuses = sorted(_records(folder, "status_topic"), key=lambda r: (r["partition"], r["offset"]))
    first_initial = {}
    for r in statuses:
        v = r["value"]
        if v is None or v.strip() in (b"", b"null"):
            continue
        t = v.decode("utf-8", "replace")
        try:
            d = json.loads(t)
        except ValueError:
            continue
        if d.get("state") == "INITIAL" and d.get("id") is not None:
            first_initial.setdefault(d["id"], r["timestamp"])
    replies = collections.defaultdict(list)
    for r in _records(folder, "returns_topic"):
        v = r["value"]
        if v is None or v.strip() in (b"", b"null"):
            continue
        d = json.loads(v)
        if d.get("id") is not None:
            replies[d["id"]].append((r["timestamp"], r["partition"], r["offset"]))
    us = lambda d: d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds
    exp = {}
    for i, t0 in first_initial.items():
        rs = sorted(replies.get(i, []))
        exp[i] = (us(rs[0][0] - t0) if rs else None, us(rs[1][0] - t0) if len(rs) > 1 else None)
    got = {r.id: (r.first_reply_us, r.quorum_us) for r in tasks.reply_latency(spark, folder).collect()}
    assert got == exp

    firsts = {}
    for r in sorted(_records(folder, "replies_topic"), key=lambda r: (r["partition"], r["offset"])):
        c = _header(r["headers"], "correlation_id")
        if c is not None:
            firsts.setdefault((r["topic"], c), r["timestamp"])
    exp = {}
    for r in _records(folder, "requests_topic"):
        c = _header(r["headers"], "correlation_id")
        route = _header(r["headers"], "return_topic")
        if c is None or route in (None, "NO"):
            continue
        t = firsts.get((route, c))
        exp[(r["partition"], r["offset"])] = None if t is None else us(t - r["timestamp"])
    got = {(r.partition, r.offset): r.latency_us for r in messaging.rpc_latency(spark, folder).collect()}
    assert got == exp


def test_latency_by_action(spark, folder):
    import math
    per = collections.defaultdict(lambda: ([], []))
    for r in tasks.reply_latency(spark, folder).collect():
        if r.first_reply_us is not None:
            per[r.action][0].append(r.first_reply_us)
        if r.quorum_us is not None:
            per[r.action][1].append(r.quorum_us)
    for r in tasks.reply_latency_by_action(spark, folder).collect():
        for values, cols in ((per[r.action][0], ("first_reply_p50", "first_reply_p90", "first_reply_p99")),
                             (per[r.action][1], ("quorum_p50", "quorum_p90", "quorum_p99"))):
            xs = sorted(values)
            for q, col in zip((0.5, 0.9, 0.99), cols):
                if not xs:
                    assert r[col] is None
                    continue
                rank = max(1, math.ceil(q * len(xs)))
                ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
                assert ranks and min(abs(k - rank) for k in ranks) <= max(1, 0.01 * len(xs))


def _text(value):
    return None if value is None else value.decode("utf-8", "replace")


def test_topic_scan_job(spark, folder):
    exp = {(r["partition"], r["offset"]): (r["timestamp"].replace(tzinfo=None), _text(r["key"]), _text(r["value"]), len(r["headers"]))
           for r in _records(folder, "lines_topic")}
    got = topics.topic_scan(spark, folder).collect()
    assert len(got) == len(exp)
    assert {(r["partition"], r["offset"]): tuple(r)[-4:] for r in got} == exp


def test_text_roundtrip_job(spark, folder):
    exp = collections.Counter((_text(r["key"]), _text(r["value"])) for r in _records(folder, "lines_topic"))
    assert collections.Counter(tuple(r)[-2:] for r in topics.text_roundtrip(spark, folder).collect()) == exp


def test_long_value_encode_job(spark, folder):
    exp = collections.Counter(w for r in _records(folder, "lines_topic") for w in _tokens(r["value"]))
    got = {bytes(r["key"]): bytes(r["value"]) for r in words.long_value_encode(spark, folder).collect()}
    assert got == {w.encode(): n.to_bytes(8, "big") for w, n in exp.items()}


def test_table_get_job(spark, folder):
    counts = collections.Counter(w for r in _records(folder, "lines_topic") for w in _tokens(r["value"]))
    rows = pq.read_table(os.path.join(folder, "lookup_words.parquet")).to_pylist()
    exp = {r["lookup_id"]: (r["word"], counts.get(r["word"])) for r in rows}
    assert {r.lookup_id: (r.word, r["count"]) for r in words.table_get(spark, folder).collect()} == exp
