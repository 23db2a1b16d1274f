"""JSON, task, request/reply and topic-health jobs over the sf0.001 and odd tables,
checked against plain-Python versions of the same record rules."""

from __future__ import annotations

import collections
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from streamfold.plans import messaging, records, tasks, topics, words

_NAME = re.compile(r'"(?:[^"\\]|\\.)*"|([A-Za-z_$][A-Za-z0-9_$]*)(\s*:)')
FIELDS = ("id", "action", "state", "worker")


def _quote_names(text):
    def fix(m):
        if m.group(1) is None or m.group(1) in ("true", "false", "null"):
            return m.group(0)
        return '"%s"%s' % (m.group(1), m.group(2))
    return _NAME.sub(fix, text)


def _text(v):
    return None if v is None else v.decode("utf-8", "replace")


def decode(v):
    """Lenient decode: unquoted names, last repeated field wins, numbers keep their text."""
    t = _text(v)
    if t is None or t.strip() in ("", "null"):
        return None
    o = json.loads(_quote_names(t), parse_float=str, parse_int=str)

    def s(x):
        if x is None or isinstance(x, str):
            return x
        return ("true" if x else "false") if isinstance(x, bool) else json.dumps(x)
    out = {k: s(o.get(k)) for k in FIELDS}
    out["tasks"] = [] if "tasks" not in o else (
        None if o["tasks"] is None else [tuple(s(t.get(k)) for k in FIELDS) for t in o["tasks"]])
    return out


def _records(folder, name):
    seen = {}
    for r in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _header(headers, name):
    value = None
    for h in headers or []:
        if h["key"] == name:
            value = h["value"]
    return _text(value)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


@pytest.fixture(scope="module")
def data(folder):
    d = {t: _records(folder, t) for t in topics.TOPIC_TABLES}
    d["status"] = {(r["partition"], r["offset"]): decode(r["value"]) for r in d["status_topic"]}
    d["replies"] = [(r, decode(r["value"])) for r in d["returns_topic"]]
    return d


def test_json_jobs(spark, folder, data):
    tk = data["tasks_topic"]
    got = {(r.partition, r.offset): tuple(r)[2:] for r in records.json_decode(spark, folder).collect()}
    assert got == {(r["partition"], r["offset"]): tuple((decode(r["value"]) or {}).get(k) for k in FIELDS) for r in tk}

    def rewritten(v):
        d = decode(v)
        if d is None:
            return None
        return {k: x for k, x in {**{k: d[k] for k in FIELDS}, "state": "Changed"}.items() if x is not None}
    got = {(r.partition, r.offset): (r.key, None if r.value is None else json.loads(r.value))
           for r in records.json_rewrite(spark, folder).collect()}
    assert got == {(r["partition"], r["offset"]): (r["key"], rewritten(r["value"])) for r in tk}
    got = {(r.partition, r.offset): (r.id, r.action, r.state, None if r.tasks is None else [tuple(t) for t in r.tasks])
           for r in tasks.json_decode_nested(spark, folder).collect()}
    assert got == {k: (None,) * 4 if d is None else (d["id"], d["action"], d["state"], d["tasks"])
                   for k, d in data["status"].items()}


def _pairs(value):
    """The fields of a JSON object in their order."""
    return None if value is None else json.loads(value, object_pairs_hook=list)


def test_encoded_and_watched_tasks(spark, folder, data):
    tk = {(r["partition"], r["offset"]): (r["key"], decode(r["value"])) for r in data["tasks_topic"]}

    def fields(d, **changed):
        return None if d is None else [(k, v) for k, v in {**{k: d[k] for k in FIELDS}, **changed}.items() if v is not None]
    got = {(r.partition, r.offset): _pairs(r.value) for r in records.json_encode(spark, folder).collect()}
    assert got == {at: fields(d) for at, (_, d) in tk.items()}
    got = {(r.partition, r.offset): (r.key, r.id, r.action, r.state, r.worker) for r in records.map_values(spark, folder).collect()}
    assert got == {at: (k, None, None, None, None) if d is None else (k, d["id"], d["action"], "Changed", d["worker"])
                   for at, (k, d) in tk.items()}
    got = [tuple(r) for r in records.rewritten_task_feed(spark, folder).collect()]
    assert got == [(*at, d and d["id"], d and "Changed") for at, (_, d) in sorted(tk.items())]
    real = [d for _, d in tk.values() if d is not None]
    ids = [d["id"] for d in real if d["id"] is not None]
    assert tuple(records.tap(spark, folder).first()) == (len(tk), len(tk) - len(real), len(real) - len(ids), len(set(ids)))
    seeds = records.seed_tasks(spark, folder).collect()
    assert {(r.partition, r.offset): (r.action, r.state) for r in seeds} == {
        at: (d["action"], "INITIAL") for at, (_, d) in tk.items() if d is not None}
    assert len({r.id for r in seeds}) == len(seeds) == len(real)
    assert all(_pairs(r.value) == [(k, v) for k, v in (("id", r.id), ("action", r.action), ("state", "INITIAL"), ("tasks", []))
                                   if v is not None] for r in seeds)


def test_written_topics_hold_the_records(spark, folder, data):
    def rows(found, *columns):
        return collections.Counter(repr([r[c] if c != "headers" else [(h["key"], h["value"]) for h in r[c]] for c in columns]) for r in found)
    plain = ("key", "value", "headers")
    assert rows(topics.topic_write(spark, folder).collect(), *plain) == rows(data["status_topic"], *plain)
    routed = ("topic", "value", "headers")
    assert rows(topics.topic_write_routed(spark, folder).collect(), *routed) == rows(data["replies_topic"], *routed)
    got = {(r.partition, r.offset, r.worker): (r.reply_topic, _pairs(r.value)) for r in tasks.worker_service(spark, folder).collect()}
    assert got == {(*at, w): ("task-status_return", [(k, v) for k, v in (("id", d["id"]), ("action", d["action"]), ("state", "OK"), ("worker", w))
                                                     if v is not None])
                   for at, d in data["status"].items() if d and d["state"] == "INITIAL" for w in ("1", "2")}


def test_task_jobs(spark, folder, data):
    valid = [(r, d) for r, d in data["replies"] if d is not None and d["id"] is not None]
    per_id = collections.defaultdict(list)
    for r, d in valid:
        per_id[d["id"]].append((r["timestamp"], r["partition"], r["offset"]))
    new = {}
    for (p, o), d in sorted(data["status"].items()):
        if d and d["state"] == "INITIAL" and d["id"] is not None and d["id"] not in new:
            new[d["id"]] = (d["action"], p, o)
    got = {r.id: (r.action, r.partition, r.offset) for r in tasks.tasks_without_replies(spark, folder).collect()}
    assert got == {i: v for i, v in new.items() if i not in per_id}
    summary = collections.defaultdict(lambda: [0, 0, 0, 0])
    for i, (a, _, _) in new.items():
        n = len(per_id.get(i, []))
        summary[a][0] += 1
        summary[a][1 if n >= 2 else 2 if n == 1 else 3] += 1
    got = {r.action: [r.tasks, r.ok, r.pending, r.unanswered] for r in tasks.task_completion_summary(spark, folder).collect()}
    assert got == dict(summary)
    known = {d["id"] for d in data["status"].values() if d and d["id"] is not None}
    got = {(r.partition, r.offset): (r.id, r.worker, r.state) for r in tasks.orphan_replies(spark, folder).collect()}
    assert got == {(r["partition"], r["offset"]): (d["id"], d["worker"], d["state"]) for r, d in valid if d["id"] not in known}
    log = {}
    for i, v in per_id.items():
        for n, (_, p, o) in enumerate(sorted(v), 1):
            log[(p, o)] = (i, n, "OK" if n >= 2 else "PENDING")
    got = {(r.partition, r.offset): (r.id, r.seq, r.state) for r in tasks.task_status_changelog(spark, folder).collect()}
    assert got == log
    replies = collections.defaultdict(list)
    for (p, o), d in data["status"].items():
        if d and d["state"] == "INITIAL" and d["id"] is not None:
            replies[d["id"]] += [(w, p, o, d["action"]) for w in ("1", "2")]
    got = {r.id: (r.state, r.replies, [tuple(t) for t in r.tasks]) for r in tasks.scatter_gather(spark, folder).collect()}
    assert got == {i: ("OK" if len(v) >= 2 else "PENDING", len(v), [(i, a, "OK", w) for w, p, o, a in sorted(v)])
                   for i, v in replies.items()}


def test_status_table_jobs(spark, folder, data):
    last = {}
    for r in sorted(data["status_topic"], key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is not None:
            last[r["key"]] = r
    live = {k: r for k, r in last.items() if r["value"] is not None}
    got = {r.key: (r.partition, r.offset) for r in tasks.topic_compaction(spark, folder).collect()}
    assert got == {k: (r["partition"], r["offset"]) for k, r in live.items()}

    def latest(r):
        d = decode(r["value"])
        return (d["action"], d["state"], None if d["tasks"] is None else len(d["tasks"]))
    got = {r.id: (r.action, r.state, r.replies) for r in tasks.status_latest(spark, folder).collect()}
    assert got == {_text(k): latest(r) for k, r in live.items()}


def test_request_reply_jobs(spark, folder, data):
    reqs, reps = data["requests_topic"], data["replies_topic"]

    def route(r):
        t = _header(r["headers"], "return_topic")
        return None if t in (None, "NO") else t

    def f(v):
        t = _text(v)
        return None if t is None or t.startswith("error:") else t.upper()
    got = {(r.partition, r.offset): (r.reply_topic, r.value, r.correlation_id)
           for r in messaging.request_reply(spark, folder).collect()}
    assert got == {(r["partition"], r["offset"]): (route(r), f(r["value"]), _header(r["headers"], "correlation_id"))
                   for r in reqs if f(r["value"]) is not None and route(r) is not None}
    cids = collections.defaultdict(set)
    for r in reqs:
        c = _header(r["headers"], "correlation_id")
        if c is not None:
            cids[c].add(route(r))
    first = {}
    for r in sorted(reps, key=lambda r: (r["partition"], r["offset"])):
        c = _header(r["headers"], "correlation_id")
        if c is not None:
            first.setdefault((r["topic"], c), (r["partition"], r["offset"]))
    exp = {}
    for r in reps:
        c = _header(r["headers"], "correlation_id")
        if c is None:
            reason = "no_id"
        elif c not in cids:
            reason = "unknown_id"
        elif r["topic"] not in cids[c]:
            reason = "wrong_topic"
        elif first[(r["topic"], c)] != (r["partition"], r["offset"]):
            reason = "not_first"
        else:
            continue
        exp[(r["topic"], r["partition"], r["offset"])] = (c, reason)
    got = {(r.topic, r.partition, r.offset): (r.correlation_id, r.reason)
           for r in messaging.stray_rpc_replies(spark, folder).collect()}
    assert got == exp
    answered = set(first)
    got = {(r.partition, r.offset): (r.correlation_id, r.route) for r in messaging.unanswered_requests(spark, folder).collect()}
    assert got == {(r["partition"], r["offset"]): (_header(r["headers"], "correlation_id"), route(r)) for r in reqs
                   if _header(r["headers"], "correlation_id") is not None and route(r) is not None
                   and (route(r), _header(r["headers"], "correlation_id")) not in answered}


def test_topic_health_jobs(spark, folder, data):
    def valid(b):
        try:
            b.decode("utf-8")
            return -1
        except UnicodeDecodeError as err:
            return err.start
    lines = data["lines_topic"]
    got = {(r.partition, r.offset): r.bad_at for r in topics.invalid_utf8_quarantine(spark, folder).collect()}
    assert got == {(r["partition"], r["offset"]): valid(r["value"]) for r in lines
                   if r["value"] is not None and valid(r["value"]) >= 0}
    exp = {}
    for t in topics.TOPIC_TABLES:
        rs = data[t]
        late = 0
        parts = collections.defaultdict(list)
        for r in rs:
            parts[(r["topic"], r["partition"])].append(r)
        for v in parts.values():
            top = None
            for r in sorted(v, key=lambda r: r["offset"]):
                late += top is not None and r["timestamp"] < top
                top = r["timestamp"] if top is None else max(top, r["timestamp"])
        exp[t] = (len(rs), sum(r["key"] is None for r in rs), sum(r["value"] is None for r in rs),
                  sum(r["value"] == b"" for r in rs), sum(r["value"] is not None and valid(r["value"]) >= 0 for r in rs),
                  late, sum(len(r["headers"]) > 0 for r in rs))
    got = {r.source: tuple(r)[1:] for r in topics.topic_quality_report(spark, folder).collect()}
    assert got == exp


def test_upsert_and_sketches(spark, folder, data):
    def tokens(v):
        if v is None:
            return []
        t = _text(v).lower()
        if t == "":
            return [""]
        parts = re.split(r"[^a-z0-9_]+", t)
        while parts and parts[-1] == "":
            parts.pop()
        return parts
    wc = collections.Counter(w for r in data["lines_topic"] for w in tokens(r["value"]))
    last = {}
    for r in sorted(data["counts_topic"], key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is not None:
            last[r["key"]] = r["value"]
    stored = {_text(k): int.from_bytes(v, "big", signed=True) for k, v in last.items() if v is not None and len(v) == 8}
    merged = collections.Counter(stored)
    merged.update(wc)
    assert {r.word: r["count"] for r in words.word_count_upsert(spark, folder).collect()} == dict(merged)
    n = sum(wc.values())
    hh = {r.word: r.est_count for r in words.heavy_hitter_words_approx(spark, folder).collect()}
    assert all(w in hh and abs(hh[w] - c) <= 0.0001 * n for w, c in wc.items() if c >= 0.001 * n)
    assert all(wc[w] >= 0.0005 * n for w in hh)
    est = words.distinct_words_approx(spark, folder).first()[0]
    assert abs(est - len(wc)) <= 0.05 * len(wc)
