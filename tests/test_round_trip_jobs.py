"""Jobs that send records round a cycle of topics, against plain-Python versions of the same rules."""

from __future__ import annotations

import collections
import json
import math

from streamfold.plans import messaging, tasks
from test_jobs_by_rules import FIELDS, data, folder

_ = data, folder


def replies_by_id(data):
    """Each task's replies in order of arrival."""
    found = collections.defaultdict(list)
    for _, task in sorted(data["replies"], key=lambda r: (r[0]["timestamp"], r[0]["partition"], r[0]["offset"])):
        if task and task["id"] is not None:
            found[task["id"]].append({f: task[f] for f in FIELDS if task[f] is not None})
    return found


def test_statuses_are_encoded_with_all_replies(spark, folder, data):
    expected = {i: json.dumps({"id": i, "state": "OK" if len(r) > 1 else "PENDING", "tasks": r}, separators=(",", ":"), ensure_ascii=False)
                for i, r in replies_by_id(data).items()}
    got = tasks.json_encode_nested(spark, folder).collect()
    assert {r.id: r.value for r in got} == expected and len(got) == len(expected)


def test_quantiles_of_replies_per_task(spark, folder, data):
    counts = sorted(map(len, replies_by_id(data).values()))
    got = tasks.replies_per_task_quantiles_approx(spark, folder).first()
    # With fewer than 10,000 tasks the allowed error in rank is less than one.
    assert len(counts) < 10_000
    assert list(got) == [float(counts[math.ceil(p * len(counts)) - 1]) for p in (0.5, 0.9, 0.99)] + [float(counts[-1])]


def test_cycle_of_statuses_and_replies_ends(spark, folder, data):
    new = collections.Counter(s["id"] for s in data["status"].values() if s and s["state"] == "INITIAL" and s["id"] is not None)
    got = {r.id: (r.state, r.replies, r.rounds) for r in tasks.scatter_gather_fixpoint(spark, folder).collect()}
    # Both workers answer every record; the updates of the first round ask for nothing new.
    assert got == {i: ("OK", 2 * n, 2) for i, n in new.items()}


def test_every_call_gets_its_own_reply(spark, folder, data):
    def answer(value):
        text = None if value is None else value.decode("utf-8", "replace")
        return None if text is None or text.startswith("error:") else text.upper()
    rows = messaging.rpc_call_batch(spark, folder).collect()
    assert {(r.partition, r.offset): r.reply for r in rows} == {(r["partition"], r["offset"]): answer(r["value"]) for r in data["requests_topic"]}
    assert len(rows) == len(data["requests_topic"])
