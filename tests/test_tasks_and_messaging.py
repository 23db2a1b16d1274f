"""Scatter/gather, quorum roll-up, routing and correlation on literal cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import T0, env, topic_df
from streamfold.operators import messaging as M
from streamfold.operators import tasks as TK


def _replies(spark, items):
    rows = []
    for i, (tid, worker, state) in enumerate(items):
        value = None if tid == "<null>" else ('{"worker":"%s","state":"%s"%s}' % (
            worker, state, "" if tid is None else ',"id":"%s"' % tid))
        rows.append(env(value, offset=i, ts=T0 + dt.timedelta(seconds=i)))
    return topic_df(spark, rows)


QUORUM_CASE = [("a", "1", "OK"), ("b", "2", "OK"), ("b", "1", "OK"), ("c", "1", "OK"), ("c", "1", "OK"),
               ("d", "1", "ERROR"), ("d", "2", "ERROR"), ("e", "1", "OK"), ("e", "2", "OK"), ("e", "1", "OK"),
               (None, "1", "OK"), ("<null>", "", "")]


def test_quorum_counts_replies_not_workers(spark):
    rolled = {r.id: (r.state, r.replies, [t.worker for t in r.tasks])
              for r in TK.task_rollup(_replies(spark, QUORUM_CASE)).collect()}
    assert rolled == {"a": ("PENDING", 1, ["1"]), "b": ("OK", 2, ["2", "1"]), "c": ("OK", 2, ["1", "1"]),
                      "d": ("OK", 2, ["1", "2"]), "e": ("OK", 3, ["1", "2", "1"])}


def test_status_changelog_per_reply(spark):
    for ranges in (1, 5):
        log = TK.status_changelog(_replies(spark, QUORUM_CASE), ranges=ranges)
        got = sorted((r.id, r.seq, r.state) for r in log.collect())
        assert got == [("a", 1, "PENDING"), ("b", 1, "PENDING"), ("b", 2, "OK"), ("c", 1, "PENDING"), ("c", 2, "OK"),
                       ("d", 1, "PENDING"), ("d", 2, "OK"), ("e", 1, "PENDING"), ("e", 2, "OK"), ("e", 3, "OK")]


def test_scatter_gather_literal(spark):
    seeds = ['{"id":"t1","action":"TEST","state":"INITIAL","tasks":[]}', '{"id":"t2","state":"PENDING"}',
             '{"id":"t3","state":"initial"}', '{"id":"t4","state":"OK"}', None, '{"action":"x","state":"INITIAL"}']
    df = topic_df(spark, [env(v, offset=i) for i, v in enumerate(seeds)])
    out = TK.scatter_gather(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.id, r.state, r.replies) == ("t1", "OK", 2)
    assert [tuple(t) for t in r.tasks] == [("t1", "TEST", "OK", "1"), ("t1", "TEST", "OK", "2")]
    enc = spark.createDataFrame([r]).select(TK.status_update_json(F.col("id"), F.col("tasks"), F.col("state"))).first()[0]
    assert enc == ('{"id":"t1","state":"OK","tasks":[{"id":"t1","action":"TEST","state":"OK","worker":"1"},'
                   '{"id":"t1","action":"TEST","state":"OK","worker":"2"}]}')


def test_fan_out_ignores_duplicate_workers(spark):
    df = spark.range(3)
    assert TK.fan_out(df, ["1", "2", "1"]).count() == 6


def test_fold_by_key_matches_rollup(spark):
    replies = TK.reply_rows(_replies(spark, QUORUM_CASE))
    folded = TK.fold_by_key(replies, "id", ["timestamp", "partition", "offset"], F.col("task"),
                            F.lit(0).cast("long"), lambda acc, t: acc + 1)
    assert {r.id: r.result for r in folded.collect()} == {"a": 1, "b": 2, "c": 2, "d": 2, "e": 3}


ROUTING = [("a", []), ("b", [("return_topic", "NO")]), ("c", [("return_topic", "no")]),
           ("d", [("return_topic", "x"), ("return_topic", "y")]),
           ("e", [("correlation_id", "c1"), ("return_topic", "rpc-replies-c1"), ("trace", "1")]),
           ("skip", [("return_topic", "x")]), ("f", [("return_topic", None)])]


def test_routing_and_reply_records(spark):
    df = topic_df(spark, [env(v, offset=i, headers=h, topic="reqs") for i, (v, h) in enumerate(ROUTING)])
    worker = lambda v: F.when(F.col("value").cast("string") == "skip", None).otherwise(F.upper(v.cast("string")))
    replies = M.reply_records(M.apply_worker(df, worker)).collect()
    got = {r.value.decode(): (r.topic, r.key, [(h.key, h.value.decode()) for h in r.headers]) for r in replies}
    assert got == {"C": ("no", None, []), "D": ("y", None, []),
                   "E": ("rpc-replies-c1", None, [("correlation_id", "c1")])}
    fixed = {r.offset: r.fixed_route for r in M.routes(df).collect()}
    assert set(fixed.values()) == {"reqs_return"}


def test_correlation_first_reply_wins(spark):
    reqs = topic_df(spark, [
        env("m1", offset=0, headers=[("correlation_id", "c1"), ("return_topic", "rpc-replies-c1")]),
        env("m2", offset=1, headers=[("correlation_id", "c2"), ("return_topic", "rpc-replies-c2")])])
    reps = topic_df(spark, [
        env("X", topic="rpc-replies-c1", offset=0, headers=[("correlation_id", "c9")]),
        env("first", topic="rpc-replies-c1", offset=1, headers=[("correlation_id", "c1")]),
        env("second", topic="rpc-replies-c1", offset=2, headers=[("correlation_id", "c1")]),
        env("Y", topic="rpc-replies-c1", offset=3, headers=[("correlation_id", "c2")]),
        env("Z", topic="rpc-replies-c3", offset=0, headers=[])])
    got = {r.correlation_id: r.reply for r in M.correlate(reqs, reps).collect()}
    assert got == {"c1": "first", "c2": None}
    assert [r.correlation_id for r in M.unanswered(reqs, reps).collect()] == ["c2"]
    stray = {(r.topic, r.offset): r.reason for r in M.stray_replies(reps, reqs).collect()}
    assert stray == {("rpc-replies-c1", 0): "unknown_id", ("rpc-replies-c1", 2): "not_first",
                     ("rpc-replies-c1", 3): "wrong_topic", ("rpc-replies-c3", 0): "no_id"}


def test_stamps(spark):
    df = spark.createDataFrame([(0, 1, b"v"), (0, 2, None)], "partition int, offset long, value binary")
    one_way = M.stamp_requests(df, None).collect()
    assert [(h.key, h.value) for h in one_way[0].headers] == [("return_topic", b"NO")]
    stamped = M.stamp_correlated(df).collect()
    assert len({r.correlation_id for r in stamped}) == 2
    for r in stamped:
        assert [(h.key, h.value.decode()) for h in r.headers] == [
            ("correlation_id", r.correlation_id), ("return_topic", "rpc-replies-" + r.correlation_id)]


def test_bucketed_fold_equals_sequential_fold(spark):
    import random
    rnd = random.Random(5)
    items = [(rnd.choice("abc"), str(rnd.randint(1, 3)), rnd.choice(["OK", "ERROR"])) for _ in range(60)]
    replies = TK.reply_rows(_replies(spark, items))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("string").alias("last"))

    def step(acc, t):
        return F.struct((acc["n"] + 1).alias("n"), t["worker"].alias("last"))

    def combine(a, b):
        return F.struct((a["n"] + b["n"]).alias("n"), F.when(b["n"] == 0, a["last"]).otherwise(b["last"]).alias("last"))
    order = ["timestamp", "partition", "offset"]
    seq = {r.id: tuple(r.result) for r in TK.fold_by_key(replies, "id", order, F.col("task"), zero, step).collect()}
    for span in (1, 7, 1000):
        bucket = F.floor(F.unix_micros("timestamp") / F.lit(span * 1_000_000))
        got = {r.id: tuple(r.result) for r in
               TK.fold_by_key(replies, "id", order, F.col("task"), zero, step, combine=combine, bucket=bucket).collect()}
        assert got == seq
