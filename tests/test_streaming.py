"""Streaming jobs fed in two slices with a restart from the checkpoint equal the batch results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import T0, env, topic_df
from streamfold.operators import messaging as M
from streamfold.operators import tasks, words
from streamfold.sources.topics import records
from streamfold.streaming import words as SW

LINES = ["The cat", "the dog, THE end", "", "!!!", None, " x y", "cat cat"]


def _two_slices(spark, rows, folder):
    half = len(rows) // 2
    # the second slice repeats a record of the first, as a redelivery would
    topic_df(spark, rows[:half]).write.mode("append").parquet(folder)
    yield
    topic_df(spark, rows[half:] + rows[:1]).write.mode("append").parquet(folder)
    yield


def test_word_count_stream_restart_equals_batch(spark, scratch):
    rows = [env(t, partition=i % 2, offset=i) for i, t in enumerate(LINES * 3)]
    src, ck, log = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/log"
    for _ in _two_slices(spark, rows, src):
        SW.start_word_count(spark, src, ck, log)
    got = {r.word: r["count"] for r in SW.count_table(spark, log).collect()}
    exp = {r.word: r["count"] for r in words.count_words(words.tokenize(records(topic_df(spark, rows), "value"))).collect()}
    assert got == exp


def test_count_changelog_stream_numbers_every_token(spark, scratch):
    rows = [env(t, partition=i % 2, offset=i) for i, t in enumerate(LINES * 3)]
    src, ck, topic = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/topic"
    for _ in _two_slices(spark, rows, src):
        SW.start_count_changelog(spark, src, ck, topic)
    got = SW.changelog_rows(spark, topic).collect()
    per_word = {}
    for r in got:
        per_word.setdefault(r.word, []).append(r["count"])
    totals = {r.word: r["count"] for r in words.count_words(words.tokenize(records(topic_df(spark, rows), "value"))).collect()}
    assert {w: sorted(c) for w, c in per_word.items()} == {w: list(range(1, n + 1)) for w, n in totals.items()}
    for p in (0, 1):
        mine = sorted((r.offset, r.pos, r["count"]) for r in got if r.partition == p and r.word == "the")
        assert [c for _, _, c in mine] == sorted(c for _, _, c in mine)


def test_python_worker_matches_column_worker(spark):
    from streamfold.functions.text import upper_worker
    df = spark.createDataFrame([("echo:x",), ("error:y",), (None,), ("straße",)], "v string").select(
        F.col("v").cast("binary").alias("value"))
    py = M.python_worker(lambda t: None if t is None or t.startswith("error:") else t.upper())
    got = df.select(py(F.col("value")).alias("a"), upper_worker(F.col("value")).alias("b")).collect()
    assert all(r.a == r.b for r in got)


def test_bounded_micro_batches_give_the_same_changelog(spark, scratch, monkeypatch):
    monkeypatch.setattr(SW, "TABLE_EVERY", 2)
    rows = [env(t, partition=i % 2, offset=i) for i, t in enumerate(LINES * 4)]
    src = f"{scratch}/src"
    for i in range(0, len(rows), 4):
        topic_df(spark, rows[i:i + 4]).coalesce(1).write.mode("append").parquet(src)
    q = SW.start_count_changelog(spark, src, f"{scratch}/ck", f"{scratch}/topic", max_files=2)
    assert len(q.recentProgress) >= 3
    per_word = {}
    for r in SW.changelog_rows(spark, f"{scratch}/topic").collect():
        per_word.setdefault(r.word, []).append(r["count"])
    totals = {r.word: r["count"] for r in words.count_words(words.tokenize(records(topic_df(spark, rows), "value"))).collect()}
    assert {w: sorted(c) for w, c in per_word.items()} == {w: list(range(1, n + 1)) for w, n in totals.items()}


def _call(cid, offset, seconds, topic="t", route=None):
    headers = [("correlation_id", cid), ("return_topic", route or f"rpc-{cid}")] if topic == "t" else [("correlation_id", cid)]
    return env("x", topic=topic, offset=offset, ts=T0 + dt.timedelta(seconds=seconds), headers=headers)
