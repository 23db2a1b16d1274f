"""Counts, latest-value tables, lookups, running counts and word sketches."""

from __future__ import annotations

import collections
import random
import re

from pyspark.sql import functions as F

from helpers import env, lines, topic_df
from streamfold.functions.codec import encode_long
from streamfold.operators import ordered, tables, words
from streamfold.sources.topics import records


def _py_tokens(text):
    if text is None:
        return []
    t = text.lower()
    if t == "":
        return [""]
    parts = re.split(r"[^a-z0-9_]+", t)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_word_count_of_literal_lines(spark):
    texts = ["Hello world", "hello, streams world!", " hello", "!!!", "", "Caf\u00e9", None]
    counts = words.count_words(words.tokenize(lines(spark, texts)))
    assert {r.word: r["count"] for r in counts.collect()} == {"hello": 3, "world": 2, "": 2, "streams": 1, "caf": 1}


def test_copies_of_a_record_count_once(spark):
    rows = [env("a b", offset=1), env("a b", offset=1), env("a", offset=2)]
    counts = words.count_words(words.tokenize(records(topic_df(spark, rows), "value")))
    assert {r.word: r["count"] for r in counts.collect()} == {"a": 2, "b": 1}


def test_changelog_matches_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    vocab = ["the"] * 20 + ["a", "b", "c", "d", "", "x1"]
    rows = []
    for p in range(3):
        for o in range(0, 400, rnd.choice([1, 2, 3])):
            rows.append(env(" ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 6))), partition=p, offset=o))
    df = topic_df(spark, rows)
    for span in (7, 64, 1 << 16):
        got = {(r.partition, r.offset, r.pos): (r.word, r["count"])
               for r in words.word_changelog(words.tokenize(df), span=span).collect()}
        run = collections.Counter()
        exp = {}
        for p, o, i, w in sorted((r[3], r[4], i, w) for r in rows for i, w in enumerate(_py_tokens(r[1].decode()))):
            run[w] += 1
            exp[(p, o, i)] = (w, run[w])
        assert got == exp


def test_changelog_from_whole_texts_moves_no_tokens(spark):
    rnd = random.Random(8)
    rows = [env(None if rnd.random() < 0.05 else " ".join(rnd.choice(["the", "The", "a", "b", "", "!"]) for _ in range(rnd.randint(0, 6))),
                partition=p, offset=o) for p in range(3) for o in range(0, 300, 2)]
    df, before = topic_df(spark, rows), {"the": 10, "zebra": 3}
    counted = spark.createDataFrame(list(before.items()), "word string, count long")
    for span in (7, 1 << 16):
        log = words.text_changelog(df, span=span, counted=counted)
        got = {(r.partition, r.offset, r.pos): (r.word, r["count"]) for r in log.collect()}
        run, exp = collections.Counter(before), {}
        for p, o, i, w in sorted((r[3], r[4], i, w) for r in rows for i, w in enumerate(_py_tokens(None if r[1] is None else r[1].decode()))):
            run[w] += 1
            exp[(p, o, i)] = (w, run[w])
        assert got == exp
        # Read from the result down, texts are split after the last exchange.
        plan = log._jdf.queryExecution().sparkPlan().toString()
        executed = log._jdf.queryExecution().executedPlan().toString()
        assert "Generate posexplode" in plan and "Exchange" not in executed.split("Generate posexplode")[0]


def test_prior_max_matches_brute_force(spark):
    rnd = random.Random(3)
    data = [(p, o, rnd.randint(0, 50)) for p in range(2) for o in rnd.sample(range(500), 120)]
    df = spark.createDataFrame(data, "partition int, offset long, v int")
    got = {(r.partition, r.offset): r.m for r in
           ordered.prior_max(df, ["partition"], "offset", "v", ordered.offset_bucket("offset", 16), "m").collect()}
    exp = {}
    for p, o, v in data:
        before = [w for q, u, w in data if q == p and u < o]
        exp[(p, o)] = max(before) if before else None
    assert got == exp


def test_latest_by_key_keeps_deletes(spark):
    kv = [("a", 1), ("b", 1), ("a", 2), ("b", None), ("c", None), ("c", 7), (None, 9)]
    rows = [env(None if v is None else bytes([v]), key=k, offset=i) for i, (k, v) in enumerate(kv)]
    latest = tables.latest_by_key(topic_df(spark, rows))
    assert {r.key.decode(): r.value for r in latest.collect()} == {"a": b"\x02", "c": b"\x07"}


def test_count_table_lookup_and_upsert(spark):
    df = spark.createDataFrame([("w", 3), ("x", 1), ("y", 0)], "word string, n long")
    recs = [env(None, key=r.word, offset=i) for i, r in enumerate(df.collect())]
    topic = topic_df(spark, recs).drop("value").join(
        df.select(F.col("word").cast("binary").alias("key"), encode_long("n").alias("value")), "key")
    topic = topic.union(topic_df(spark, [env(b"\x00\x01", key="odd", offset=9)]).select(*topic.columns))
    table = tables.count_table(tables.latest_by_key(topic))
    assert {r.word: r["count"] for r in table.collect()} == {"w": 3, "x": 1, "y": 0}
    keys = spark.createDataFrame([(1, "w"), (2, "W"), (3, None), (4, "zz"), (5, "w")], "lookup_id long, word string")
    got = {r.lookup_id: r["count"] for r in tables.lookup(keys, table).collect()}
    assert got == {1: 3, 2: None, 3: None, 4: None, 5: 3}
    new = spark.createDataFrame([("w", 2), ("z", 5)], "word string, count long")
    merged = {r.word: r["count"] for r in tables.upsert_counts(table, new).collect()}
    assert merged == {"w": 5, "x": 1, "y": 0, "z": 5}


def test_top_words_ties_by_byte_order(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("\u00e9", 2), ("Z", 2), ("c", 5)], "word string, count long")
    got = [(r["rank"], r.word) for r in words.top_words(counts, 4).collect()]
    assert got == [(1, "c"), (2, "Z"), (3, "a"), (4, "b")]


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(11)
    toks = ["hot"] * 3000 + ["warm"] * 40 + [f"w{rnd.randint(0, 20000)}" for _ in range(20000)]
    rnd.shuffle(toks)
    df = spark.createDataFrame([(t,) for t in toks], "word string").repartition(4)
    n = len(toks)
    exact = collections.Counter(toks)
    got = {r.word: r.est_count for r in words.heavy_hitters(df, share=0.001, error=0.0001).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got and abs(got[w] - c) <= 0.0001 * n
        if c < 0.0005 * n:
            assert w not in got


def test_distinct_words_estimate(spark):
    df = spark.createDataFrame([(f"w{i % 5000}",) for i in range(20000)], "word string")
    est = words.distinct_words_approx(df).collect()[0][0]
    assert abs(est - 5000) <= 0.05 * 5000
