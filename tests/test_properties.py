"""Properties over generated inputs: codecs round-trip, tables agree with changelogs,
and repartitioning the input changes no result."""

from __future__ import annotations

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import env, topic_df
from streamfold.functions import codec
from streamfold.operators import tables, tasks, words
from streamfold.sources.topics import records

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
text = st.text(alphabet=string.ascii_letters + string.digits + " ,.!_-'é中", max_size=30)
maybe = st.one_of(st.none(), text)


@SETTINGS
@given(st.lists(st.tuples(maybe, maybe, maybe, maybe), min_size=1, max_size=20))
def test_task_encode_then_decode_is_identity(spark, tasks_):
    df = spark.createDataFrame(tasks_, "id string, action string, state string, worker string")
    enc = df.select(F.struct("id", "action", "state", "worker").alias("t")).select(
        "t", codec.encode_json(F.col("t")).alias("j"))
    for row in enc.select("t", codec.decode_task("j").alias("back")).collect():
        assert row.t == row.back


@SETTINGS
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=20))
def test_long_encode_then_decode_is_identity(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n long")
    assert [r[0] for r in df.select(codec.decode_long(codec.encode_long("n"))).collect()] == values


@SETTINGS
@given(st.lists(text, min_size=1, max_size=25), st.integers(min_value=1, max_value=4))
def test_latest_of_changelog_equals_count(spark, lines, parts):
    rows = [env(t, partition=i % parts, offset=i) for i, t in enumerate(lines)]
    toks = words.tokenize(records(topic_df(spark, rows), "value"))
    log = words.word_changelog(toks, span=3)
    as_topic = log.select(F.col("word").cast("binary").alias("key"), codec.encode_long("count").alias("value"),
                          "partition", (F.col("offset") * 1000 + F.col("pos")).alias("offset"))
    table = {r.word: r["count"] for r in tables.count_table(tables.latest_by_key(as_topic)).collect()}
    assert table == {r.word: r["count"] for r in words.count_words(toks).collect()}


@settings(SETTINGS, max_examples=4)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["1", "2", "3"])),
                min_size=1, max_size=25))
def test_repartitioning_changes_nothing(spark, replies):
    rows = [env(None if i is None else '{"id":"%s","worker":"%s"}' % (i, w), offset=n) for n, (i, w) in enumerate(replies)]
    df = topic_df(spark, rows)
    one = sorted(tuple(r) for r in tasks.task_rollup(df.coalesce(1)).select("id", "state", "replies").collect())
    many = sorted(tuple(r) for r in tasks.task_rollup(df.repartition(7)).select("id", "state", "replies").collect())
    assert one == many
    seq1 = sorted(tuple(r) for r in tasks.status_changelog(df.coalesce(1)).select("offset", "seq").collect())
    seq7 = sorted(tuple(r) for r in tasks.status_changelog(df.repartition(7), ranges=5).select("offset", "seq").collect())
    assert seq1 == seq7
