"""Published topics replay in log order, and routed topics are read by name."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from helpers import env, topic_df
from streamfold.functions.codec import decode_long
from streamfold.operators.ordered import in_ranges
from streamfold.operators import tasks as T
from streamfold.operators.tables import latest_by_key
from streamfold.plans import tasks, topics, words
from streamfold.sources.topics import key_text, publish_routed, read_routed


@pytest.fixture(params=["true", "false"])
def adaptive(spark, request):
    spark.conf.set("spark.sql.adaptive.enabled", request.param)
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_count_changelog_replays_to_the_word_counts(spark, data_root, scratch, adaptive):
    tokens = words.line_tokens(spark, os.path.join(data_root, "sf0.01"))
    topic = words.publish_word_changelog(tokens, f"{scratch}/counts")
    assert topic.groupBy("partition", "offset").count().where("count > 1").isEmpty()
    loaded = latest_by_key(topic).select(key_text("key").alias("word"), decode_long("value").alias("count"))
    counts = tokens.groupBy("word").agg(F.count("*").alias("count"))
    assert loaded.exceptAll(counts).isEmpty() and counts.exceptAll(loaded).isEmpty()


def test_status_changelog_replays_to_the_roll_up(spark, data_root, scratch, adaptive):
    replies = tasks.reply_records(spark, os.path.join(data_root, "sf0.01"))
    topic = tasks.publish_status_changelog(T.status_changelog(replies, ranges=7), f"{scratch}/statuses")
    last = F.from_json(F.col("value").cast("string"), "state string, replies long")
    loaded = latest_by_key(topic).select(key_text("key").alias("id"), last.alias("v")).select("id", "v.state", "v.replies")
    rolled = T.task_rollup(replies).select("id", "state", "replies")
    assert loaded.exceptAll(rolled).isEmpty() and rolled.exceptAll(loaded).isEmpty()


def test_replies_of_one_id_within_an_hour_are_ranked_over_several_ranges(spark):
    rows = [env('{"id":"hot","worker":"1","state":"OK"}', partition=i % 3, offset=i) for i in range(600)]
    ranked = T.status_changelog(topic_df(spark, rows), ranges=6)
    assert [r.seq for r in ranked.orderBy("timestamp", "partition", "offset").collect()] == list(range(1, 601))
    dealt = in_ranges(T.reply_rows(topic_df(spark, rows)), ["id", "timestamp"], 6)
    assert dealt.groupBy("range").count().count() > 2


def test_routed_topics_share_files_and_are_read_in_order(spark, scratch):
    rows = [env(f"v{i}", topic=f"topic-{i % 200}", partition=i % 2, offset=i) for i in range(2000)]
    publish_routed(topic_df(spark, rows), f"{scratch}/topics")
    assert len(glob.glob(f"{scratch}/topics/*.parquet")) < 50
    got = [(r.partition, r.offset, bytes(r.value)) for r in read_routed(spark, f"{scratch}/topics", "topic-7").collect()]
    assert got == sorted((i % 2, i, b"v%d" % i) for i in range(7, 2000, 200))


def test_topic_lag(spark, sf_small):
    ends = {}
    for r in topics.all_topic_rows(spark, sf_small).collect():
        low, high = ends.get((r.topic, r.partition), (r.offset, r.offset))
        ends[r.topic, r.partition] = min(low, r.offset), max(high, r.offset)
    want = set()
    for r in spark.read.parquet(f"{sf_small}/reader_positions.parquet").collect():
        low, high = ends.get((r.topic, r.partition), (None, None))
        at = low if low is None or r.committed_offset is None or not low <= r.committed_offset <= high + 1 else r.committed_offset
        want.add((r.reader, r.topic, r.partition, at, high, None if low is None else high + 1 - at))
    got = [tuple(r) for r in topics.topic_lag(spark, sf_small).collect()]
    assert len(got) == len(want) and set(got) == want
