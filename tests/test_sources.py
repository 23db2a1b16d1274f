"""Topic sources and sinks: envelope reads, exactly-once appends, routed writes, broker options."""

from __future__ import annotations

from helpers import env, topic_df
from streamfold.sources import topics as TP
from streamfold.sources.writes import append_once


def test_kafka_options():
    assert TP.kafka_read_options("b:9092", "lines-in") == {
        "kafka.bootstrap.servers": "b:9092", "subscribe": "lines-in", "startingOffsets": "earliest",
        "includeHeaders": "true"}
    assert TP.kafka_write_options("b:9092") == {"kafka.bootstrap.servers": "b:9092"}
    assert TP.kafka_write_options("b:9092", "out")["topic"] == "out"


def test_append_once_and_routed_publish(spark, scratch):
    rows = topic_df(spark, [env("a", key="k", offset=0), env(None, offset=1), env("c", topic="u", offset=0)])
    assert append_once(rows, f"{scratch}/t", "w1") is True
    assert append_once(rows, f"{scratch}/t", "w1") is False
    assert TP.read_topic(spark, f"{scratch}/t").count() == 3
    back = TP.publish_routed(rows, f"{scratch}/routed")
    got = sorted((r.topic, r.value or b"") for r in back.collect())
    assert got == [("t", b""), ("t", b"a"), ("u", b"c")]


def test_records_drops_only_copies(spark):
    rows = [env("a", offset=1), env("a", offset=1), env("a", offset=2), env("a", partition=1, offset=1)]
    assert TP.records(topic_df(spark, rows)).count() == 3
