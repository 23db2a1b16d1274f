"""Topic health reports on literal topics."""

from __future__ import annotations

import datetime as dt

from helpers import T0, env, topic_df
from streamfold.operators import quality as Q
from streamfold.sources.topics import records


def test_partition_offsets_counts_gaps_and_copies(spark):
    rows = [env("a", offset=o) for o in (10, 11, 11, 14)] + [env("b", partition=1, offset=0)]
    got = {r.partition: tuple(r)[2:] for r in Q.partition_offsets(topic_df(spark, rows)).collect()}
    assert got == {0: (10, 14, 3, 2, 1), 1: (0, 0, 1, 0, 0)}


def test_late_records(spark):
    stamps = [0, 10, 5, 10, 20, 1]
    rows = [env("x", offset=i, ts=T0 + dt.timedelta(seconds=s)) for i, s in enumerate(stamps)]
    for span in (2, 1 << 16):
        late = {r.offset: r.lateness_us for r in Q.late_records(records(topic_df(spark, rows), "timestamp"), span).collect()}
        assert late == {2: 5_000_000, 5: 19_000_000}


def test_quarantine_and_report(spark):
    # b"a\xffb" is deliberately corrupted UTF-8, made up for the test
    rows = [env(b"ok", key="k", offset=0), env(b"a\xffb", offset=1), env(None, offset=2), env(b"", offset=3,
            headers=[("h", "1")]), env(b"a\xffb", offset=1)]
    df = topic_df(spark, rows)
    valid, bad = Q.split_invalid_utf8(records(df))
    assert sorted(r.offset for r in valid.collect()) == [0, 2, 3]
    assert [(r.offset, r.bad_at) for r in bad.collect()] == [(1, 1)]
    rep = Q.quality_report(df, "t").first()
    assert tuple(rep)[1:] == (4, 3, 1, 1, 1, 0, 1)


def test_key_skew_and_header_inventory(spark):
    rows = [env("v", key="hot" if i % 2 else None, offset=i,
                headers=[("a", "1"), ("a", None)] if i == 0 else [("b", "2")]) for i in range(10)]
    df = topic_df(spark, rows)
    skew = Q.key_skew(records(df, "key"), 0.3).collect()
    assert [(r.key, r.records, r.share) for r in skew] == [("hot", 5, 0.5)]
    inv = {r.name: tuple(r)[1:] for r in Q.header_inventory(records(df, "headers")).collect()}
    assert inv == {"a": (1, 2, 1, 1), "b": (9, 9, 0, 0)}
