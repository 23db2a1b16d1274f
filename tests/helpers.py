"""Small builders for envelope rows used across tests."""

from __future__ import annotations

import datetime as dt

from streamfold.sources.topics import ENVELOPE

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def env(value, key=None, topic="t", partition=0, offset=0, ts=None, headers=None):
    """One envelope row; text values and keys are encoded as UTF-8."""
    enc = lambda v: v.encode("utf-8") if isinstance(v, str) else v
    hs = [(k, enc(v)) for k, v in (headers or [])]
    return (enc(key), enc(value), topic, partition, offset, ts or T0 + dt.timedelta(seconds=offset), hs)


def topic_df(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)


def lines(spark, texts, partition=0):
    """A text topic with one record per text, offsets 0.. in one partition."""
    return topic_df(spark, [env(t, partition=partition, offset=i) for i, t in enumerate(texts)])
