"""Request/reply over topics: stamping requests, running the worker, routing and correlating replies."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions.headers import (CORRELATION_ID, NO_REPLY, REPLY_TOPIC_PREFIX, RETURN_TOPIC,
                                          fixed_reply_route, header, header_last, headers_of, no_headers,
                                          reply_route)
from streamfold.functions.text import upper_worker, utf8_text

Worker = Callable[[Column], Column]


def request_headers(requests: DataFrame) -> DataFrame:
    """Requests with ``return_topic``, ``correlation_id`` (last header of each name) and ``route``."""
    return requests.select(
        "*",
        header_last("headers", RETURN_TOPIC).alias("return_topic"),
        header_last("headers", CORRELATION_ID).alias("correlation_id"),
        reply_route("headers").alias("route"),
    )


def routes(requests: DataFrame) -> DataFrame:
    """Where each request's reply goes: the header route and the typed worker's fixed route."""
    return requests.select("partition", "offset", reply_route("headers").alias("route"),
                           fixed_reply_route("topic").alias("fixed_route"))


def apply_worker(requests: DataFrame, worker: Worker = upper_worker, value: str = "value") -> DataFrame:
    """Run the worker function on every request; a null result means no reply.

    ``worker`` maps the value column to a result column. Column functions run
    in the JVM; a ``pandas_udf`` can be passed for Python logic. An error
    raised by the function fails the task and so the job.
    """
    return requests.withColumn("result", worker(F.col(value)))


def python_worker(fn: Callable[[str], str | None]) -> Worker:
    """Wrap a Python ``text -> text or None`` function as a worker over value bytes.

    The function runs on Arrow batches in a pandas UDF: values arrive as
    UTF-8 text (invalid bytes as U+FFFD), a null value is passed as None,
    and an exception raised by ``fn`` fails the task and so the job.
    """
    def run(values: pd.Series) -> pd.Series:
        return values.map(lambda v: fn(v) if isinstance(v, str) else fn(None))

    udf = F.pandas_udf(run, T.StringType())
    return lambda value: udf(utf8_text(value))


def reply_records(processed: DataFrame, result: str = "result") -> DataFrame:
    """Replies: drop null results and unrouted requests; null key, only the correlation id header."""
    cid = header_last("headers", CORRELATION_ID)
    return (processed
            .where(F.col(result).isNotNull() & reply_route("headers").isNotNull())
            .select("partition", "offset",
                    reply_route("headers").alias("topic"),
                    F.lit(None).cast("binary").alias("key"),
                    F.col(result).cast("binary").alias("value"),
                    F.when(cid.isNotNull(), headers_of(header(CORRELATION_ID, cid))).otherwise(no_headers())
                    .alias("headers")))


def stamp_requests(values: DataFrame, return_topic: str | None) -> DataFrame:
    """One-way requests: null key, value unchanged, one ``return_topic`` header (``NO`` for none)."""
    target = F.lit(return_topic if return_topic is not None else NO_REPLY)
    return values.select("partition", "offset", "value",
                         headers_of(header(RETURN_TOPIC, target)).alias("headers"))


def stamp_correlated(values: DataFrame) -> DataFrame:
    """Correlated requests: a fresh UUID per request and a private reply topic named after it.

    ``uuid()`` differs per evaluation; write the stamped rows before reusing them.
    """
    stamped = values.select("partition", "offset", "value", F.uuid().alias("correlation_id"))
    return stamped.withColumn("headers", headers_of(
        header(CORRELATION_ID, F.col("correlation_id")),
        header(RETURN_TOPIC, F.concat(F.lit(REPLY_TOPIC_PREFIX), F.col("correlation_id")))))


def reply_candidates(replies: DataFrame) -> DataFrame:
    """Replies with their ``correlation_id`` header, text value and position."""
    return replies.select("topic", "partition", "offset",
                          header_last("headers", CORRELATION_ID).alias("correlation_id"),
                          utf8_text("value").alias("reply"))


def first_replies(replies: DataFrame) -> DataFrame:
    """Per (reply topic, correlation id) the reply with the lowest (partition, offset).

    ``min_by`` aggregates on the map side, so many replies on one topic stay cheap.
    """
    return (reply_candidates(replies).where(F.col("correlation_id").isNotNull())
            .groupBy("topic", "correlation_id")
            .agg(F.min_by("reply", F.struct("partition", "offset")).alias("reply")))


def correlate(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Each correlated request with the first reply on its return topic carrying its id, or null."""
    reqs = request_headers(requests).where(F.col("correlation_id").isNotNull())
    first = first_replies(replies).withColumnRenamed("correlation_id", "_cid").withColumnRenamed("topic", "_topic")
    cond = (reqs["route"] == first["_topic"]) & (reqs["correlation_id"] == first["_cid"])
    return reqs.join(first, cond, "left").select("partition", "offset", "correlation_id", "reply")


def unanswered(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Correlated, routed requests that no reply on their route answers."""
    reqs = request_headers(requests).where(F.col("correlation_id").isNotNull() & F.col("route").isNotNull())
    answered = (reply_candidates(replies).where(F.col("correlation_id").isNotNull())
                .select(F.col("topic").alias("_topic"), F.col("correlation_id").alias("_cid")).distinct())
    cond = (reqs["route"] == answered["_topic"]) & (reqs["correlation_id"] == answered["_cid"])
    return reqs.join(answered, cond, "left_anti").select("partition", "offset", "correlation_id", "route")


def stray_replies(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Replies no correlated request takes as its answer, each with a reason.

    ``no_id``: no correlation id; ``unknown_id``: no request has it;
    ``wrong_topic``: no request with it is routed to this topic; ``not_first``:
    an earlier reply on the topic carries the same id.
    """
    reqs = request_headers(requests).where(F.col("correlation_id").isNotNull())
    known = reqs.select(F.col("correlation_id").alias("_cid")).distinct().withColumn("_known", F.lit(True))
    routed = (reqs.where(F.col("route").isNotNull())
              .select(F.col("correlation_id").alias("_cid"), F.col("route").alias("_topic")).distinct()
              .withColumn("_routed", F.lit(True)))
    columns = ("topic", "partition", "offset", "correlation_id")
    every = reply_candidates(replies).select(*columns)
    # Replies without an id, a large share, stay out of the joins, where they would all meet in one task.
    no_id = every.where(F.col("correlation_id").isNull()).withColumn("reason", F.lit("no_id"))
    cand = every.where(F.col("correlation_id").isNotNull())
    first = (cand.groupBy(F.col("topic").alias("_topic"), F.col("correlation_id").alias("_cid"))
             .agg(F.min(F.struct("partition", "offset")).alias("_first")))
    j = (cand.join(known, cand["correlation_id"] == known["_cid"], "left").drop("_cid")
         .join(routed, (F.col("correlation_id") == routed["_cid"]) & (F.col("topic") == routed["_topic"]), "left")
         .drop("_cid", "_topic")
         .join(first, (F.col("correlation_id") == first["_cid"]) & (F.col("topic") == first["_topic"]), "left"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_id"))
              .when(F.col("_routed").isNull(), F.lit("wrong_topic"))
              .when(F.struct("partition", "offset") != F.col("_first"), F.lit("not_first")))
    return j.select(*columns, reason.alias("reason")).where(F.col("reason").isNotNull()).unionByName(no_id)


def answered_calls(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per correlated, routed request: its ``timestamp`` and ``answered_at``, that of its first matching reply.

    Null when no reply answers it. Requests and replies carry ``timestamp``.
    """
    reqs = request_headers(requests).where(F.col("correlation_id").isNotNull() & F.col("route").isNotNull())
    first = (replies.select("topic", "partition", "offset", "timestamp",
                            header_last("headers", CORRELATION_ID).alias("_cid"))
             .where(F.col("_cid").isNotNull())
             .groupBy(F.col("topic").alias("_topic"), "_cid")
             .agg(F.min_by("timestamp", F.struct("partition", "offset")).alias("_replied")))
    cond = (reqs["route"] == first["_topic"]) & (reqs["correlation_id"] == first["_cid"])
    return reqs.join(first, cond, "left").select(
        "partition", "offset", "correlation_id", "route", "timestamp", F.col("_replied").alias("answered_at"))


def rpc_latency(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per correlated, routed request: microseconds from the request to its first matching reply, null without one."""
    return answered_calls(requests, replies).select(
        "partition", "offset", "correlation_id", "route",
        (F.unix_micros("answered_at") - F.unix_micros("timestamp")).alias("latency_us"))
