"""Request/reply jobs over ``requests_topic`` and ``replies_topic``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.headers import CORRELATION_ID, REPLY_TOPIC_PREFIX
from streamfold.functions.text import upper_worker, utf8_text
from streamfold.operators import messaging as M
from streamfold.operators.intervals import open_per_hour
from streamfold.session import work_dir
from streamfold.sources.topics import as_envelope, publish, read_topic_table, records

REQUESTS = "requests_topic"
REPLIES = "replies_topic"
REQUEST_TOPIC = "work-requests"
ONE_WAY_RETURN_TOPIC = "results-a"

# The same result as DuckDB SQL: per header name of the request topic, records carrying
# it, occurrences, records repeating it and null values.
HEADER_INVENTORY_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", headers FROM requests_topic),
h AS (SELECT topic, "partition", "offset", unnest(headers) AS h FROM recs),
per AS (SELECT topic, "partition", "offset", h.key AS name, count(*) AS n,
               count(*) FILTER (WHERE h.value IS NULL) AS nulls
        FROM h GROUP BY ALL)
SELECT name, count(*) AS records, CAST(sum(n) AS BIGINT) AS occurrences,
       count(*) FILTER (WHERE n > 1) AS repeated, CAST(sum(nulls) AS BIGINT) AS null_values
FROM per GROUP BY name
"""

# Requests with the last header of each name as text, and the reply route.
REQUEST_HEADERS_SQL = """
rq AS (SELECT DISTINCT topic, "partition", "offset", value, headers FROM requests_topic),
req AS (SELECT "partition", "offset", topic, value,
               decode(list_filter(headers, lambda h: h.key = 'return_topic')[-1].value) AS return_topic,
               decode(list_filter(headers, lambda h: h.key = 'correlation_id')[-1].value) AS correlation_id
        FROM rq),
reqr AS (SELECT *, CASE WHEN return_topic = 'NO' THEN NULL ELSE return_topic END AS route FROM req)"""

# Replies with their correlation id header, and the first reply per (topic, id).
FIRST_REPLIES_SQL = """
rp AS (SELECT DISTINCT topic, "partition", "offset", value, headers FROM replies_topic),
rep AS (SELECT topic, "partition", "offset", decode(value) AS reply,
               decode(list_filter(headers, lambda h: h.key = 'correlation_id')[-1].value) AS correlation_id FROM rp),
firsts AS (SELECT topic, correlation_id, arg_min_null(reply, ("partition", "offset")) AS reply,
                  min(("partition", "offset")) AS pos
           FROM rep WHERE correlation_id IS NOT NULL GROUP BY ALL)"""

# One-way requests to results-a: value unchanged, a single return_topic header.
STAMP_REQUESTS_SQL = """
SELECT "partition", "offset", value, [struct_pack(key := 'return_topic', value := CAST('results-a' AS BLOB))] AS headers
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM requests_topic)
"""

# Reply records of the identity worker: routed non-null values, only the correlation id header.
REPLY_RECORDS_SQL = "WITH " + REQUEST_HEADERS_SQL + """
SELECT "partition", "offset", route AS topic, CAST(NULL AS BLOB) AS key, value,
       CASE WHEN correlation_id IS NULL THEN []
            ELSE [struct_pack(key := 'correlation_id', value := encode(correlation_id))] END AS headers
FROM reqr WHERE value IS NOT NULL AND route IS NOT NULL
"""

# Last return_topic and correlation_id header of each request.
HEADER_LAST_SQL = "WITH " + REQUEST_HEADERS_SQL + """
SELECT "partition", "offset", return_topic, correlation_id FROM reqr
"""

# Reply route from the header, and the typed worker's fixed route.
REPLY_ROUTE_SQL = "WITH " + REQUEST_HEADERS_SQL + """
SELECT "partition", "offset", route, topic || '_return' AS fixed_route FROM reqr
"""

# Each correlated request with the first reply on its route carrying its id.
CORRELATE_REPLIES_SQL = "WITH " + REQUEST_HEADERS_SQL + "," + FIRST_REPLIES_SQL + """
SELECT r."partition", r."offset", r.correlation_id, f.reply FROM reqr r
LEFT JOIN firsts f ON f.topic = r.route AND f.correlation_id = r.correlation_id
WHERE r.correlation_id IS NOT NULL
"""

# Correlated, routed requests no reply answers.
UNANSWERED_REQUESTS_SQL = "WITH " + REQUEST_HEADERS_SQL + "," + FIRST_REPLIES_SQL + """
SELECT r."partition", r."offset", r.correlation_id, r.route FROM reqr r
WHERE r.correlation_id IS NOT NULL AND r.route IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rep p WHERE p.topic = r.route AND p.correlation_id = r.correlation_id)
"""

# Replies no request takes as its answer, with the reason.
STRAY_RPC_REPLIES_SQL = "WITH " + REQUEST_HEADERS_SQL + "," + FIRST_REPLIES_SQL + """
SELECT p.topic, p."partition", p."offset", p.correlation_id,
       CASE WHEN p.correlation_id IS NULL THEN 'no_id'
            WHEN NOT EXISTS (SELECT 1 FROM reqr r WHERE r.correlation_id = p.correlation_id) THEN 'unknown_id'
            WHEN NOT EXISTS (SELECT 1 FROM reqr r WHERE r.correlation_id = p.correlation_id AND r.route = p.topic)
                 THEN 'wrong_topic'
            WHEN ("partition", "offset") <> (SELECT f.pos FROM firsts f
                                             WHERE f.topic = p.topic AND f.correlation_id = p.correlation_id)
                 THEN 'not_first'
       END AS reason
FROM rep p WHERE reason IS NOT NULL
"""


def request_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request records (copies dropped) with value and headers."""
    return records(read_topic_table(spark, tables_dir, REQUESTS), "value", "headers")


def reply_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply records on reply topics (copies dropped) with value and headers."""
    return records(read_topic_table(spark, tables_dir, REPLIES), "value", "headers")


def header_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's return topic and correlation id: the last header of each name, as text."""
    return M.request_headers(request_records(spark, tables_dir)).select(
        "partition", "offset", "return_topic", "correlation_id")


def reply_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each request's reply goes: its return_topic header unless NO, and the typed worker's fixed route."""
    return M.routes(request_records(spark, tables_dir))


def apply_worker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample worker (upper-case, no reply for ``error:``) run on every request."""
    return M.apply_worker(request_records(spark, tables_dir), upper_worker).select("partition", "offset", "result")


def reply_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply records of the identity worker: routed, non-null results with only the correlation id header."""
    processed = M.apply_worker(request_records(spark, tables_dir), lambda v: v)
    return M.reply_records(processed)


def request_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request through the worker; each non-null, routed result written to its reply topic.

    The worker runs on every request, routed or not. Reply topics are kept as
    a column of one reply table: a private topic per request would mean a
    folder per record.
    """
    processed = M.apply_worker(request_records(spark, tables_dir), upper_worker)
    out = work_dir(spark, "request_reply")
    processed.select("partition", "offset", "headers", "result").write.parquet(f"{out}/processed")
    replies = M.reply_records(spark.read.parquet(f"{out}/processed"))
    topic = publish(as_envelope(replies, F.col("topic"), key=F.col("key"), value=F.col("value"),
                                headers=F.col("headers"), partition=F.col("partition"), offset=F.col("offset")),
                    f"{out}/replies")
    return topic.select("partition", "offset", F.col("topic").alias("reply_topic"),
                        utf8_text("value").alias("value"),
                        M.header_last("headers", CORRELATION_ID).alias("correlation_id"))


def correlate_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each correlated request with the first reply on its return topic carrying its id, or null."""
    return M.correlate(request_records(spark, tables_dir), reply_records(spark, tables_dir))


def unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlated, routed requests that no reply on their return topic answers."""
    return M.unanswered(request_records(spark, tables_dir), reply_records(spark, tables_dir))


def stray_rpc_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies no correlated request takes as its answer, with the reason."""
    return M.stray_replies(reply_records(spark, tables_dir), request_records(spark, tables_dir))


def stamp_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way requests to ``results-a``, appended with null keys to the request topic."""
    stamped = M.stamp_requests(request_records(spark, tables_dir), ONE_WAY_RETURN_TOPIC)
    out = work_dir(spark, "stamp_requests")
    stamped.write.parquet(f"{out}/stamped")
    stored = spark.read.parquet(f"{out}/stamped")
    publish(as_envelope(stored, REQUEST_TOPIC, value=F.col("value"), headers=F.col("headers")),
            f"{out}/{REQUEST_TOPIC}")
    return stored


def stamp_correlated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlated requests with fresh ids, persisted before any reuse."""
    stamped = M.stamp_correlated(request_records(spark, tables_dir))
    out = work_dir(spark, "stamp_correlated")
    stamped.write.parquet(f"{out}/stamped")
    return spark.read.parquet(f"{out}/stamped").select("partition", "offset", "value", "correlation_id", "headers")


def rpc_call_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Many synchronous calls as one batch: stamp, persist, answer, route to private topics, match.

    Requests are stamped with fresh ids and written before the match, so both
    sides of the join see the same ids; replies land on ``rpc-replies-<id>``
    topics (a column of the reply table) and the first reply per topic and id wins.
    """
    out = work_dir(spark, "rpc_call_batch")
    M.stamp_correlated(request_records(spark, tables_dir)).write.parquet(f"{out}/requests")
    requests = spark.read.parquet(f"{out}/requests").withColumn("topic", F.lit(REQUEST_TOPIC))
    replies = M.reply_records(M.apply_worker(requests, upper_worker))
    reply_topic = publish(as_envelope(replies, F.col("topic"), value=F.col("value"), headers=F.col("headers")),
                          f"{out}/replies")
    first = M.first_replies(reply_topic)
    matched = requests.join(
        first, (F.concat(F.lit(REPLY_TOPIC_PREFIX), requests["correlation_id"]) == first["topic"])
        & (requests["correlation_id"] == first["correlation_id"]), "left")
    return matched.select(requests["partition"], requests["offset"], first["reply"])


def header_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per header name of the request topic: records carrying it, occurrences, repeats and null values."""
    from streamfold.operators.quality import header_inventory as inventory
    return inventory(request_records(spark, tables_dir))


def timed_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Requests and replies with their times and headers."""
    return (records(read_topic_table(spark, tables_dir, REQUESTS), "value", "headers", "timestamp"),
            records(read_topic_table(spark, tables_dir, REPLIES), "headers", "timestamp"))


def rpc_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per correlated request: microseconds until its first matching reply, null when unanswered."""
    return M.rpc_latency(*timed_records(spark, tables_dir))


def calls_in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: how many synchronous calls were sent, and how many callers waited at most and at its end."""
    path = work_dir(spark, "calls")
    M.answered_calls(*timed_records(spark, tables_dir)).select("timestamp", "answered_at").write.parquet(path)
    hours = open_per_hour(spark.read.parquet(path), "timestamp", "answered_at")
    return hours.select("hour", F.col("started").alias("sent"), "peak", "open_at_end")
