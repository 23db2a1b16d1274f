"""Topic jobs: scans, dedup, round trips, exactly-once and routed writes, health reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.headers import header_count
from streamfold.functions.text import utf8_text
from streamfold.operators import quality as Q
from streamfold.session import work_dir
from streamfold.sources.topics import (as_envelope, key_text, publish, publish_routed, read_table, read_topic,
                                       read_topic_table, records)
from streamfold.sources.writes import append_once

TOPIC_TABLES = ("lines_topic", "counts_topic", "tasks_topic", "status_topic", "returns_topic",
                "requests_topic", "replies_topic")
LINES = "lines_topic"

# The same results as DuckDB SQL over the same tables (registered as views under their names).

# Offset range, records, gaps and redelivered copies per topic partition.
PARTITION_OFFSETS_SQL = """
WITH rows_ AS (
  SELECT topic, "partition", "offset" FROM lines_topic UNION ALL
  SELECT topic, "partition", "offset" FROM counts_topic UNION ALL
  SELECT topic, "partition", "offset" FROM tasks_topic UNION ALL
  SELECT topic, "partition", "offset" FROM status_topic UNION ALL
  SELECT topic, "partition", "offset" FROM returns_topic UNION ALL
  SELECT topic, "partition", "offset" FROM requests_topic UNION ALL
  SELECT topic, "partition", "offset" FROM replies_topic),
per_offset AS (SELECT topic, "partition", "offset", count(*) AS n FROM rows_ GROUP BY ALL)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS records, max("offset") - min("offset") + 1 - count(*) AS gaps,
       CAST(sum(n - 1) AS BIGINT) AS copies
FROM per_offset GROUP BY topic, "partition"
"""

# Late records of the text topic: stamped earlier than some lower offset of the partition.
OUT_OF_ORDER_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM lines_topic),
prior AS (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM recs)
SELECT "partition", "offset", "timestamp", epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM prior WHERE "timestamp" < prior_max
"""

# The text topic with redelivered copies removed.
TOPIC_DEDUP_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", headers FROM lines_topic
"""

# Keys holding at least 1% of the text topic's records.
TOPIC_KEY_SKEW_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key FROM lines_topic),
n AS (SELECT count(*) AS total FROM recs)
SELECT decode(key) AS key, count(*) AS records, count(*) / any_value(total) AS share
FROM recs, n WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 0.01 * any_value(total)
"""


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text topic from its earliest record: position, time, key and value text, header count."""
    recs = records(read_topic_table(spark, tables_dir, LINES), "key", "value", "timestamp", "headers")
    return recs.select("partition", "offset", "timestamp", key_text("key").alias("key"),
                       utf8_text("value").alias("value"), header_count("headers").alias("headers"))


def topic_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text topic with redelivered copies removed, written as a table; one row per position."""
    out = work_dir(spark, "topic_dedup")
    records(read_topic_table(spark, tables_dir, LINES)).write.parquet(f"{out}/lines")
    return read_topic(spark, f"{out}/lines")


def text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each record's key and value to a new topic and read it back from the earliest record."""
    recs = records(read_topic_table(spark, tables_dir, LINES), "key", "value")
    out = work_dir(spark, "text_roundtrip")
    topic = publish(as_envelope(recs, "lines-copy", key=F.col("key"), value=F.col("value")), f"{out}/lines-copy")
    return topic.select(key_text("key").alias("key"), utf8_text("value").alias("value"))


def topic_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the status records to a target topic exactly once, even when the write is retried.

    The second call stands for a retry of the same write; it finds the
    committed write and adds nothing.
    """
    recs = records(read_topic_table(spark, tables_dir, "status_topic"), "key", "value", "headers")
    out = work_dir(spark, "topic_write")
    rows = as_envelope(recs, "task-status-copy", key=F.col("key"), value=F.col("value"), headers=F.col("headers"),
                       partition=F.col("partition"), offset=F.col("offset"))
    append_once(rows, out, "write-1")
    append_once(rows, out, "write-1")
    return read_topic(spark, out).select("key", "value", "headers")


def topic_write_routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each reply record to the topic named in its row, and read all topics back."""
    recs = records(read_topic_table(spark, tables_dir, "replies_topic"), "value", "headers")
    out = work_dir(spark, "topic_write_routed")
    back = publish_routed(as_envelope(recs, F.col("topic"), value=F.col("value"), headers=F.col("headers"),
                                      partition=F.col("partition"), offset=F.col("offset")), f"{out}/topics")
    return back.select("topic", "value", "headers")


def all_topic_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of every row of the seven topic tables (copies kept)."""
    return reduce(DataFrame.unionByName,
                  [read_topic_table(spark, tables_dir, t).select("topic", "partition", "offset") for t in TOPIC_TABLES])


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition over all topic tables: offset range, records, gaps and redelivered copies."""
    return Q.partition_offsets(all_topic_rows(spark, tables_dir))


def topic_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reader and topic partition: where it reads next, the last offset, and how many offsets it trails.

    A reader without a position in the log's range starts again from the first
    record. Partitions without records give nulls.
    """
    ends = all_topic_rows(spark, tables_dir).groupBy("topic", "partition").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last_offset"))
    positions = (read_table(spark, tables_dir, "reader_positions")
                 .select("reader", "topic", "partition", "committed_offset").dropDuplicates(["reader", "topic", "partition"]))
    in_log = F.col("committed_offset").between(F.col("first"), F.col("last_offset") + 1)
    return (positions.join(ends, ["topic", "partition"], "left")
            .withColumn("next_offset", F.when(in_log, F.col("committed_offset")).otherwise(F.col("first")))
            .select("reader", "topic", "partition", "next_offset", "last_offset",
                    (F.col("last_offset") + 1 - F.col("next_offset")).alias("lag")))


def topic_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic table: records, null keys and values, empty and invalid UTF-8 values, late records, records with headers."""
    reports = [Q.quality_report(read_topic_table(spark, tables_dir, t), t) for t in TOPIC_TABLES]
    return reduce(DataFrame.unionByName, reports)


def invalid_utf8_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text records split by UTF-8 validity: valid ones written on unchanged, the rest quarantined."""
    recs = records(read_topic_table(spark, tables_dir, LINES))
    valid, bad = Q.split_invalid_utf8(recs)
    out = work_dir(spark, "invalid_utf8_quarantine")
    valid.write.parquet(f"{out}/valid")
    bad.select("partition", "offset", "value", "bad_at").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def out_of_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the text topic stamped earlier than a lower offset of their partition, with how late they are."""
    recs = records(read_topic_table(spark, tables_dir, LINES), "timestamp")
    return Q.late_records(recs).select("partition", "offset", "timestamp", "lateness_us")


def topic_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys of the text topic that carry at least 1% of its records."""
    return Q.key_skew(records(read_topic_table(spark, tables_dir, LINES), "key"), 0.01)
