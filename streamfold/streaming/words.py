"""Streaming word counts over a text topic folder, restartable from a checkpoint.

Copies of a record are dropped with streaming deduplication on the record's
position, so a record redelivered in a later micro-batch counts once. That
state holds every position seen; it lives in the state store (RocksDB when the
session selects it), not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamfold.functions.codec import decode_long, encode_long
from streamfold.operators.words import text_changelog, tokenize
from streamfold.session import work_dir
from streamfold.sources.topics import POSITION, read_topic_stream
from streamfold.streaming.runner import batch_folder_sink, prepare, read_batches, run_available

# Every so many micro-batches the whole table of word counts is stored; the others store what changed.
TABLE_EVERY = 16
_COUNTS = "word string, count long"
_COUNT_TOPIC = "partition int, offset long, pos int, key binary, value binary"


def stream_texts(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The distinct records of a streaming text topic: position and value.

    ``max_files`` bounds the files read per micro-batch.
    """
    prepare(spark)
    return read_topic_stream(spark, source, max_files).select(*POSITION, "value").dropDuplicates(POSITION)


def stream_tokens(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Tokens of a streaming text topic, one row per token of each distinct record."""
    return tokenize(stream_texts(spark, source, max_files))


def start_word_count(spark: SparkSession, source: str, checkpoint: str, changelog: str,
                     max_files: int | None = None) -> StreamingQuery:
    """Run the word count over everything available and stop; resumes from ``checkpoint``.

    Each micro-batch's updated counts go to ``changelog`` as count records
    (UTF-8 key, 8-byte big-endian value), one folder per batch id.
    """
    counts = stream_tokens(spark, source, max_files).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    records = batch_folder_sink(
        changelog, lambda b: b.select(F.col("word").cast("binary").alias("key"), encode_long("count").alias("value")))
    return run_available(counts.writeStream.outputMode("update").foreachBatch(records), checkpoint)


def count_table(spark: SparkSession, changelog: str) -> DataFrame:
    """The count table as of the last finished micro-batch: the latest update per word."""
    log = read_batches(spark, changelog, "key binary, value binary")
    return (log.groupBy("key").agg(F.max_by("value", "batch").alias("value"))
            .select(F.col("key").cast("string").alias("word"), decode_long("value").alias("count")))


def _counts_before(spark: SparkSession, tables: str, batch_id: int) -> DataFrame:
    """Every word's count before the micro-batch: its latest one since the last whole table."""
    whole = max(0, batch_id - 1) // TABLE_EVERY * TABLE_EVERY
    folders = [f"{tables}/batch={b}" for b in range(whole, batch_id)]
    log = spark.read.schema(_COUNTS).parquet(*folders) if folders else spark.createDataFrame([], _COUNTS)
    return log.groupBy("word").agg(F.max("count").alias("count"))


def start_count_changelog(spark: SparkSession, source: str, checkpoint: str, count_topic: str,
                          max_files: int | None = None) -> StreamingQuery:
    """Per-token running counts as a stream: one count record per token, never per micro-batch.

    Each micro-batch's tokens are ranked within offset ranges, so that no task holds
    all of a frequent word, and go on from the words' counts so far, which are
    kept under ``checkpoint`` per batch id. The rows are published to ``count_topic`` as count records
    (UTF-8 word key, 8-byte count) with the token's position, one folder per
    batch id, so a retried batch replaces its own output.
    """
    tables = f"{checkpoint}/word-counts"
    publish = batch_folder_sink(count_topic, lambda b: b.select(
        "partition", "offset", "pos", F.col("word").cast("binary").alias("key"), encode_long("count").alias("value")))

    def count(batch: DataFrame, batch_id: int) -> None:
        # Written once, because ranking reads the records twice and the stateful part must run once.
        path = work_dir(spark, "texts")
        batch.write.parquet(path)
        before = _counts_before(spark, tables, batch_id)
        publish(text_changelog(spark.read.schema(batch.schema).parquet(path), counted=before), batch_id)
        published = spark.read.schema(_COUNT_TOPIC).parquet(f"{count_topic}/batch={batch_id}")
        counts = published.select(F.col("key").cast("string").alias("word"), decode_long("value").alias("count"))
        if batch_id % TABLE_EVERY == 0:
            counts = counts.unionByName(before)
        counts.groupBy("word").agg(F.max("count").alias("count")).write.mode("overwrite").parquet(f"{tables}/batch={batch_id}")

    texts = stream_texts(spark, source, max_files).select("partition", "offset", "value")
    return run_available(texts.writeStream.outputMode("append").foreachBatch(count), checkpoint)


def changelog_rows(spark: SparkSession, count_topic: str) -> DataFrame:
    """The per-token changelog read back from its count topic: word and running count per token."""
    log = read_batches(spark, count_topic, _COUNT_TOPIC)
    return log.select("partition", "offset", "pos", F.col("key").cast("string").alias("word"),
                      decode_long("value").alias("count"))


def count_topic_records(log: DataFrame) -> DataFrame:
    """Changelog rows as count-topic records keyed by word with 8-byte counts."""
    return log.select(F.col("word").cast("binary").alias("key"), encode_long("count").alias("value"))
