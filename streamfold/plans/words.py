"""Word-count jobs over the text topic (``lines_topic``) and the count changelog (``counts_topic``).

Each job takes a session and the folder holding the topic tables, and returns
its result as a DataFrame. Jobs that publish write into a fresh folder under
the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.codec import decode_long, encode_long
from streamfold.functions.text import utc_day, utf8_text, word_tokens
from streamfold.operators import words as W
from streamfold.operators.tables import count_by_key as _count_by_key
from streamfold.operators import tables as TB
from streamfold.operators.tables import count_table, lookup, upsert_counts
from streamfold.operators.ordered import stored_ranks
from streamfold.operators.search import search_lines, write_line_index
from streamfold.session import work_dir
from streamfold.sources.topics import as_envelope, key_text, publish, publish_changelog, read_table, read_topic_table, records

LINES = "lines_topic"
COUNTS = "counts_topic"
COUNT_TOPIC = "word-counts"
COUNT_TABLE_VIEW = "word_counts"

# The same results as DuckDB SQL over the same tables (registered as views under their names).

# Records per non-null key of the text topic, copies counted once.
COUNT_BY_KEY_SQL = """
SELECT decode(key) AS key, count(*) AS records
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM lines_topic)
WHERE key IS NOT NULL GROUP BY key
"""

# An 8-byte big-endian signed count in DuckDB: the bytes read as unsigned, then
# shifted down by 2^64 when the sign bit (first hex digit 8-F) is set.
COUNT_OF_SQL = ("CAST(CAST(CAST(('0x' || hex({b})) AS UBIGINT) AS HUGEINT) - "
                "CASE WHEN left(hex({b}), 1) >= '8' THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT)")

# Live words and counts of the count changelog (last record per key, 8-byte values only).
LIVE_COUNTS_SQL = """
recs AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM counts_topic WHERE key IS NOT NULL),
last AS (SELECT key, arg_max_null(value, ("partition", "offset")) AS value FROM recs GROUP BY key),
live AS (SELECT decode(key) AS word, """ + COUNT_OF_SQL.format(b="value") + """ AS count
         FROM last WHERE octet_length(value) = 8)"""

TABLE_SCAN_SQL = "WITH " + LIVE_COUNTS_SQL + """
SELECT word, count FROM live
"""

# Lookups of lookup_words in the live count table.
COUNT_STORE_QUERY_SQL = "WITH " + LIVE_COUNTS_SQL + """
SELECT l.lookup_id, l.word, c.count FROM lookup_words l LEFT JOIN live c ON c.word = l.word
"""

# Count records whose value is null or 8 bytes, decoded.
LONG_VALUE_DECODE_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM counts_topic)
SELECT "partition", "offset", decode(key) AS word,
       CASE WHEN value IS NULL THEN NULL ELSE """ + COUNT_OF_SQL.format(b="value") + """ END AS count
FROM recs WHERE value IS NULL OR octet_length(value) = 8
"""

# Current table of the count changelog: last record per key decides, null deletes.
LATEST_BY_KEY_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM counts_topic WHERE key IS NOT NULL),
ranked AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS rn
           FROM recs)
SELECT decode(key) AS key, value FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""



def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every record of the text topic (copies dropped): partition, offset, pos, word."""
    return W.tokenize(records(read_topic_table(spark, tables_dir, LINES), "value"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of the text topic: partition, offset, 0-based position in its record, word."""
    return line_tokens(spark, tables_dir)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time word counts, published as a count topic and kept as the named table ``word_counts``."""
    counts = W.count_words(line_tokens(spark, tables_dir))
    out = work_dir(spark, "word_count")
    topic = publish(as_envelope(W.count_records(counts), COUNT_TOPIC,
                                key=F.col("key"), value=F.col("value")), f"{out}/{COUNT_TOPIC}")
    table = topic.select(key_text("key").alias("word"), decode_long("value").alias("count"))
    table.createOrReplaceTempView(COUNT_TABLE_VIEW)
    return table


def publish_word_changelog(tokens: DataFrame, path: str) -> DataFrame:
    """Running counts of the tokens as a count topic in which each word's counts follow one another.

    Loading the topic's latest value per key gives the word counts. The token's
    position, word and count stand beside each record.
    """
    carried = {"source_partition": F.col("partition"), "source_offset": F.col("offset"), "pos": F.col("pos"),
               "word": F.col("word"), "count": F.col("count")}
    ranked = stored_ranks(tokens, "word", ["partition", "offset", "pos"])
    return publish_changelog(ranked, path, COUNT_TOPIC, "word", encode_long("count"), carried)


def word_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-token running counts, published as a count topic keyed by word (8-byte values)."""
    topic = publish_word_changelog(line_tokens(spark, tables_dir), f"{work_dir(spark, 'word_count_changelog')}/{COUNT_TOPIC}")
    return topic.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"), "pos", "word", "count")


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time number of records per record key of the text topic (null keys dropped)."""
    return _count_by_key(records(read_topic_table(spark, tables_dir, LINES), "key"))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent words of the text topic, ranked by count then word."""
    return W.top_words(W.count_words(line_tokens(spark, tables_dir)), 100)


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words in the text topic (HyperLogLog++, about 1% error)."""
    return W.distinct_words_approx(line_tokens(spark, tables_dir))


def heavy_hitter_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words holding at least 0.1% of all tokens, with counts within 0.01% of the tokens, from bounded memory."""
    return W.heavy_hitters(line_tokens(spark, tables_dir), share=0.001, error=0.0001)


def long_value_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts as count records (UTF-8 key, 8-byte value), appended to a count topic."""
    counts = W.count_records(W.count_words(line_tokens(spark, tables_dir)))
    out = work_dir(spark, "long_value_encode")
    topic = publish(as_envelope(counts, COUNT_TOPIC, key=F.col("key"), value=F.col("value")),
                    f"{out}/{COUNT_TOPIC}")
    return topic.select("key", "value")


def count_changelog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count table loaded from the count changelog topic: live words and 8-byte counts."""
    latest = TB.latest_by_key(records(read_topic_table(spark, tables_dir, COUNTS), "key", "value"))
    return count_table(latest)


def load_count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole count changelog into a stored table, registered as ``word_counts``.

    The latest value per key is written once; live 8-byte counts form the
    table and keys whose last value has another length are set aside in a
    separate table beside it.
    """
    latest = TB.latest_by_key(records(read_topic_table(spark, tables_dir, COUNTS), "key", "value"))
    out = work_dir(spark, "count_table")
    latest.write.parquet(f"{out}/latest")
    stored = spark.read.parquet(f"{out}/latest")
    TB.odd_length_counts(stored).write.parquet(f"{out}/set_aside")
    table = count_table(stored)
    table.createOrReplaceTempView(COUNT_TABLE_VIEW)
    return table


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live word and count of the count table, registered as ``word_counts``."""
    return load_count_table(spark, tables_dir)


def count_store_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point lookups of ``lookup_words`` in the count table loaded from the changelog topic."""
    table = table_scan(spark, tables_dir)
    return lookup(read_table(spark, tables_dir, "lookup_words"), table).select("lookup_id", "word", "count")


def table_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point lookups of ``lookup_words`` in the count table the job builds from the text topic."""
    table = W.count_words(line_tokens(spark, tables_dir))
    return lookup(read_table(spark, tables_dir, "lookup_words"), table).select("lookup_id", "word", "count")


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count changelog as its current table: key text and the last value's bytes."""
    table = TB.latest_by_key(records(read_topic_table(spark, tables_dir, COUNTS), "key", "value"))
    return table.select(key_text("key").alias("key"), "value")


def long_value_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count records decoded to integers; records whose value is not 8 bytes go to a quarantine table."""
    recs = records(read_topic_table(spark, tables_dir, COUNTS), "key", "value")
    out = work_dir(spark, "long_value_decode")
    fits = F.col("value").isNull() | (F.length("value") == 8)
    recs.where(~fits).select("partition", "offset", "key", "value").write.parquet(f"{out}/quarantine")
    return recs.where(fits).select("partition", "offset", key_text("key").alias("word"),
                                   decode_long("value").alias("count"))


def word_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the text topic's counts into the stored count table, written as one new table version."""
    stored = count_changelog_table(spark, tables_dir)
    new = W.count_words(line_tokens(spark, tables_dir))
    merged = upsert_counts(stored, new)
    out = work_dir(spark, "word_count_upsert")
    merged.write.parquet(f"{out}/version=1")
    return spark.read.parquet(f"{out}/version=1")


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the 20 words of the text topic whose share of all words rose most clearly since the day before."""
    lines = records(read_topic_table(spark, tables_dir, LINES), "value", "timestamp")
    return W.trending(lines.select(utc_day("timestamp").alias("day"), F.explode(word_tokens(utf8_text("value"))).alias("word")))


def count_changelog_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the count changelog whose count isn't the one before it plus one: lost, repeated or swapped updates."""
    return TB.audit_counts(records(read_topic_table(spark, tables_dir, COUNTS), "key", "value"))


def line_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every text of ``lookup_words``, the ten lines of the text topic that match it best, from a stored word index."""
    index = f"{work_dir(spark, 'line_search')}/index"
    write_line_index(records(read_topic_table(spark, tables_dir, LINES), "value"), index)
    return search_lines(spark, index, read_table(spark, tables_dir, "lookup_words"), "lookup_id", "word")
