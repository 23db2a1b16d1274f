"""Keyed tables over topics: record counts per key, latest value per key, count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.functions.codec import decode_long
from streamfold.operators.ordered import previous_value
from streamfold.sources.topics import key_text


def count_by_key(records: DataFrame, key: str = "key") -> DataFrame:
    """Number of records per non-null key (compared as bytes); key shown as UTF-8 text."""
    return (records.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("records"))
            .select(key_text(key).alias("key"), "records"))


def latest_by_key(records: DataFrame, key: str = "key", value: str = "value",
                  order: tuple[str, ...] = ("partition", "offset"), keep: tuple[str, ...] = ()) -> DataFrame:
    """Changelog to table: per non-null key the last record by ``order`` decides.

    A null last value deletes the key. Nulls are dropped only after the last
    record is picked, so a deleted key never comes back through an older value.
    ``max_by`` aggregates partially on the map side, so a hot key costs no more
    than any other. Returns ``key`` (bytes), ``value`` and the ``keep`` columns.
    """
    last = F.max_by(F.struct(*[F.col(c) for c in dict.fromkeys([value, *keep])]),
                    F.struct(*[F.col(c) for c in order]))
    return (records.where(F.col(key).isNotNull())
            .groupBy(key).agg(last.alias("_last"))
            .where(F.col(f"_last.{value}").isNotNull())
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in dict.fromkeys([value, *keep])]))


def count_table(latest: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Live words and counts of a latest-value table whose values are 8-byte counts.

    Keys whose value has another length are left out (see ``odd_length_counts``).
    """
    return (latest.where(F.length(value) == 8)
            .select(key_text(key).alias("word"), decode_long(value).alias("count")))


def odd_length_counts(latest: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Keys of a count table whose last value is not 8 bytes, set aside with the raw value."""
    return latest.where(F.length(value) != 8).select(key, value)


def lookup(keys: DataFrame, table: DataFrame, word: str = "word", table_key: str = "word",
           value: str = "count") -> DataFrame:
    """Point lookups: every lookup row with the table's value for the key equal to ``word``, or null.

    Keys compare as exact strings (no trimming or case folding). A plain left
    join: AQE broadcasts whichever side turns out small at run time.
    """
    right = table.select(F.col(table_key).alias("_k"), F.col(value).alias("_v"))
    return (keys.join(right, keys[word] == right["_k"], "left")
            .select(*keys.columns, F.col("_v").alias(value)))


def upsert_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new word counts into a stored count table: add to existing words, insert new ones.

    Words compare as exact strings. Untouched words keep their stored count.
    """
    s = stored.select(F.col("word"), F.col("count").alias("_s"))
    n = new.select(F.col("word"), F.col("count").alias("_n"))
    return (s.join(n, "word", "full_outer")
            .select("word", (F.coalesce("_s", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long").alias("count")))


def audit_counts(records: DataFrame, ranges: int | None = None) -> DataFrame:
    """Records of a count changelog that don't raise their key's count by one, with the count that was ``due``.

    A key starts at 1, and again after a null value, which deletes it. The check goes on from the
    count found. Null keys are skipped, as are values that are neither null nor 8 bytes long.
    """
    updates = records.where(F.col("key").isNotNull() & (F.col("value").isNull() | (F.length("value") == 8))).select(
        "partition", "offset", "key", decode_long("value").alias("count"))
    seen = previous_value(updates, ["key"], ["partition", "offset"], "count", ranges=ranges)
    return (seen.withColumn("due", F.coalesce(F.col("previous") + 1, F.lit(1)).cast("long")).where("count != due")
            .select("partition", "offset", key_text("key").alias("word"), "count", "due"))
