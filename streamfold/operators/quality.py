"""Topic health: offsets per partition, data-quality figures, late records, key skew, headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.functions.text import first_invalid_utf8_byte, is_valid_utf8
from streamfold.operators.ordered import DEFAULT_OFFSET_SPAN, attach_scalar, offset_bucket, prior_max
from streamfold.sources.topics import key_text


def partition_offsets(rows: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, records, gaps in the range and redelivered copies.

    Two aggregations, first per position, then per partition: a hot partition is
    still spread over many tasks in the first, and both have map-side partials.
    """
    per_offset = rows.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_rows"))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("records"), F.sum(F.col("_rows") - 1).alias("copies"))
            .select("topic", "partition", "first_offset", "last_offset", "records",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
                    F.col("copies").cast("long").alias("copies")))


def late_records(recs: DataFrame, span: int = DEFAULT_OFFSET_SPAN) -> DataFrame:
    """Records stamped earlier than some record with a lower offset in the same topic partition.

    ``lateness_us`` is the gap to that largest earlier timestamp.
    """
    with_prior = prior_max(recs, keys=["topic", "partition"], order="offset", value="timestamp",
                           bucket=offset_bucket("offset", span), name="_prior")
    return (with_prior.where(F.col("timestamp") < F.col("_prior"))
            .withColumn("lateness_us", F.unix_micros("_prior") - F.unix_micros("timestamp"))
            .drop("_prior"))


def quality_report(rows: DataFrame, source: str, span: int = DEFAULT_OFFSET_SPAN) -> DataFrame:
    """Data-quality figures of one topic table, copies counted once.

    Copies of a record are whole-row equal, so the per-record flags are
    computed first and only the position, timestamp and flags go through the
    dedup and the late-record scan, never the values or headers.
    """
    flags = rows.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").isNull().alias("_null_key"),
        F.col("value").isNull().alias("_null_value"),
        (F.length("value") == 0).alias("_empty"),
        (F.col("value").isNotNull() & ~is_valid_utf8("value")).alias("_invalid"),
        (F.size("headers") > 0).alias("_headers"),
    ).repartition("topic", "partition", "offset").distinct()
    scanned = prior_max(flags, keys=["topic", "partition"], order="offset", value="timestamp",
                        bucket=offset_bucket("offset", span), name="_prior")
    return scanned.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_null_key").alias("null_keys"),
        F.count_if("_null_value").alias("null_values"),
        F.count_if("_empty").alias("empty_values"),
        F.count_if("_invalid").alias("invalid_utf8"),
        F.count_if(F.col("timestamp") < F.col("_prior")).alias("late"),
        F.count_if("_headers").alias("with_headers"),
    ).select(F.lit(source).alias("source"), "records", "null_keys", "null_values", "empty_values", "invalid_utf8",
             "late", "with_headers")


def split_invalid_utf8(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): records whose value is valid UTF-8 (null and empty are), and the rest.

    The quarantine carries ``bad_at``, the index of the first invalid byte; only
    quarantined rows reach the Python helper that finds it.
    """
    ok = F.col("value").isNull() | is_valid_utf8("value")
    valid = recs.where(ok)
    bad = recs.where(~ok).withColumn("bad_at", first_invalid_utf8_byte(F.col("value")))
    return valid, bad


def key_skew(recs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Non-null keys holding at least ``min_share`` of all records (null keys count in the total)."""
    total = recs.agg(F.count(F.lit(1)).alias("_n"))
    per_key = recs.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    return (attach_scalar(per_key, total)
            .where(F.col("records") >= F.lit(min_share) * F.col("_n"))
            .select(key_text("key").alias("key"), "records", (F.col("records") / F.col("_n")).alias("share")))


def header_inventory(recs: DataFrame) -> DataFrame:
    """Per header name: records carrying it, all occurrences, records repeating it, null values.

    Per-record figures come from array functions on each row's own headers, so
    only one aggregation (by name, with map-side partials) shuffles.
    """
    def per_name(name):
        same = F.filter("headers", lambda h: h["key"].eqNullSafe(name))
        return F.struct(name.alias("name"), F.size(same).alias("n"),
                        F.size(F.filter(same, lambda h: h["value"].isNull())).alias("nulls"))

    entries = recs.select(F.explode(F.transform(F.array_distinct(F.transform("headers", lambda h: h["key"])),
                                                per_name)).alias("e"))
    return (entries.groupBy(F.col("e.name").alias("name"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("e.n").cast("long").alias("occurrences"),
                 F.count_if(F.col("e.n") > 1).alias("repeated"), F.sum("e.nulls").cast("long").alias("null_values")))
