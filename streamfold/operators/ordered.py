"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A plain ``row_number() over (partition by key order by ...)`` sends every row of
a key to one task. Here the order is cut into buckets (ranges of the order that
any row maps to by a monotone expression); a small per-(key, bucket) summary is
scanned per key, joined back, and only the rows of one bucket are ordered
together. The per-key window then holds one row per bucket, not per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.session import work_dir

DEFAULT_OFFSET_SPAN = 1 << 16


def offset_bucket(offset: str = "offset", span: int = DEFAULT_OFFSET_SPAN) -> Column:
    """Bucket of an offset: consecutive ranges of ``span`` offsets."""
    return F.floor(F.col(offset) / F.lit(span)).cast("long")


def in_ranges(df: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """The rows with the number of their ``range``: stretches of ``order`` with about equal numbers of rows.

    However many rows a key has, a (key, range) group is never larger than a
    range. The rows are written once, because a range is only sure to stay the same in a stored table.
    """
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    path = work_dir(df.sparkSession, "ranges")
    dealt.withColumn("range", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_ranks(df: DataFrame, key: str, order: Sequence[str], name: str = "count", ranges: int | None = None) -> DataFrame:
    """The rows with ``name`` = 1-based rank among rows of their ``key`` (never null) in ``order``, and their ``place`` in the whole order.

    The rows are sorted by (key, order) over ranges of about equal size and written once, each with its place.
    A rank is then the distance to the key's first place in the range, plus the key's rows in earlier ranges. However many
    rows a key has, no task holds more than a range of them, and ``df`` isn't evaluated again.
    """
    by = [key, *order]
    dealt = df.repartitionByRange(ranges, *by) if ranges else df.repartitionByRange(*by)
    path = work_dir(df.sparkSession, "ranks")
    (dealt.sortWithinPartitions(*by).withColumn("range", F.spark_partition_id())
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    stored = df.sparkSession.read.parquet(path)
    parts = stored.groupBy(key, "range").agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(key, "range", (F.col("_first") - F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_start"))
    return stored.join(starts, [key, "range"]).withColumn(name, F.col("place") - F.col("_start") + 1).drop("_start", "range")


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], buckets: Sequence[Column],
                  name: str = "count", counted: DataFrame | None = None) -> DataFrame:
    """Add ``name`` = 1-based rank of each row among rows of its key in ``order``.

    ``counted`` holds the keys' counts (``keys`` and ``name``) from before these rows, to go on from.

    ``buckets`` are expressions that are non-decreasing along ``order`` (for
    example the partition and ``offset div span``); the rank is the number of
    the key's rows in earlier buckets plus the rank within the bucket. Rows are
    shuffled once, by (key, bucket), for the local ranks and the join with the
    per-key prefix; the per-bucket counts shuffle only map-side partial counts.
    With several bucket levels the prefix is summed level by level, so each
    window holds the buckets of one level (offset ranges of one partition, or
    the partitions of a key), never their product.
    """
    bnames = [f"_b{i}" for i in range(len(buckets))]
    with_b = df.select("*", *[b.alias(n) for b, n in zip(buckets, bnames)])
    counts = with_b.groupBy(*keys, *bnames).agg(F.count(F.lit(1)).alias("_n"))
    prefix = None
    for level in range(len(bnames) - 1, -1, -1):
        outer, here = bnames[:level], bnames[level]
        totals = counts if level == len(bnames) - 1 else counts.groupBy(*keys, *outer, here).agg(F.sum("_n").alias("_n"))
        earlier = Window.partitionBy(*keys, *outer).orderBy(here).rowsBetween(Window.unboundedPreceding, -1)
        step = totals.select(*keys, *outer, here,
                             F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(f"_p{level}"))
        prefix = step if prefix is None else prefix.join(step, [*keys, *outer, here])
    prefix = prefix.select(*keys, *bnames, sum((F.col(f"_p{i}") for i in range(len(bnames))), F.lit(0))
                           .alias("_before"))
    if counted is not None:
        # The prefix has a row per key and bucket, so a hot key is no burden here.
        prefix = prefix.join(counted.select(*keys, F.col(name).alias("_counted")), [*keys], "left").select(
            *keys, *bnames, (F.col("_before") + F.coalesce("_counted", F.lit(0))).alias("_before"))
    within = Window.partitionBy(*keys, *bnames).orderBy(*order)
    ranked = with_b.repartition(*keys, *bnames).withColumn("_r", F.row_number().over(within))
    joined = ranked.join(prefix, [*keys, *bnames])
    return joined.withColumn(name, (F.col("_before") + F.col("_r")).cast("long")).drop("_before", "_r", *bnames)


def prior_max(df: DataFrame, keys: Sequence[str], order: str, value: str, bucket: Column,
              name: str = "prior_max") -> DataFrame:
    """Add ``name`` = the largest ``value`` among rows of the same key with a smaller ``order``.

    Rows of equal ``order`` are not before one another. Null for the first row
    of a key. Rows are shuffled once, by (key, bucket), as in ``running_count``;
    the per-bucket maxima shuffle only map-side partial maxima.
    """
    with_b = df.withColumn("_b", bucket)
    per_bucket = with_b.groupBy(*keys, "_b").agg(F.max(value).alias("_m"))
    within = Window.partitionBy(*keys, "_b").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    local = with_b.repartition(*keys, "_b").withColumn("_local", F.max(value).over(within))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*keys, "_b", F.max("_m").over(earlier).alias("_before"))
    joined = local.join(prefix, [*keys, "_b"])
    best = F.when(F.col("_local").isNull(), F.col("_before")).when(F.col("_before").isNull(), F.col("_local")).otherwise(
        F.greatest("_local", "_before"))
    return joined.withColumn(name, best).drop("_before", "_b", "_local")


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str = "previous",
                   ranges: int | None = None) -> DataFrame:
    """Add ``name`` = ``value`` of the row before in the key's ``order``; null for its first row.

    Rows are compared within ranges of about equal size (see ``in_ranges``), so a hot
    key is spread over several tasks. Only the first key of a range can go on from the
    range before, so what is carried over is at most one row per range.
    """
    dealt = in_ranges(df, [*keys, *order], ranges)
    within = Window.partitionBy("range", *keys).orderBy(*order)
    last = dealt.groupBy("range", *keys).agg(F.max_by(F.struct(value), F.struct(*order)).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("range")
    carried = last.select("range", *keys, F.lag("_last").over(earlier).alias("_carried")).where("_carried is not null")
    rows = dealt.withColumn("_before", F.lag(F.struct(value)).over(within))
    return rows.join(F.broadcast(carried), ["range", *keys], "left").withColumn(
        name, F.coalesce("_before", "_carried")[value]).drop("_before", "_carried", "range")


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast: its size is fixed at one row whatever the input.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")
