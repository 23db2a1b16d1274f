"""State history of changelog keys: which state each key had from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamfold.operators.ordered import in_ranges
from streamfold.session import work_dir

KEYS = ("range", "key")
ORDER = ("partition", "offset")


def _following_ranges(pieces: DataFrame) -> DataFrame:
    """Per (range, key) that goes on in later ranges: what those add to its last spell, and when that ends.

    Only the last key of a range can go on, so this has at most one row per range.
    """
    continued = F.col("spell") == 0
    parts = pieces.groupBy(*KEYS).agg(
        F.sum(F.when(continued, F.col("records")).otherwise(0)).alias("_more"),
        F.min(F.when(~continued, F.col("time"))).alias("_starts"))
    by_range = Window.partitionBy("key").orderBy("range")
    later = by_range.rowsBetween(1, Window.unboundedFollowing)
    summed = parts.withColumn("_sum", F.sum("_more").over(by_range.rowsBetween(Window.unboundedPreceding, 0)))
    change = F.when(F.col("_starts").isNotNull(), F.col("_sum"))
    upto = F.coalesce(F.first(change, ignorenulls=True).over(later), F.last("_sum").over(later))
    return summed.select(*KEYS, (upto - F.col("_sum")).alias("_added"),
                         F.first("_starts", ignorenulls=True).over(later).alias("_ended")).where("_added is not null")


def state_spells(changes: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row per spell: successive records of a key with equal state, in (partition, offset) order.

    ``changes`` has ``key``, ``partition``, ``offset``, ``timestamp``, ``state`` and ``deleted``. Another state or a
    deletion ends a spell; a null state equals a null state. A record's time is the latest timestamp of its key so far,
    so that late records never turn a spell around. ``valid_to`` is null for a spell that nothing has ended.

    Records are compared within ranges of about equal size, so a key that holds a large share of them is spread over
    many tasks. What goes from one range to the next is at most a row per range, and is broadcast.
    """
    dealt = in_ranges(changes, ["key", *ORDER], ranges)
    mark = F.struct("deleted", "state")
    by_range = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.groupBy(*KEYS).agg(F.max("timestamp").alias("_latest"), F.max_by(mark, F.struct(*ORDER)).alias("_mark"))
               .select(*KEYS, F.max("_latest").over(by_range).alias("_latest"), F.last("_mark").over(by_range).alias("_mark"))
               .where("_mark is not null"))
    within = Window.partitionBy(*KEYS).orderBy(*ORDER)
    before = F.coalesce(F.lag(mark).over(within), F.col("_mark"))
    rows = (dealt.join(F.broadcast(carried), [*KEYS], "left")
            .withColumn("time", F.greatest(F.max("timestamp").over(within), "_latest"))
            .withColumn("_new", ~before.eqNullSafe(mark))
            .withColumn("spell", F.count_if("_new").over(within)))
    # Spell 0 of a range goes on from the range before. The pieces are used twice, so they are stored.
    path = work_dir(changes.sparkSession, "spells")
    (rows.groupBy(*KEYS, "spell").agg(
        F.min(F.struct(*ORDER)).alias("_first"), F.first(mark).alias("_mark"),
        F.count(F.lit(1)).alias("records"), F.min("time").alias("time")).write.parquet(path))
    pieces = changes.sparkSession.read.parquet(path)
    ended = F.lead("time").over(Window.partitionBy(*KEYS).orderBy("spell"))
    last = F.col("_next").isNull()
    return (pieces.withColumn("_next", ended).join(F.broadcast(_following_ranges(pieces)), [*KEYS], "left")
            .where((F.col("spell") > 0) & ~F.col("_mark.deleted"))
            .select("_first.partition", "_first.offset", "key", "_mark.state",
                    (F.col("records") + F.when(last, F.coalesce("_added", F.lit(0))).otherwise(0)).alias("records"),
                    F.col("time").alias("valid_from"), F.coalesce("_next", "_ended").alias("valid_to")))
