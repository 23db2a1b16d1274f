"""How many of many intervals are open at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.operators.ordered import attach_scalar

SECOND = 1_000_000
HOUR = 3600 * SECOND


def _start(micros: Column, unit: int) -> Column:
    """Start of the second or hour that holds a time in microseconds."""
    return micros - F.pmod(micros, F.lit(unit))


def open_per_hour(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Per UTC hour from the first start to the last: ``hour``, ``started``, ``peak`` and ``open_at_end``.

    An interval is open from ``start`` until just before ``end``, for good if that is null, and never if ``end`` isn't after
    ``start``; it counts as started all the same. ``peak`` is the most that are open at any one microsecond of the hour, ``open_at_end`` those
    open in its last one. Hours without intervals are included; intervals without a start are left out.

    Starts and ends are changes of the number open. They are added up per microsecond; each second's sum and greatest
    running sum follow from those, each hour's from its seconds', and only one row per hour is scanned in order. So a busy hour is
    spread over 3600 groups, each of a million rows at most. ``intervals`` is read twice.
    """
    rows = intervals.where(F.col(start).isNotNull()).select(F.unix_micros(start).alias("a"), F.unix_micros(end).alias("b"))
    opened = F.col("b").isNull() | (F.col("b") > F.col("a"))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")

    def change(at: Column, by: Column, started: Column) -> Column:
        return F.struct(at.alias("at"), by.alias("change"), started.alias("started"))

    changes = rows.select(F.explode(F.array(
        change(F.col("a"), F.when(opened, one).otherwise(zero), one),
        change(F.when(opened, F.col("b")), -one, zero))).alias("e")).select("e.*").where("at is not null")
    span = rows.agg(_start(F.min("a"), HOUR).alias("first"), _start(F.max("a"), HOUR).alias("last")).where("first is not null")
    # A change of nothing at the start of every hour: hours without changes have a row, and all running sums start in their hour.
    hours = span.select(F.explode(F.sequence("first", "last", F.lit(HOUR))).alias("at"), zero.alias("change"), zero.alias("started"))

    at_once = changes.unionByName(hours).groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    levels = at_once.withColumn("of", _start(F.col("at"), SECOND)).withColumn("top", F.col("change"))
    for unit in (HOUR, None):
        running = F.sum("change").over(Window.partitionBy("of").orderBy("at"))
        levels = levels.withColumn("top", running - F.col("change") + F.col("top")).groupBy(F.col("of").alias("at")).agg(
            F.sum("change").alias("change"), F.max("top").alias("top"), F.sum("started").alias("started"))
        if unit:
            levels = levels.withColumn("of", _start(F.col("at"), unit))
    # One row per hour: their number follows the time covered, not the intervals.
    open_now = F.sum("change").over(Window.partitionBy(F.lit(0)).orderBy("at"))
    counted = levels.select("at", "started", (open_now - F.col("change") + F.col("top")).alias("peak"), open_now.alias("open_at_end"))
    return attach_scalar(counted, span).where(F.col("at") <= F.col("last")).select(
        F.timestamp_micros("at").alias("hour"), "started", "peak", "open_at_end")
