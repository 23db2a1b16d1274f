"""Per-record rewrites of JSON Task topics: decode, change a field, re-key, seed, observe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from streamfold.functions.codec import (decode_status, decode_task, encode_json, status_struct,
                                        task_struct, TASKS)
from streamfold.functions.text import utf8_text

CHANGED = "Changed"
INITIAL = "INITIAL"


def decoded_tasks(records: DataFrame, value: str = "value") -> DataFrame:
    """Records with their value decoded as a Task in column ``task`` (null for a null Task)."""
    return records.withColumn("task", decode_task(value))


def decoded_statuses(records: DataFrame, value: str = "value") -> DataFrame:
    """Records with their value decoded as a TaskStatus in column ``status``."""
    return records.withColumn("status", decode_status(value))


def task_columns(task: str = "task") -> list:
    """The four Task fields of a decoded ``task`` column as top-level columns."""
    return [F.col(f"{task}.{f}").alias(f) for f in ("id", "action", "state", "worker")]


def set_state(task: str = "task", state: str = CHANGED):
    """The Task with ``state`` replaced; a null Task stays null."""
    t = F.col(task)
    return F.when(t.isNull(), t).otherwise(t.withField("state", F.lit(state)))


def map_values(records: DataFrame, state: str = CHANGED) -> DataFrame:
    """Set the state of every decoded Task, keeping key, position and other fields."""
    return decoded_tasks(records).withColumn("task", set_state("task", state))


def rewrite(records: DataFrame, state: str = CHANGED) -> DataFrame:
    """Decode, set the state and encode again: partition, offset, key, value (JSON text).

    A pure per-record projection: no shuffle, partitioning and order are kept.
    """
    return map_values(records, state).select("partition", "offset", "key",
                                             encode_json(F.col("task")).alias("value"))


def rekey(records: DataFrame) -> DataFrame:
    """Re-key reply records by the Task id inside their JSON value; replies without an id are dropped."""
    return (decoded_tasks(records)
            .where(F.col("task.id").isNotNull())
            .select("partition", "offset", F.col("task.id").alias("key"), utf8_text("value").alias("value")))


def tap(df: DataFrame, name: str = "tap") -> tuple[DataFrame, Observation]:
    """Attach observed counts to decoded Task rows without changing them.

    The figures are gathered by the action that consumes the returned frame,
    so observing never runs the upstream work a second time.
    """
    obs = Observation(name)
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("task").isNull()).alias("null_tasks"),
        F.count_if(F.col("task").isNotNull() & F.col("task.id").isNull()).alias("missing_id"),
    )
    return observed, obs


def seed_tasks(tasks: DataFrame) -> DataFrame:
    """One new INITIAL status per non-null decoded Task: fresh UUID id, the Task's action, no replies.

    Ids come from ``uuid()`` and differ on every evaluation, so callers write
    the seeds out before using them twice.
    """
    seeds = tasks.where(F.col("task").isNotNull()).select(
        "partition", "offset", F.uuid().alias("id"), F.col("task.action").alias("action"),
        F.lit(INITIAL).alias("state"))
    return seeds.withColumn(
        "value", encode_json(status_struct(F.col("id"), F.col("action"), F.col("state"), F.array().cast(TASKS))))


def status_fields(status: str = "status") -> list:
    """The id, action and state of a decoded ``status`` column as top-level columns."""
    return [F.col(f"{status}.{f}").alias(f) for f in ("id", "action", "state")]


def task_json(id_, action, state, worker):
    """A Task from four columns as compact JSON."""
    return encode_json(task_struct(id_, action, state, worker))
