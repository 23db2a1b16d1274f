"""Scatter/gather over task topics: new work, fan-out to workers, replies and their roll-up."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.functions.codec import decode_status, encode_json, status_struct, task_struct
from streamfold.operators.ordered import stored_ranks
from streamfold.operators.records import INITIAL, decoded_statuses, decoded_tasks
from streamfold.operators.tables import latest_by_key
from streamfold.sources.topics import key_text

OK = "OK"
PENDING = "PENDING"
WORKERS = ("1", "2")
QUORUM = 2


def filter_initial(statuses: DataFrame) -> DataFrame:
    """Status rows that are new work: decoded state exactly ``INITIAL`` (case matters)."""
    return statuses.where(F.col("status.state") == F.lit(INITIAL))


def fan_out(df: DataFrame, workers: Sequence[str] = WORKERS) -> DataFrame:
    """Every row once per worker (duplicates in ``workers`` ignored), as independent consumers.

    A generator over a literal list: no join and no shuffle.
    """
    names = list(dict.fromkeys(workers))
    return df.withColumn("worker", F.explode(F.array(*[F.lit(w) for w in names])))


def task_reply(new_work: DataFrame, workers: Sequence[str] = WORKERS) -> DataFrame:
    """Each worker's reply to each new task: id and action copied, the worker, state OK."""
    return fan_out(new_work, workers).select(
        "*", F.col("status.id").alias("id"), F.col("status.action").alias("action"), F.lit(OK).alias("state"))


def quorum_state(n: Column, quorum: int = QUORUM) -> Column:
    """OK once ``quorum`` replies have arrived, PENDING before. Replies count, not workers."""
    return F.when(n >= quorum, F.lit(OK)).otherwise(F.lit(PENDING))


def reply_rows(records: DataFrame) -> DataFrame:
    """Reply records decoded as Tasks, null Tasks and null ids dropped: id plus the Task and position."""
    return (decoded_tasks(records)
            .where(F.col("task").isNotNull() & F.col("task.id").isNotNull())
            .withColumn("id", F.col("task.id")))


def rollup(replies: DataFrame, order: Sequence[str], quorum: int = QUORUM, task: str = "task") -> DataFrame:
    """Gather replies by id: replies, state by quorum, tasks in ``order``.

    ``collect_list`` runs as a map-side partial aggregate; the sort of each id's
    list happens once, after the merge.
    """
    entry = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(task).alias("_t"))
    agg = replies.groupBy("id").agg(F.count(F.lit(1)).alias("replies"), F.sort_array(F.collect_list(entry)).alias("_l"))
    return agg.select("id", quorum_state(F.col("replies"), quorum).alias("state"), "replies",
                      F.transform("_l", lambda e: e["_t"]).alias("tasks"))


def task_rollup(reply_records: DataFrame, quorum: int = QUORUM) -> DataFrame:
    """Replies per id in arrival order (timestamp, partition, offset); OK from ``quorum`` replies."""
    return rollup(reply_rows(reply_records), ["timestamp", "partition", "offset"], quorum)


def status_changelog(reply_records: DataFrame, quorum: int = QUORUM, ranges: int | None = None) -> DataFrame:
    """One status per reply: seq = rank of the reply within its id by (timestamp, partition, offset).

    Replies are ranked over ranges of about equal row counts (see ``stored_ranks``), so
    the long-lived task that every partition answers does not collect in one task.
    """
    ranked = stored_ranks(reply_rows(reply_records), "id", ["timestamp", "partition", "offset"], "seq", ranges)
    return ranked.withColumn("state", quorum_state(F.col("seq"), quorum))


def status_update_json(id_: Column, tasks: Column, state: Column) -> Column:
    """Status update as the counter publishes it: no action of its own."""
    return encode_json(status_struct(id_, F.lit(None), state, tasks))


def status_delta_json(id_: Column, state: Column, replies: Column, reply: Column) -> Column:
    """One update of a task's status: its state, how many replies it has, and the reply that made the change."""
    return encode_json(F.struct(id_.alias("id"), state.alias("state"), replies.alias("replies"), reply.alias("reply")))


def reply_json() -> Column:
    """The reply Task of columns id, action, state and worker as compact JSON."""
    return encode_json(task_struct(F.col("id"), F.col("action"), F.col("state"), F.col("worker")))


def scatter_gather(status_records: DataFrame, workers: Sequence[str] = WORKERS, quorum: int = QUORUM) -> DataFrame:
    """Worker replies to new tasks gathered per id, ordered by worker then source position."""
    replies = task_reply(filter_initial(decoded_statuses(status_records)), workers).where(F.col("id").isNotNull())
    replies = replies.withColumn("task", task_struct(F.col("id"), F.col("action"), F.col("state"), F.col("worker")))
    return rollup(replies, ["worker", "partition", "offset"], quorum)


def new_tasks(status_records: DataFrame, with_time: bool = False) -> DataFrame:
    """Distinct non-null ids of INITIAL statuses, with the action and position of the first such record.

    With ``with_time`` the first record's ``timestamp`` is kept too (the
    records must carry it).
    """
    fields = ["status.action", "partition", "offset"] + (["timestamp"] if with_time else [])
    first = F.min_by(F.struct(*fields), F.struct("partition", "offset"))
    return (filter_initial(decoded_statuses(status_records))
            .where(F.col("status.id").isNotNull())
            .groupBy(F.col("status.id").alias("id"))
            .agg(first.alias("_f"))
            .select("id", F.col("_f.action").alias("action"), F.col("_f.partition").alias("partition"),
                    F.col("_f.offset").alias("offset"), *([F.col("_f.timestamp").alias("timestamp")] if with_time else [])))


def reply_latency(status_records: DataFrame, reply_records: DataFrame, quorum: int = QUORUM) -> DataFrame:
    """Per new task: time from its first INITIAL record to its first reply and to its quorum reply.

    Reply ranks come from the skew-safe status changelog, so only each id's
    first ``quorum`` replies are kept before the join with the tasks.
    """
    tasks = new_tasks(status_records, with_time=True)
    ranked = status_changelog(reply_records, quorum).where(F.col("seq") <= quorum)
    times = ranked.groupBy("id").agg(
        F.max(F.when(F.col("seq") == 1, F.col("timestamp"))).alias("_first"),
        F.max(F.when(F.col("seq") == quorum, F.col("timestamp"))).alias("_quorum"))
    j = tasks.join(times, "id", "left")
    return j.select("id", "action", (F.unix_micros("_first") - F.unix_micros("timestamp")).alias("first_reply_us"),
                    (F.unix_micros("_quorum") - F.unix_micros("timestamp")).alias("quorum_us"))


def replies_per_id(reply_records: DataFrame) -> DataFrame:
    """Number of replies per non-null id (partial counts absorb hot ids)."""
    return reply_rows(reply_records).groupBy("id").agg(F.count(F.lit(1)).alias("replies"))


def audit_statuses(status_records: DataFrame, reply_records: DataFrame, quorum: int = QUORUM) -> DataFrame:
    """Tasks (keys of the status topic) whose last state isn't what their replies call for.

    ``expected`` is OK from ``quorum`` replies on, PENDING before that, and INITIAL without any. Deleted tasks are left out, as are
    replies to ids that are no tasks. Keys are compared as bytes and replies by the decoded id.
    """
    last = latest_by_key(status_records).select("key", decode_status("value")["state"].alias("published"))
    replies = replies_per_id(reply_records).select(F.col("id").cast("binary").alias("key"), "replies")
    count = F.coalesce("replies", F.lit(0))
    return (last.join(replies, "key", "left")
            .select(key_text("key").alias("id"), "published",
                    F.when(count == 0, F.lit(INITIAL)).otherwise(quorum_state(count, quorum)).alias("expected"), count.cast("long").alias("replies"))
            .where(~F.col("published").eqNullSafe(F.col("expected"))))


def fold_by_key(df: DataFrame, key: str, order: Sequence[str], value: Column,
                zero: Column, step: Callable[[Column, Column], Column],
                finish: Callable[[Column], Column] | None = None,
                combine: Callable[[Column, Column], Column] | None = None,
                bucket: Column | None = None) -> DataFrame:
    """Ordered fold of each key's rows: ``step(acc, value)`` from ``zero`` in ``order``.

    Without ``combine`` the fold is sequential: each key's values are gathered
    (partially on the map side) and folded once in the JVM with the
    ``aggregate`` higher-order function; no row goes through Python.

    With an associative ``combine(acc, acc)`` (``zero`` its identity) and a
    ``bucket`` expression non-decreasing along ``order``, each (key, bucket) is
    folded on its own and only the per-bucket results are gathered and
    combined per key in bucket order, so a key holding a large share of rows
    never has its rows in one task.
    """
    def fold(values: Column, start: Column, fn) -> Column:
        return F.aggregate(values, start, fn)

    def finished(acc: Column) -> Column:
        return acc if finish is None else finish(acc)

    if combine is None or bucket is None:
        entry = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], value.alias("_v"))
        gathered = df.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("_l"))
        folded = fold(F.transform("_l", lambda e: e["_v"]), zero, step)
        return gathered.select(key, finished(folded).alias("result"))
    entry = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], value.alias("_v"))
    per_bucket = (df.withColumn("_bk", bucket)
                  .groupBy(key, "_bk").agg(F.sort_array(F.collect_list(entry)).alias("_l"))
                  .select(key, "_bk", fold(F.transform("_l", lambda e: e["_v"]), zero, step).alias("_acc")))
    gathered = per_bucket.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_bk", "_acc"))).alias("_l"))
    folded = fold(F.transform("_l", lambda e: e["_acc"]), zero, combine)
    return gathered.select(key, finished(folded).alias("result"))
