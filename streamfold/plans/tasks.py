"""Scatter/gather jobs over the status topic (``status_topic``) and worker replies (``returns_topic``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamfold.functions.codec import STATUS as STATUS_TYPE
from streamfold.functions.codec import TASKS, decode_json, decode_status, task_struct
from streamfold.operators import records as R
from streamfold.operators import tasks as T
from streamfold.operators.history import state_spells
from streamfold.operators.ordered import in_ranges
from streamfold.operators.tables import latest_by_key
from streamfold.session import work_dir
from streamfold.sources.topics import (ENVELOPE_COLUMNS, as_envelope, key_text, publish, publish_changelog,
                                       read_topic_table, records)

STATUS = "status_topic"
RETURNS = "returns_topic"
STATUS_TOPIC = "task-status"
RETURN_TOPIC = "task-status_return"

# The same results as DuckDB SQL over the same tables. Reply values are compact
# JSON objects, so DuckDB's JSON reader decodes them as the record decoder does.
REPLY_JSON_SQL = """
recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM returns_topic),
t AS (SELECT "partition", "offset", "timestamp",
             CASE WHEN value IS NULL OR trim(decode(value)) IN ('', 'null') THEN NULL ELSE decode(value)::JSON END AS j
      FROM recs)"""

# Status values decoded the same way (no unquoted names or repeated keys in them).
STATUS_JSON_SQL = """
srecs AS (SELECT DISTINCT topic, "partition", "offset", value FROM status_topic),
s AS (SELECT "partition", "offset",
             CASE WHEN value IS NULL OR trim(decode(value)) IN ('', 'null') THEN NULL ELSE decode(value)::JSON END AS j
      FROM srecs)"""

# Status records whose state is exactly INITIAL.
FILTER_INITIAL_SQL = "WITH " + STATUS_JSON_SQL + """
SELECT "partition", "offset", j->>'$.id' AS id, j->>'$.action' AS action FROM s WHERE j->>'$.state' = 'INITIAL'
"""

# Id and state of every status record.
CONSOLE_FEED_SQL = "WITH " + STATUS_JSON_SQL + """
SELECT "partition", "offset", j->>'$.id' AS id, j->>'$.state' AS state FROM s
"""

# Replies per id in arrival order, OK from two replies on.
TASK_ROLLUP_SQL = "WITH " + REPLY_JSON_SQL + """
SELECT j->>'$.id' AS id, CASE WHEN count(*) >= 2 THEN 'OK' ELSE 'PENDING' END AS state, count(*) AS replies,
       list(struct_pack(id := j->>'$.id', action := j->>'$.action', state := j->>'$.state', worker := j->>'$.worker')
            ORDER BY "timestamp", "partition", "offset") AS tasks
FROM t WHERE j IS NOT NULL AND j->>'$.id' IS NOT NULL GROUP BY 1
"""

# New tasks: first INITIAL record per non-null id, with its action and position.
NEW_TASKS_SQL = """
new AS (SELECT j->>'$.id' AS id,
               arg_min(struct_pack(action := j->>'$.action', p := "partition", o := "offset"), ("partition", "offset")) AS f
        FROM s WHERE j->>'$.state' = 'INITIAL' AND j->>'$.id' IS NOT NULL GROUP BY 1),
nrep AS (SELECT j->>'$.id' AS id, count(*) AS n FROM t WHERE j IS NOT NULL AND j->>'$.id' IS NOT NULL GROUP BY 1)"""

# Per action of new tasks: OK (2+ replies), PENDING (1) and unanswered counts.
TASK_COMPLETION_SUMMARY_SQL = "WITH " + STATUS_JSON_SQL + "," + REPLY_JSON_SQL + "," + NEW_TASKS_SQL + """
SELECT f.action AS action, count(*) AS tasks, count(*) FILTER (WHERE coalesce(n, 0) >= 2) AS ok,
       count(*) FILTER (WHERE n = 1) AS pending, count(*) FILTER (WHERE n IS NULL) AS unanswered
FROM new LEFT JOIN nrep USING (id) GROUP BY f.action
"""

# Replies whose id appears in no status record.
ORPHAN_REPLIES_SQL = "WITH " + STATUS_JSON_SQL + "," + REPLY_JSON_SQL + """
SELECT "partition", "offset", j->>'$.id' AS id, j->>'$.worker' AS worker, j->>'$.state' AS state
FROM t WHERE j IS NOT NULL AND j->>'$.id' IS NOT NULL
  AND j->>'$.id' NOT IN (SELECT j->>'$.id' FROM s WHERE j IS NOT NULL AND j->>'$.id' IS NOT NULL)
"""

# One status per reply: its rank within its id in arrival order.
TASK_STATUS_CHANGELOG_SQL = "WITH " + REPLY_JSON_SQL + """,
ranked AS (SELECT "partition", "offset", j->>'$.id' AS id,
                  row_number() OVER (PARTITION BY j->>'$.id' ORDER BY "timestamp", "partition", "offset") AS seq
           FROM t WHERE j IS NOT NULL AND j->>'$.id' IS NOT NULL)
SELECT "partition", "offset", id, CAST(seq AS BIGINT) AS seq, CASE WHEN seq >= 2 THEN 'OK' ELSE 'PENDING' END AS state
FROM ranked
"""

# Status values with their nested reply lists: absent list [], JSON null null.
JSON_DECODE_NESTED_SQL = "WITH " + STATUS_JSON_SQL + """
SELECT "partition", "offset", j->>'$.id' AS id, j->>'$.action' AS action, j->>'$.state' AS state,
       CASE WHEN j IS NULL THEN NULL WHEN NOT json_exists(j, '$.tasks') THEN []
            WHEN json_type(j, '$.tasks') = 'NULL' THEN NULL
            ELSE from_json(j->'$.tasks', '[{"id":"VARCHAR","action":"VARCHAR","state":"VARCHAR","worker":"VARCHAR"}]')
       END AS tasks
FROM s
"""

# Each worker's OK reply to each INITIAL status record.
TASK_REPLY_SQL = "WITH " + STATUS_JSON_SQL + """
SELECT "partition", "offset", w.worker, j->>'$.id' AS id, j->>'$.action' AS action, 'OK' AS state
FROM s CROSS JOIN (VALUES ('1'), ('2')) AS w(worker) WHERE j->>'$.state' = 'INITIAL'
"""

# Current status per key: last record by position decides, tombstones delete.
STATUS_LATEST_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM status_topic WHERE key IS NOT NULL),
last AS (SELECT key, arg_max_null(value, ("partition", "offset")) AS value FROM recs GROUP BY key),
d AS (SELECT decode(key) AS id, decode(value)::JSON AS j FROM last WHERE value IS NOT NULL)
SELECT id, j->>'$.action' AS action, j->>'$.state' AS state,
       CAST(CASE WHEN NOT json_exists(j, '$.tasks') THEN 0
                 WHEN json_type(j, '$.tasks') = 'NULL' THEN NULL
                 ELSE json_array_length(j, '$.tasks') END AS INTEGER) AS replies
FROM d
"""

# Replies re-keyed by the id inside their value.
REKEY_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", value FROM returns_topic),
t AS (SELECT "partition", "offset", decode(value) AS v,
             CASE WHEN value IS NULL OR trim(decode(value)) IN ('', 'null') THEN NULL ELSE decode(value)::JSON END AS j
      FROM recs)
SELECT "partition", "offset", j->>'$.id' AS key, v AS value FROM t WHERE j IS NOT NULL AND j->>'$.id' IS NOT NULL
"""

# Both workers reply to every INITIAL record; replies gathered per id in (worker, position) order.
SCATTER_GATHER_SQL = "WITH " + STATUS_JSON_SQL + """,
rep AS (SELECT "partition", "offset", w.worker, j->>'$.id' AS id, j->>'$.action' AS action
        FROM s CROSS JOIN (VALUES ('1'), ('2')) AS w(worker)
        WHERE j->>'$.state' = 'INITIAL' AND j->>'$.id' IS NOT NULL)
SELECT id, CASE WHEN count(*) >= 2 THEN 'OK' ELSE 'PENDING' END AS state, count(*) AS replies,
       list(struct_pack(id := id, action := action, state := 'OK', worker := worker)
            ORDER BY worker, "partition", "offset") AS tasks
FROM rep GROUP BY id
"""

# The status topic's own records, then one update per reply with the replies so far.
STATUS_FEED_SQL = "WITH " + STATUS_JSON_SQL + "," + REPLY_JSON_SQL + """
SELECT 'status' AS origin, j->>'$.id' AS id, j->>'$.state' AS state,
       CAST(CASE WHEN j IS NULL THEN NULL WHEN NOT json_exists(j, '$.tasks') THEN 0
                 WHEN json_type(j, '$.tasks') = 'NULL' THEN NULL
                 ELSE json_array_length(j, '$.tasks') END AS BIGINT) AS replies
FROM s
UNION ALL
SELECT 'update', id, CASE WHEN seq >= 2 THEN 'OK' ELSE 'PENDING' END, CAST(seq AS BIGINT)
FROM (SELECT j->>'$.id' AS id,
             row_number() OVER (PARTITION BY j->>'$.id' ORDER BY "timestamp", "partition", "offset") AS seq
      FROM t WHERE j IS NOT NULL AND j->>'$.id' IS NOT NULL)
"""

# Each key's last record, whole, unless it is a tombstone.
TOPIC_COMPACTION_SQL = """
WITH recs AS (SELECT DISTINCT * FROM status_topic WHERE key IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS rn FROM recs)
SELECT key, value, topic, "partition", "offset", "timestamp", headers FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""

# New tasks (first INITIAL record per id) that no reply answers.
TASKS_WITHOUT_REPLIES_SQL = "WITH " + STATUS_JSON_SQL + "," + REPLY_JSON_SQL + """,
new AS (SELECT j->>'$.id' AS id,
               arg_min(struct_pack(action := j->>'$.action', p := "partition", o := "offset"), ("partition", "offset")) AS f
        FROM s WHERE j->>'$.state' = 'INITIAL' AND j->>'$.id' IS NOT NULL GROUP BY 1)
SELECT id, f.action AS action, f.p AS "partition", f.o AS "offset" FROM new
WHERE id NOT IN (SELECT j->>'$.id' FROM t WHERE j IS NOT NULL AND j->>'$.id' IS NOT NULL)
"""

# (id, worker) pairs with two or more replies, first and last reply time.
DUPLICATE_REPLIES_SQL = "WITH " + REPLY_JSON_SQL + """
SELECT j->>'$.id' AS id, j->>'$.worker' AS worker, count(*) AS replies,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM t WHERE j IS NOT NULL AND j->>'$.id' IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

# Per worker: replies, distinct task ids, replies not exactly OK.
WORKER_REPLY_STATS_SQL = "WITH " + REPLY_JSON_SQL + """
SELECT j->>'$.worker' AS worker, count(*) AS replies, count(DISTINCT j->>'$.id') AS tasks,
       count(*) FILTER (WHERE (j->>'$.state') IS DISTINCT FROM 'OK') AS not_ok
FROM t WHERE j IS NOT NULL GROUP BY ALL
"""

# Every status record delivered to workers 1 and 2.
FAN_OUT_SQL = """
SELECT "partition", "offset", w.worker
FROM (SELECT DISTINCT topic, "partition", "offset" FROM status_topic)
CROSS JOIN (VALUES ('1'), ('2')) AS w(worker)
"""

# Spells of equal state per task; a record's time is the latest of its key so far.
STATUS_HISTORY_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM status_topic WHERE key IS NOT NULL),
marked AS (
  SELECT "partition", "offset", key, value IS NULL AS deleted,
         CASE WHEN trim(decode(value)) IN ('', 'null') THEN NULL ELSE decode(value)::JSON->>'$.state' END AS state,
         max("timestamp") OVER (PARTITION BY key ORDER BY "partition", "offset") AS since
  FROM recs),
compared AS (
  SELECT *, row_number() OVER w = 1 OR deleted IS DISTINCT FROM lag(deleted) OVER w
            OR state IS DISTINCT FROM lag(state) OVER w AS starts
  FROM marked WINDOW w AS (PARTITION BY key ORDER BY "partition", "offset")),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY key ORDER BY "partition", "offset") AS spell FROM compared),
spells AS (
  SELECT key, spell, min(struct_pack(p := "partition", o := "offset")) AS first, any_value(deleted) AS deleted,
         max(state) AS state, count(*) AS records, min(since) AS valid_from
  FROM numbered GROUP BY key, spell),
ended AS (SELECT *, lead(valid_from) OVER (PARTITION BY key ORDER BY spell) AS valid_to FROM spells)
SELECT first.p AS "partition", first.o AS "offset", decode(key) AS id, state, records, valid_from, valid_to
FROM ended WHERE NOT deleted
"""


def status_records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Status records (copies dropped) with the given columns, key and value by default."""
    return records(read_topic_table(spark, tables_dir, STATUS), *(columns or ("key", "value")))


def reply_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker reply records (copies dropped) with value and timestamp."""
    return records(read_topic_table(spark, tables_dir, RETURNS), "value", "timestamp")


def console_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and state of every status record in log order, repeated sends included."""
    s = R.decoded_statuses(status_records(spark, tables_dir, "value"))
    return s.select("partition", "offset", F.col("status.id").alias("id"),
                    F.col("status.state").alias("state")).orderBy("partition", "offset")


def json_decode_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status values decoded as TaskStatus: id, action, state and the nested list of replies."""
    s = R.decoded_statuses(status_records(spark, tables_dir, "value"))
    return s.select("partition", "offset", *[F.col(f"status.{f}").alias(f) for f in ("id", "action", "state", "tasks")])


def filter_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status records that are new work: decoded state exactly INITIAL."""
    s = T.filter_initial(R.decoded_statuses(status_records(spark, tables_dir, "value")))
    return s.select("partition", "offset", F.col("status.id").alias("id"), F.col("status.action").alias("action"))


def fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status record, tombstones included, delivered to each of workers 1 and 2."""
    return T.fan_out(status_records(spark, tables_dir, "value"), T.WORKERS).select("partition", "offset", "worker")


def task_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each worker's OK reply (id and action copied) to each new task on the status topic."""
    new_work = T.filter_initial(R.decoded_statuses(status_records(spark, tables_dir, "value")))
    return T.task_reply(new_work).select("partition", "offset", "worker", "id", "action", "state")


def worker_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both workers answer every new task with an OK reply, written with null keys to the return topic."""
    new_work = T.filter_initial(R.decoded_statuses(status_records(spark, tables_dir, "value")))
    replies = T.task_reply(new_work)
    out = work_dir(spark, "worker_service")
    topic = publish(as_envelope(replies, F.concat(F.col("topic"), F.lit("_return")), value=T.reply_json(),
                                carry={"source_partition": F.col("partition"), "source_offset": F.col("offset"),
                                       "worker": F.col("worker")}),
                    f"{out}/{RETURN_TOPIC}", carried=True)
    return topic.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
                        "worker", F.col("topic").alias("reply_topic"), F.col("value").cast("string").alias("value"))


def task_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies gathered per task id; each status written as JSON keyed by id to the status topic."""
    rolled = T.task_rollup(reply_records(spark, tables_dir))
    out = work_dir(spark, "task_rollup")
    topic = publish(as_envelope(rolled, STATUS_TOPIC, key=F.col("id"),
                                value=T.status_update_json(F.col("id"), F.col("tasks"), F.col("state")),
                                carry={c: F.col(c) for c in ("id", "state", "replies", "tasks")}),
                    f"{out}/{STATUS_TOPIC}", carried=True)
    return topic.select("id", "state", "replies", "tasks")


def json_encode_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task statuses from the reply roll-up as compact JSON, written to the status topic keyed by id."""
    rolled = T.task_rollup(reply_records(spark, tables_dir))
    encoded = rolled.select("id", T.status_update_json(F.col("id"), F.col("tasks"), F.col("state")).alias("value"))
    out = work_dir(spark, "json_encode_nested")
    topic = publish(as_envelope(encoded, STATUS_TOPIC, key=F.col("id"), value=F.col("value")),
                    f"{out}/{STATUS_TOPIC}")
    return topic.select(key_text("key").alias("id"), F.col("value").cast("string").alias("value"))


def publish_status_changelog(log: DataFrame, path: str) -> DataFrame:
    """Status updates as a topic keyed by task id, each task's in the order of its replies.

    A record holds the state, the number of replies so far and the reply that
    made the change. The replies before it are in the records before it.
    """
    carried = {"source_partition": F.col("partition"), "source_offset": F.col("offset"), "id": F.col("id"),
               "seq": F.col("seq"), "state": F.col("state")}
    value = T.status_delta_json(F.col("id"), F.col("state"), F.col("seq"), F.col("task"))
    return publish_changelog(log, path, STATUS_TOPIC, "id", value, carried)


def task_status_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A status after each reply, published keyed by id: seq within its id in arrival order, PENDING then OK."""
    topic = publish_status_changelog(T.status_changelog(reply_records(spark, tables_dir)),
                                     f"{work_dir(spark, 'task_status_changelog')}/{STATUS_TOPIC}")
    return topic.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
                        "id", "seq", "state")


def scatter_gather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New tasks to both workers, replies gathered by id, statuses published back to the status topic.

    Replies go to the ``_return`` topic with null keys, updates to the status
    topic keyed by id. Updates are PENDING or OK, never INITIAL, so they never
    trigger new replies. The gather reads the written replies, so a retry of
    the roll-up never runs the workers again.
    """
    statuses = status_records(spark, tables_dir, "value")
    out = work_dir(spark, "scatter_gather")
    replies = T.task_reply(T.filter_initial(R.decoded_statuses(statuses)))
    written = publish(as_envelope(replies, F.concat(F.col("topic"), F.lit("_return")), value=T.reply_json(),
                                  carry={"source_partition": F.col("partition"), "source_offset": F.col("offset"),
                                         "task": task_struct(F.col("id"), F.col("action"), F.col("state"),
                                                             F.col("worker"))}),
                      f"{out}/{RETURN_TOPIC}", carried=True)
    gathered = T.rollup(written.where(F.col("task.id").isNotNull())
                        .select(F.col("task.id").alias("id"), F.col("task.worker").alias("worker"),
                                "source_partition", "source_offset", "task"),
                        ["worker", "source_partition", "source_offset"])
    topic = publish(as_envelope(gathered, STATUS_TOPIC, key=F.col("id"),
                                value=T.status_update_json(F.col("id"), F.col("tasks"), F.col("state")),
                                carry={c: F.col(c) for c in ("id", "state", "replies", "tasks")}),
                    f"{out}/{STATUS_TOPIC}", carried=True)
    return topic.select("id", "state", "replies", "tasks")


def status_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status topic's own records together with the update emitted for each worker reply."""
    own = R.decoded_statuses(status_records(spark, tables_dir, "value")).select(
        F.lit("status").alias("origin"), F.col("status.id").alias("id"), F.col("status.state").alias("state"),
        F.size("status.tasks").cast("long").alias("replies"))
    own = own.withColumn("replies", F.when(F.col("replies") < 0, F.lit(None)).otherwise(F.col("replies")))
    updates = T.status_changelog(reply_records(spark, tables_dir)).select(
        F.lit("update").alias("origin"), "id", "state", F.col("seq").alias("replies"))
    return own.unionByName(updates)


def status_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of every task id: the last record per key decides; tombstones delete."""
    latest = latest_by_key(status_records(spark, tables_dir))
    s = latest.select(key_text("key").alias("id"), decode_status("value").alias("status"))
    return s.select("id", F.col("status.action").alias("action"), F.col("status.state").alias("state"),
                    F.size("status.tasks").alias("_n")).select(
        "id", "action", "state", F.when(F.col("_n") < 0, F.lit(None)).otherwise(F.col("_n")).cast("int").alias("replies"))


def topic_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status topic compacted to each key's last record, written as a new topic version."""
    recs = records(read_topic_table(spark, tables_dir, STATUS))
    keep = tuple(c for c in ENVELOPE_COLUMNS if c not in ("key",))
    latest = latest_by_key(recs, keep=keep)
    out = work_dir(spark, "topic_compaction")
    return publish(latest.select(*ENVELOPE_COLUMNS), f"{out}/{STATUS_TOPIC}")


def rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker replies re-keyed by the task id inside their JSON value; replies without an id are dropped."""
    return R.rekey(records(read_topic_table(spark, tables_dir, RETURNS), "value"))


def tasks_without_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New tasks that no reply answers (replies reduced to distinct ids before the anti join)."""
    tasks = T.new_tasks(status_records(spark, tables_dir, "value"))
    answered = T.reply_rows(reply_records(spark, tables_dir)).select("id").distinct()
    return tasks.join(answered, "id", "left_anti").select("id", "action", "partition", "offset")


def task_completion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per action of new tasks: how many reached OK (2+ replies), stayed PENDING (1) or got none."""
    tasks = T.new_tasks(status_records(spark, tables_dir, "value"))
    counts = T.replies_per_id(reply_records(spark, tables_dir))
    j = tasks.join(counts, "id", "left").withColumn("replies", F.coalesce("replies", F.lit(0)))
    return j.groupBy("action").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(F.col("replies") >= T.QUORUM).alias("ok"),
        F.count_if(F.col("replies") == 1).alias("pending"), F.count_if(F.col("replies") == 0).alias("unanswered"))


def orphan_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies whose id appears in no status record (any state)."""
    known = (R.decoded_statuses(status_records(spark, tables_dir, "value"))
             .select(F.col("status.id").alias("id")).where(F.col("id").isNotNull()).distinct())
    replies = T.reply_rows(reply_records(spark, tables_dir))
    return replies.join(known, "id", "left_anti").select(
        "partition", "offset", "id", F.col("task.worker").alias("worker"), F.col("task.state").alias("state"))


def duplicate_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, worker) pairs with two or more replies, and when the first and last came."""
    replies = T.reply_rows(reply_records(spark, tables_dir))
    return (replies.groupBy("id", F.col("task.worker").alias("worker"))
            .agg(F.count(F.lit(1)).alias("replies"), F.min("timestamp").alias("first_at"),
                 F.max("timestamp").alias("last_at"))
            .where(F.col("replies") >= 2))


def worker_reply_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per worker: replies, distinct task ids, replies whose state is not exactly OK."""
    replies = R.decoded_tasks(reply_records(spark, tables_dir)).where(F.col("task").isNotNull())
    return (replies.groupBy(F.col("task.worker").alias("worker"))
            .agg(F.count(F.lit(1)).alias("replies"), F.count_distinct("task.id").alias("tasks"),
                 F.count_if(~F.coalesce(F.col("task.state") == T.OK, F.lit(False))).alias("not_ok")))


def replies_per_task_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 (rank error at most 1/10000) and exact max of replies per task id."""
    counts = T.replies_per_id(reply_records(spark, tables_dir))
    q = counts.agg(F.percentile_approx("replies", [0.5, 0.9, 0.99], 10000).alias("q"),
                   F.max("replies").alias("m"))
    return q.select(*[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
                    F.col("m").cast("double").alias("max_replies"))


def fold_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply roll-up as a user fold per task id, in arrival order.

    The accumulator holds the reply count, the distinct workers seen, the
    first reply's worker and the last reply's state; the finish applies the
    quorum rule, so ``state`` matches the roll-up's. The step has an
    associative combine, so replies are folded over ranges of bounded size and
    each id's results are combined: the long-lived task is spread over many ranges.
    """
    replies = T.reply_rows(reply_records(spark, tables_dir))
    zero = F.struct(F.lit(0).cast("long").alias("replies"), F.array().cast("array<string>").alias("workers"),
                    F.lit(None).cast("string").alias("first_worker"), F.lit(None).cast("string").alias("last_state"))

    def step(acc, t):
        return F.struct((acc["replies"] + 1).alias("replies"),
                        F.array_union(acc["workers"], F.array(F.coalesce(t["worker"], F.lit("")))).alias("workers"),
                        F.when(acc["replies"] == 0, t["worker"]).otherwise(acc["first_worker"]).alias("first_worker"),
                        t["state"].alias("last_state"))

    def combine(a, b):
        return F.struct((a["replies"] + b["replies"]).alias("replies"),
                        F.array_union(a["workers"], b["workers"]).alias("workers"),
                        F.when(a["replies"] == 0, b["first_worker"]).otherwise(a["first_worker"]).alias("first_worker"),
                        F.when(b["replies"] == 0, a["last_state"]).otherwise(b["last_state"]).alias("last_state"))

    order = ["timestamp", "partition", "offset"]
    folded = T.fold_by_key(in_ranges(replies, ["id", *order]), "id", order, F.col("task"), zero, step,
                           combine=combine, bucket=F.col("range"))
    return folded.select("id", F.col("result.replies").alias("replies"),
                         T.quorum_state(F.col("result.replies")).alias("state"),
                         F.array_join(F.array_sort("result.workers"), ",").alias("workers"),
                         F.col("result.first_worker").alias("first_worker"),
                         F.col("result.last_state").alias("last_reply_state"))


def scatter_gather_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the status -> worker -> counter cycle in rounds until a round appends nothing.

    Round 1 takes every status record; each later round only the records the
    round before appended. Each round's updates are appended to the status
    topic (a folder per round), which also cuts the plan's lineage.
    """
    out = work_dir(spark, "scatter_gather_fixpoint")
    taken, rounds = status_records(spark, tables_dir, "value"), 0
    while True:
        rounds += 1
        replies = (T.task_reply(T.filter_initial(R.decoded_statuses(taken.select("partition", "offset", "value"))))
                   .where(F.col("id").isNotNull())
                   .select("id", task_struct(F.col("id"), F.col("action"), F.col("state"), F.col("worker")).alias("task")))
        replies.write.parquet(f"{out}/replies/round={rounds}")
        all_replies = spark.read.schema(replies.schema.add("round", "integer")).parquet(f"{out}/replies")
        touched = all_replies.where(F.col("round") == rounds).select("id").distinct()
        statuses = (all_replies.join(touched, "id", "left_semi")
                    .groupBy("id").agg(F.count(F.lit(1)).alias("replies"), F.collect_list("task").alias("tasks")))
        taken = publish(as_envelope(statuses, STATUS_TOPIC, key=F.col("id"),
                                    value=T.status_update_json(F.col("id"), F.col("tasks"), T.quorum_state(F.col("replies")))),
                        f"{out}/{STATUS_TOPIC}/round={rounds}")
        if taken.isEmpty():
            return (all_replies.groupBy("id").agg(F.count(F.lit(1)).alias("replies"))
                    .select("id", T.quorum_state(F.col("replies")).alias("state"), "replies",
                            F.lit(rounds).cast("int").alias("rounds")))


def reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per new task: microseconds from its first INITIAL status to its first reply and to its second."""
    statuses = status_records(spark, tables_dir, "value", "timestamp")
    return T.reply_latency(statuses, reply_records(spark, tables_dir))


def reply_latency_by_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per action of new tasks: tasks, approximate p50/p90/p99 of first-reply and quorum latency (µs).

    Percentiles have rank error at most 1/10000 of each action's tasks; tasks
    without a first or second reply do not enter that column's percentiles.
    """
    lat = reply_latency(spark, tables_dir)
    qs = [0.5, 0.9, 0.99]
    agg = lat.groupBy("action").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.percentile_approx("first_reply_us", qs, 10000).alias("_f"),
        F.percentile_approx("quorum_us", qs, 10000).alias("_q"))
    cols = [F.col(src)[i].alias(f"{name}_p{int(q * 100)}") for src, name in (("_f", "first_reply"), ("_q", "quorum"))
            for i, q in enumerate(qs)]
    return agg.select("action", "tasks", *cols)


def task_status_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks whose last published state isn't the one their replies call for."""
    return T.audit_statuses(status_records(spark, tables_dir), reply_records(spark, tables_dir))


def status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which state each task had from when to when, by the records of the status topic, written as a table."""
    state = decode_json("value", StructType([STATUS_TYPE["state"]]))["state"]
    changes = status_records(spark, tables_dir, "key", "value", "timestamp").where("key is not null").select(
        "key", "partition", "offset", "timestamp", F.col("value").isNull().alias("deleted"), state.alias("state"))
    path = f"{work_dir(spark, 'status_history')}/history"
    state_spells(changes).select("partition", "offset", key_text("key").alias("id"), "state", "records",
                                 "valid_from", "valid_to").write.parquet(path)
    return spark.read.parquet(path)
