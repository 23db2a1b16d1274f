"""JSON Task jobs over ``tasks_topic``: decode, rewrite, encode, seed and watch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions.codec import STATUS, TASK, decode_json, decode_task, encode_json
from streamfold.operators import records as R
from streamfold.operators.fields import field_inventory
from streamfold.session import work_dir
from streamfold.sources.topics import as_envelope, publish, read_topic_table, records

TASKS = "tasks_topic"
REWRITTEN_TOPIC = "tasks-out"
STATUS_TOPIC = "task-status"
# A Task as one of its writers sends it: with a number and a note of where it came from.
NOTED_TASK = T.StructType([*TASK, T.StructField("extra", T.LongType()), T.StructField("meta", T.StructType(
    [T.StructField("src", T.StringType()), T.StructField("n", T.ArrayType(T.LongType()))]))])


def task_records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Task records (copies dropped) with the given columns, key and value by default."""
    return records(read_topic_table(spark, tables_dir, TASKS), *(columns or ("key", "value")))


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task values decoded into typed columns with the fixed Task schema."""
    return R.decoded_tasks(task_records(spark, tables_dir, "value")).select(
        "partition", "offset", *R.task_columns())


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded Tasks encoded back into compact JSON (field order id, action, state, worker)."""
    return R.decoded_tasks(task_records(spark, tables_dir, "value")).select(
        "partition", "offset", encode_json(F.col("task")).alias("value"))


def map_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded Task with state Changed; key and position unchanged."""
    return R.map_values(task_records(spark, tables_dir)).select(
        "partition", "offset", "key", *R.task_columns())


def _publish_rewrite(spark: SparkSession, rewritten: DataFrame, job: str) -> DataFrame:
    """Write rewritten records to the output topic: same key, same partition, order kept."""
    out = work_dir(spark, job)
    return publish(as_envelope(rewritten, REWRITTEN_TOPIC, key=F.col("key"), value=F.col("value"),
                               partition=F.col("partition"), offset=F.col("offset")),
                   f"{out}/{REWRITTEN_TOPIC}")


def json_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Task record with its state set to Changed, published to the output topic."""
    topic = _publish_rewrite(spark, R.rewrite(task_records(spark, tables_dir)), "json_rewrite")
    return topic.select("partition", "offset", "key", F.col("value").cast("string").alias("value"))


def rewritten_task_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the rewrite's output topic from its earliest record: id and state per record, in log order."""
    topic = _publish_rewrite(spark, R.rewrite(task_records(spark, tables_dir)), "rewritten_task_feed")
    return feed_of(topic).orderBy("partition", "offset")


def feed_of(topic: DataFrame) -> DataFrame:
    """Id and state of each record of a Task topic, by position."""
    decoded = topic.select("partition", "offset", decode_task("value").alias("t"))
    return decoded.select("partition", "offset", F.col("t.id").alias("id"), F.col("t.state").alias("state"))


def tap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed figures of the Task records flowing through the rewrite into its output topic.

    The counts ride along the write (one pass); distinct ids are counted on
    the written output, which holds the same ids, so nothing upstream reruns.
    """
    flowing, obs = R.tap(R.decoded_tasks(task_records(spark, tables_dir)))
    rewritten = flowing.withColumn("task", R.set_state("task")).select(
        "partition", "offset", "key", encode_json(F.col("task")).alias("value"))
    topic = _publish_rewrite(spark, rewritten, "tap")
    seen = obs.get
    ids = topic.select(decode_task("value")["id"].alias("id")).agg(F.count_distinct("id").alias("distinct_ids"))
    return ids.select(F.lit(seen["records"]).cast("long").alias("records"),
                      F.lit(seen["null_tasks"]).cast("long").alias("null_tasks"),
                      F.lit(seen["missing_id"]).cast("long").alias("missing_id"),
                      F.col("distinct_ids").cast("long"))


def seed_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new INITIAL status with a fresh id per Task record, written to the status topic keyed by id.

    The seeds are persisted first, so the ids returned are the ids written.
    """
    seeds = R.seed_tasks(R.decoded_tasks(task_records(spark, tables_dir, "value")))
    out = work_dir(spark, "seed_tasks")
    seeds.write.parquet(f"{out}/seeds")
    stored = spark.read.parquet(f"{out}/seeds")
    publish(as_envelope(stored, STATUS_TOPIC, key=F.col("id"), value=F.col("value")), f"{out}/{STATUS_TOPIC}")
    return stored.select("partition", "offset", "id", "action", "state", "value")


def json_custom_type(spark: SparkSession, tables_dir: str, record_type: T.StructType = NOTED_TASK) -> DataFrame:
    """Every value decoded into the columns of ``record_type``, and encoded back as compact JSON."""
    recs = records(read_topic_table(spark, tables_dir, TASKS), "value")
    decoded = recs.select("partition", "offset", decode_json("value", record_type).alias("record"))
    return decoded.select("partition", "offset", *(F.col("record")[f].alias(f) for f in record_type.names),
                          encode_json(F.col("record")).alias("value"))


def json_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON topic, every path and type its values hold, in how many records, and whether the record type has it."""
    kinds = {TASKS: TASK, "status_topic": STATUS, "returns_topic": TASK}
    return reduce(DataFrame.unionByName, [field_inventory(records(read_topic_table(spark, tables_dir, t), "value"), kind)
                                          for t, kind in kinds.items()])
