"""Topics as tables.

A topic is stored as Parquet rows in the *envelope* schema, the same columns a
Kafka reader delivers (less ``timestampType``), so every operator works the same
whether rows come from a broker or from a dump. A record is identified by
``(topic, partition, offset)``; dumps may hold redelivered copies of a record,
and :func:`records` keeps one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("headers", T.ArrayType(HEADER)),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
POSITION = ["topic", "partition", "offset"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A plain Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole topic dump from its earliest record, with the envelope schema applied."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_topic_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic table ``<tables_dir>/<name>.parquet`` read with the envelope schema."""
    return read_topic(spark, table_path(tables_dir, name))


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet topic folder as a stream; new files are new records."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def records(df: DataFrame, *columns: str) -> DataFrame:
    """One row per record: drop redelivered copies of a ``(topic, partition, offset)``.

    Copies of a record are whole-row equal, so a ``distinct`` over the position
    plus the wanted columns is exact, and only those columns are read from the
    scan. Rows are shuffled by position alone (unique, so never skewed) and
    deduplicated with a hash aggregate after the shuffle: copies are rare, so
    a map-side partial step would hash every row for almost no reduction.
    """
    wanted = list(dict.fromkeys([*POSITION, *columns])) if columns else ENVELOPE_COLUMNS
    return df.select(*wanted).repartition(*POSITION).distinct()


def key_text(col: Column | str = "key") -> Column:
    """Record key bytes as text; invalid UTF-8 sequences become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def write_topic(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append envelope rows to a Parquet topic folder."""
    df.select(*[c for c in ENVELOPE_COLUMNS if c in df.columns]).write.mode(mode).parquet(path)


def as_envelope(df: DataFrame, topic: str | Column, key: Column | None = None, value: Column | None = None,
                headers: Column | None = None, partition: Column | None = None,
                offset: Column | None = None, carry: dict[str, Column] | None = None) -> DataFrame:
    """Shape rows as envelope records for a topic.

    ``partition`` and ``offset`` default to the Spark partition and a
    per-partition sequence, which is how an append assigns log positions;
    the timestamp is the write time. ``carry`` adds typed columns after the
    envelope (for example the decoded record), so one write serves both as
    the topic and as a table; topic readers apply the envelope schema and
    never see them.
    """
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    out = df.select(
        (key if key is not None else F.lit(None)).cast("binary").alias("key"),
        (value if value is not None else F.lit(None)).cast("binary").alias("value"),
        topic_col.cast("string").alias("topic"),
        (partition if partition is not None else F.spark_partition_id()).cast("int").alias("partition"),
        (offset if offset is not None else F.monotonically_increasing_id()).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        (headers if headers is not None else F.array().cast(T.ArrayType(HEADER))).alias("headers"),
        *[c.alias(n) for n, c in (carry or {}).items()],
    )
    return out


def publish(df: DataFrame, path: str, carried: bool = False) -> DataFrame:
    """Write envelope rows to a new topic version and return the topic as read back.

    The folder must be new for each run: a Parquet folder write either commits
    all of its files or none, so a retried job never leaves a second copy.
    With ``carried`` the read-back keeps the columns carried after the envelope.
    """
    df.write.mode("errorifexists").parquet(path)
    if carried:
        return df.sparkSession.read.parquet(path)
    return read_topic(df.sparkSession, path)


def publish_changelog(rows: DataFrame, path: str, topic: str, key: str, value: Column,
                      carry: dict[str, Column] | None = None, partitions: int = 16) -> DataFrame:
    """Publish updates so that reading the log in offset order replays each key's updates in the order of their ``place``.

    A key's records share one topic partition and their offsets are the places (see ``stored_ranks``), so the
    updates of a hot key are written by several tasks.
    """
    return publish(as_envelope(rows, topic, key=F.col(key), value=value, offset=F.col("place"),
                               partition=F.pmod(F.xxhash64(key), F.lit(partitions)), carry=carry), path, carried=True)


def publish_routed(df: DataFrame, path: str) -> DataFrame:
    """Write each row to the topic named in its ``topic`` column and return all topics read back.

    Topics share one table that is sorted by (topic, partition, offset), so the
    number of files follows the data and not the number of names. Read a single
    topic with :func:`read_routed`.
    """
    rows = df.select(*[c for c in ENVELOPE_COLUMNS if c in df.columns])
    return publish(rows.repartitionByRange(*POSITION).sortWithinPartitions(*POSITION), path)


def read_routed(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """One topic of a routed write in log order; files and row groups of other topics are skipped."""
    return read_topic(spark, path).where(F.col("topic") == topic).orderBy("partition", "offset")


def kafka_read_options(bootstrap: str, topics: str, starting: str = "earliest") -> dict[str, str]:
    """Options for reading the same envelope from a broker with Spark's Kafka source."""
    return {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topics,
        "startingOffsets": starting,
        "includeHeaders": "true",
    }


def kafka_write_options(bootstrap: str, topic: str | None = None) -> dict[str, str]:
    """Options for Spark's Kafka sink; without ``topic`` each row's ``topic`` column routes it."""
    opts = {"kafka.bootstrap.servers": bootstrap}
    if topic is not None:
        opts["topic"] = topic
    return opts


def read_kafka(spark: SparkSession, bootstrap: str, topics: str, stream: bool = False,
               starting: str = "earliest") -> DataFrame:
    """Read topics from a broker with Spark's Kafka source, as envelope rows.

    Needs the Kafka connector on the classpath; the rows then feed every
    operator here exactly as Parquet dumps do.
    """
    reader = spark.readStream if stream else spark.read
    rows = reader.format("kafka").options(**kafka_read_options(bootstrap, topics, starting)).load()
    return rows.select(*ENVELOPE_COLUMNS)


def write_kafka(df: DataFrame, bootstrap: str, topic: str | None = None) -> None:
    """Write envelope rows to a broker; without ``topic`` each row's ``topic`` column routes it."""
    cols = [c for c in ("key", "value", "headers") if c in df.columns]
    if topic is None:
        cols.append("topic")
    df.select(*cols).write.format("kafka").options(**kafka_write_options(bootstrap, topic)).save()
