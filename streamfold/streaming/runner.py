"""Running streaming queries to the end of the available input, and idempotent changelog sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamfold.sources.writes import exists


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def prepare(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    Dedup positions, running counts and latest values grow with the data;
    RocksDB keeps them on local disk with changelog checkpoints instead of in
    executor memory. The provider is fixed per checkpoint, so it is set before
    a query first starts.
    """
    current = spark.conf.get(_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` from ``checkpoint``, process everything available, then stop.

    A later call with the same checkpoint resumes where this one ended: the
    checkpoint holds the source offsets, the state and the sink's commit log.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def run_live(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` from ``checkpoint`` and leave it running: new input is processed as it arrives."""
    return writer.option("checkpointLocation", checkpoint).start()


def open_log(spark: SparkSession, path: str, schema: str) -> None:
    """Make sure that a changelog of :func:`batch_folder_sink` can be read before its first micro-batch."""
    if not exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(f"{path}/batch=-1")


def live_view(spark: SparkSession, name: str, sql: str, **logs: str) -> DataFrame:
    """Register ``sql`` as the temporary view ``name`` that follows its changelogs, and return it as of now.

    In ``sql``, ``{log}`` stands for the changelog folder ``log``. Spark keeps such a view as text, so each query of
    the view lists the folders again and sees every micro-batch finished by then.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS " + sql.format(**{k: f"parquet.`{p}`" for k, p in logs.items()}))
    return spark.table(name)


def batch_folder_sink(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``<path>/batch=<id>``.

    Writing the folder of a batch id replaces it, so a retried micro-batch
    leaves the output as if it had run once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if transform is None else transform(batch)
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch folders of a changelog written by :func:`batch_folder_sink`, with ``batch``.

    Empty when no micro-batch has written yet.
    """
    full = f"{schema}, batch long"
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(f"{path}/batch=*")
