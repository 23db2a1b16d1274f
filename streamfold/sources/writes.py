"""Exactly-once appends to file topics.

A topic folder holds one sub-folder per committed write, named by a write id
the caller chooses (a batch id, a job run id). A Parquet folder write commits
all of its files or none (``_SUCCESS`` marks the commit), so a retried write
with the same id finds the commit and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a folder write at ``path`` has committed."""
    fs, hpath = _fs_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(hpath))


def append_once(df: DataFrame, topic_dir: str, write_id: str) -> bool:
    """Append ``df`` to the topic folder as write ``write_id`` unless that write already committed.

    Returns True when this call wrote the rows. A failed attempt leaves no
    ``_SUCCESS`` marker and is overwritten by the retry.
    """
    target = f"{topic_dir.rstrip('/')}/write={write_id}"
    if committed(df.sparkSession, target):
        return False
    df.write.mode("overwrite").parquet(target)
    return True
