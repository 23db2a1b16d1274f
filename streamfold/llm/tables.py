"""Small helpers the operators share: written intermediate tables and Arrow column access."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from streamfold.session import work_dir

BATCH_ROWS = 1000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared work folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of what came before.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_batches(docs: DataFrame) -> DataFrame:
    """The same rows, in a session that hands at most ``BATCH_ROWS`` at a time to Python.

    Spark's usual 10,000 rows of whole texts, several times copied, would fill an executor's memory.
    """
    name, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", docs.sparkSession.conf
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return docs


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``limit`` bytes of text each, one row at least."""
    for batch in batches:
        texts = batch.column(column)
        start, size = 0, 0
        for i, n in enumerate(pc.binary_length(texts).to_pylist()):
            if i > start and size + (n or 0) > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)
        pa.default_memory_pool().release_unused()
