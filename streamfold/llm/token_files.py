"""Token-id files: whole documents' ids in id order, Simple-8b coded, written and read by Spark.

A file row is a segment of consecutive documents. Readers need no other row to
decode it, and can decode single blocks of it by the block list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.llm import simple8b
from streamfold.llm.pieces import encoder
from streamfold.llm.tables import short_batches, text_slices

# Text bytes that one segment covers, one document at least.
SEGMENT_BYTES = 4 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write every document's token ids and ``end_id`` to ``path``, in ascending id order.

    Parts follow each other in id order, as do segments in a part. Null texts
    count as empty, null ids come first, and rows with the same id are all kept.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, first = encoder(tokenizer_path), 0
        end = np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        for rows in text_slices(batches, limit=SEGMENT_BYTES):
            found = [ids + end for ids in tokens.ids([t or "" for t in rows["text"].to_pylist()])]
            coded = simple8b.encode(np.frombuffer(b"".join(found), "<u4"))
            yield pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([coded.size], pa.int64()),
                 pa.ListArray.from_arrays([0, rows.num_rows], rows["id"]),
                 pa.array([[len(ids) // 4 for ids in found]], pa.list_(pa.int64())),
                 *(pa.array([x.astype("<u8").tobytes()], pa.binary()) for x in (coded.words, coded.blocks, coded.escapes))],
                ["part", "first", "size", "ids", "sizes", "words", "blocks", "escapes"])
            first += coded.size

    rows = short_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(code, f"part int, first long, size long, ids array<{kind}>, sizes array<long>, words binary, blocks binary, escapes binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Per document of the files: its id, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit, with the end id)."""
    files = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                sizes = np.array(part["sizes"][0].as_py(), np.int64)
                words, blocks, escapes = (np.frombuffer(part[c][0].as_py(), "<u8") for c in ("words", "blocks", "escapes"))
                values = simple8b.decode(simple8b.Coded(words, blocks.astype(np.int64), escapes, part["size"][0].as_py()))
                flat = values.astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                ids = [flat[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.record_batch(
                    [pa.array(part["part"].to_pylist() * len(ids), pa.int32()), part["ids"].flatten(),
                     pa.array(ends - sizes + part["first"][0].as_py()), pa.array(sizes), pa.array(ids, pa.binary())],
                    ["part", "id", "within", "n_tokens", "ids"])

    # One row per part: the ids in all parts before it. A write has few parts, so this side is always small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("size").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    kind = files.schema["ids"].dataType.elementType.simpleString()
    found = (files.select("part", "first", "size", "ids", "sizes", "words", "blocks", "escapes")
             .mapInArrow(decode, f"part int, id {kind}, within long, n_tokens long, ids binary"))
    return found.join(F.broadcast(parts), "part").select(
        F.col("id").alias(id_column), (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids")
