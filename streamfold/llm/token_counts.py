"""Token counts of whole texts for a given tokenizer."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.pieces import encoder
from streamfold.llm.tables import short_batches, text_slices


def token_counts(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, UTF-8 bytes, tokens, and whether it has more than ``max_tokens``.

    Rows reach the tokenizer in runs balanced by bytes; long texts are cut at
    spaces where the cut changes no token, and only lengths come back. Counts
    hold no begin, end or padding tokens; a special token's string inside a text
    counts as the tokenizer reads it. A null text counts as empty, repeated rows
    each keep their row, and an empty table gives an empty result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        for part in text_slices(batches):
            lengths = tokens.lengths([t or "" for t in part["text"].to_pylist()])
            size = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
            yield pa.record_batch([part["id"], size, pa.array(lengths, pa.int64())],
                                  ["id", "n_bytes", "n_tokens"])

    rows = short_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_column)
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))
