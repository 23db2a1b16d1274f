"""Digests of long lists that no task holds as a whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values that are joined into one piece of text.
PIECE_VALUES = 10_000


def list_digests(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Per value of the text column ``group``: the SHA-256 (``sha256``, lower-case hex) of its ``value`` s, ascending, comma-joined.

    A group's values are sorted over many tasks and joined into pieces there. Only the pieces
    of a group, ready to be hashed one after the other, meet in one task.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, values = batch["group"].to_pylist(), batch["value"].to_pylist()
            starts = [i for i in range(len(groups)) if i == 0 or groups[i] != groups[i - 1]]
            starts = [k for a, b in zip(starts, [*starts[1:], len(groups)]) for k in range(a, b, PIECE_VALUES)]
            ends = [*starts[1:], len(groups)]
            yield pa.record_batch([batch["group"].take(pa.array(starts, pa.int64())), batch["value"].take(pa.array(starts, pa.int64())),
                                   pa.array([",".join(map(str, values[a:b])) for a, b in zip(starts, ends)], pa.string())], ["group", "first", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done: list[tuple[str, str]] = []
            for name, piece in zip(batch["group"].to_pylist(), batch["piece"].to_pylist()):
                if running is not None and name == current:
                    running.update(b"," + piece.encode())
                    continue
                if running is not None:
                    done.append((current, running.hexdigest()))
                current, running = name, hashlib.sha256(piece.encode())
            yield pa.record_batch([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["group", "sha256"])
        if running is not None:
            yield pa.record_batch([pa.array([current]), pa.array([running.hexdigest()])], ["group", "sha256"])

    named = rows.where(F.col(group).isNotNull()).select(F.col(group).alias("group"), F.col(value).alias("value"))
    kind = named.schema["value"].dataType.simpleString()
    pieces = named.repartitionByRange("group", "value").sortWithinPartitions("group", "value").mapInArrow(join, f"group string, first {kind}, piece string")
    return (pieces.repartition("group").sortWithinPartitions("group", "first").mapInArrow(digest, "group string, sha256 string")
            .withColumnRenamed("group", group))
