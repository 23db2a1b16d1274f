"""Packing token sequences of documents into training sequences of a fixed length."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.pieces import encoder
from streamfold.llm.tables import short_batches, text_slices, written

# Pieces that one task packs. Each task leaves at most its open bins partly filled.
PIECES_PER_TASK = 50_000
OPEN_BINS = 256


class BestFit:
    """Bounded-space online best fit over bins of ``capacity``.

    Open bins stand in a bitset by free space. A piece goes to the open bin
    that it leaves with the least free space. When none has room and all
    ``open_bins`` are in use, the fullest closes and an empty one opens.
    ``closed`` holds the bins that the last piece closed.
    """

    def __init__(self, capacity: int, open_bins: int = OPEN_BINS):
        self.capacity, self.open_bins = capacity, open_bins
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_set = 0
        self.open = 0
        self.opened = 0
        self.closed: list[int] = []

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it where a piece of ``length`` goes."""
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece has {length} tokens; a bin holds 1 to {self.capacity}")
        self.closed = []
        fitting = self.free_set >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(free)
        else:
            if self.open == self.open_bins:
                self.closed.append(self._take((self.free_set & -self.free_set).bit_length() - 1))
            free, chosen = self.capacity, self.opened
            self.opened += 1
        if free > length:
            self.by_free[free - length].append(chosen)
            self.free_set |= 1 << (free - length)
            self.open += 1
        else:
            self.closed.append(chosen)
        return chosen, self.capacity - free

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        chosen = bins.pop()
        if not bins:
            self.free_set ^= 1 << free
        self.open -= 1
        return chosen


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token ids, ``end_id`` last, in pieces of at most ``capacity``.

    A longer document is cut so that only its first piece may be shorter than
    ``capacity``. Returns the id, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). A null
    text counts as empty and so gives one piece that holds the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        for part in text_slices(batches):
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, found in enumerate(tokens.ids([t or "" for t in part["text"].to_pylist()])):
                found += end
                n, a = len(found) // 4, 0
                for k in range(-(-n // capacity)):
                    b = a + capacity if k or n % capacity == 0 else n % capacity
                    rows.append(row)
                    pieces.append(k)
                    starts.append(a)
                    lengths.append(b - a)
                    ids.append(found[4 * a:4 * b])
                    a = b
            yield pa.record_batch(
                [part["id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                ["id", "piece", "start", "length", "ids"])

    rows = short_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", id_column))


def pack(pieces: DataFrame, capacity: int = 2048, open_bins: int = OPEN_BINS,
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """The pieces with the sequence (``sequence_id``) and the ``offset`` there that each got.

    ``pieces`` needs a ``length`` column. Rows are spread by a hash, and each task
    packs its share in hash order, so lengths arrive mixed, as online best fit
    needs them. Sequences are filled from offset 0 without gaps. The rows are
    written once first, because their number sets the number of tasks.
    """
    rows = _dealt(pieces, pieces_per_task)
    columns = rows.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = BestFit(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch["length"].to_pylist()]
            yield pa.record_batch(
                [*(batch[c] for c in columns), pa.array([base + b for b, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())], [*columns, "sequence_id", "offset"])

    return rows.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_sequences(pieces: DataFrame, capacity: int = 2048, open_bins: int = OPEN_BINS,
                   pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """The training sequences that :func:`pack` plans, built while packing, so that ids are moved only once.

    ``pieces`` needs ``length`` and ``ids``. Per ``sequence_id``: ``length``, the joined
    ``ids`` and ``pieces``, which lists the other columns of each piece by its ``offset``.
    """
    rows = _dealt(pieces, pieces_per_task)
    columns = [c for c in rows.columns if c != "ids"]
    fields = ", ".join(f"`{c}`: {rows.schema[c].dataType.simpleString()}" for c in columns)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = BestFit(capacity, open_bins), TaskContext.get().partitionId() << 40
        filling: dict[int, list[tuple[bytes, dict]]] = {}
        kind = None

        def built(done: list[tuple[int, list[tuple[bytes, dict]]]]) -> pa.RecordBatch:
            return pa.record_batch(
                [pa.array([base + b for b, _ in done], pa.int64()), pa.array([sum(p["length"] for _, p in parts) for _, parts in done], pa.int64()),
                 pa.array([b"".join(ids for ids, _ in parts) for _, parts in done], pa.binary()),
                 pa.array([[p for _, p in parts] for _, parts in done], kind)], ["sequence_id", "length", "ids", "pieces"])

        for batch in batches:
            kind = pa.list_(pa.struct([("offset", pa.int64()), *((c, batch.schema.field(c).type) for c in columns)]))
            done = []
            for ids, piece in zip(batch["ids"].to_pylist(), batch.select(columns).to_pylist()):
                chosen, offset = bins.place(piece["length"])
                filling.setdefault(chosen, []).append((ids, {"offset": offset, **piece}))
                done += [(b, filling.pop(b)) for b in bins.closed]
            yield built(done)
        if filling:
            yield built(list(filling.items()))

    return rows.mapInArrow(build, f"sequence_id long, length long, ids binary, pieces array<struct<offset: long, {fields}>>")


def _dealt(pieces: DataFrame, pieces_per_task: int) -> DataFrame:
    """The pieces, written once and spread over the packing tasks in hash order."""
    rows = written(pieces.drop("sequence_id", "offset"), "pieces")
    tasks = max(1, math.ceil(rows.count() / pieces_per_task))
    order = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns if c != "ids"])
    return rows.repartition(tasks, order).sortWithinPartitions(order)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: per ``sequence_id``, its ids (little-endian unsigned 32-bit) in order.

    ``packed`` is what :func:`pack` returned for pieces that carry their ``ids``.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
