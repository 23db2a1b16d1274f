"""Locality-sensitive fingerprints of texts: a digest of how often hashed byte triplets occur.

Small edits move few of the 256 bucket counts across a quartile, so similar texts
have similar digests, which compare without the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.tables import short_batches, text_slices

BUCKETS = 256
# Mean difference of the bucket codes of unrelated digests (1.25 for each bucket), which counts as no likeness.
UNRELATED = 1.25 * BUCKETS


def fingerprint(text: bytes) -> str:
    """Hex digest: 2 digits for the length (8 steps for each doubling), then 2 bits per bucket for its count's quartile."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    triplets = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    counts = np.bincount(triplets * np.uint32(0x9E3779B1) >> np.uint32(24), minlength=BUCKETS)
    ranked = np.sort(counts)
    quartiles = ranked[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(axis=1).reshape(-1, 4)
    packed = (codes << np.array([0, 2, 4, 6])).sum(axis=1).astype(np.uint8)
    length = min(255, round(8 * float(np.log2(len(text) + 1))))
    return f"{length:02x}{packed.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """1 for equal digests down to 0 for those that differ as much as unrelated ones or more.

    The difference is the sum over buckets of how many quartiles their codes lie
    apart, and 4 for each doubling between the lengths.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(d), np.uint8) for d in (a, b))
    shifts = np.array([0, 2, 4, 6])
    codes = [(d[1:, None] >> shifts & 3).astype(np.int64) for d in (x, y)]
    apart = np.abs(codes[0] - codes[1]).sum() + abs(int(x[0]) - int(y[0])) / 2
    return 1.0 - min(1.0, float(apart) / UNRELATED)


def with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``text`` and ``next_text``: the text of the next row by descending id; after the last comes the first.

    Ids are cut into ranges, one per task, and only the top row of a range is
    copied, to the range above it. Null texts count as empty. Rows with equal ids
    stand in the order of their texts; rows with a null id come last.
    """
    spark = docs.sparkSession
    rows = short_batches(docs).select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.select(F.col(id_column).cast("double").alias("id"))
                      .approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    key = F.col("id").cast("double")
    placed = F.when(F.col("id").isNull(), 0).otherwise(
        1 + F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < key)) if cuts else F.lit(1))
    rows = rows.select("id", "text", placed.cast("int").alias("range"))
    # A row for each range at most: its first id, and the range whose last row precedes it.
    tops = sorted(((r["range"], r["id"]) for r in rows.groupBy("range").agg(F.max("id").alias("id")).collect()), key=lambda top: top[0])
    if not tops:
        return rows.select("id", "text", F.col("text").alias("next_text"))
    above = [r for r, _ in tops[1:]] + [tops[0][0]]
    kind = rows.schema["id"].dataType.simpleString()
    guests = F.broadcast(spark.createDataFrame(
        [(r, i, up) for (r, i), up in zip(tops, above)], f"top_range int, top_id {kind}, above int"))
    copies = rows.join(guests, (F.col("range") == F.col("top_range")) & F.col("id").eqNullSafe(F.col("top_id")))
    both = rows.select("id", "text", "range", F.lit(False).alias("guest")).unionByName(
        copies.select("id", "text", F.col("above").alias("range"), F.lit(True).alias("guest")))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in text_slices(batches):
            ids, texts, following, places = [], [], [], []
            for i, text, place, guest in zip(*(part[c].to_pylist() for c in ("id", "text", "range", "guest"))):
                if last and last[2] == place and not last[3]:
                    ids.append(last[0])
                    texts.append(last[1])
                    following.append(text)
                last = i, text, place, guest
            yield pa.record_batch([pa.array(ids, part["id"].type), pa.array(texts, pa.string()), pa.array(following, pa.string())],
                                  ["id", "text", "next_text"])

    return (both.repartitionById(max(r for r, _ in tops) + 1, F.col("range"))
            .sortWithinPartitions("range", "guest", F.col("id").desc_nulls_last(), "text")
            .mapInArrow(pair, f"id {kind}, text string, next_text string"))


def compare_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    A text's edited form has its last third replaced by as many characters from the
    start of the next row's text (by descending id), or all of it if that is shorter. Per row: id,
    ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness of the text's fingerprint to
    the edited form's (``near_edited``) and the next text's (``near_next``).
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text, following in zip(part["text"].to_pylist(), part["next_text"].to_pylist()):
                cut = len(text) // 3
                edited = (text[:len(text) - cut] + following[:cut]).encode()
                own, changed, other = fingerprint(text.encode()), fingerprint(edited), fingerprint(following.encode())
                rows.append((len(text), hashlib.sha256(edited).hexdigest(), own, changed, likeness(own, changed), likeness(own, other)))
            yield pa.record_batch([part["id"], *map(pa.array, zip(*rows))],
                                  ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    pairs = with_next(docs, id_column, text_column)
    return pairs.mapInArrow(compare, f"id {pairs.schema['id'].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
                            "edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("id", id_column)
