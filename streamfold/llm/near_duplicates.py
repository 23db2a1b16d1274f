"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document's sketch is the ``SKETCH`` smallest values of one hash function over its
shingles. Inverted lists of the sketch values propose which documents may be
alike, union sketches estimate the similarity, and the full sets decide.

* Documents with equal sets are one class from the start.
* Two similar documents share a known number of sketch values, so only each
  document's rarest values need lists. Passages that many documents share are
  common, and so rarely get there.
* The lists' documents are joined into candidate clusters by one link each, never
  by all pairs. A cluster beyond ``BLOCK`` documents is compared block against
  block in separate tasks, which return one link for each document at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from math import ceil, comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamfold.llm.components import connected_components
from streamfold.llm.tables import short_batches, text_slices, written

WORDS = 5
SKETCH = 64
# Documents of one candidate cluster that a task compares with each other or with as many others.
BLOCK = 1000
# Chance that a pair of just the wanted similarity shares too few sketch values to be compared.
MISS = 1e-8


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """The set of a text's shingles as sorted 64-bit hashes.

    Words are what stands between ASCII white space, with A-Z lower-cased. A text of
    fewer than ``words`` words is one shingle; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    words = min(words, len(hashes))
    joined = np.zeros(len(hashes) - words + 1, np.uint64)
    for k in range(words):
        joined = (joined ^ joined >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(joined)]
    joined = (joined ^ joined >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(joined ^ joined >> np.uint64(32))


def least_shared(similarity: Fraction, sketch: int = SKETCH, miss: float = MISS) -> int:
    """Values that the sketches of two texts of this similarity share, but for a chance of ``miss``.

    Each of the union's smallest values is in both sets with that probability.
    """
    p, below = float(similarity), 0.0
    for n in range(sketch + 1):
        below += comb(sketch, n) * p ** n * (1 - p) ** (sketch - n)
        if below > miss:
            return n
    return sketch


def _bits(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits per set, in 64-bit words; equal values share a place and places follow the values' order."""
    places = np.unique(np.concatenate(sets), return_inverse=True)[1]
    out = np.zeros((len(sets), (int(places.max(initial=0)) // 64 + 1) * 64), bool)
    out[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), places] = True
    return np.packbits(out, axis=1, bitorder="little").view("<u8")


def link_similar(sets: list[np.ndarray], left: list[int], right: list[int], similarity: Fraction,
                 sketch: int = SKETCH, miss: float = MISS) -> list[int]:
    """Per set, the first one that it is linked with, directly or over others; pairs are one of ``left`` and one of ``right``."""
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    sketches, sizes = _bits([s[:sketch] for s in sets]), np.array([len(s) for s in sets])
    enough, up, down = least_shared(similarity, sketch, miss), similarity.numerator, similarity.denominator
    others = np.array(right)
    for i in left:
        # Sets whose sizes alone allow the similarity.
        near = others[(up * sizes[others] <= down * sizes[i]) & (up * sizes[i] <= down * sizes[others]) & (others != i)]
        near = near[[root(j) != root(i) for j in near.tolist()]] if len(near) else near
        if not len(near):
            continue
        # The union's sketch: words of bits up to the one in which the union reaches the sketch's size.
        union = np.bitwise_count(sketches[i] | sketches[near]).astype(np.int32).cumsum(axis=1)
        inside = np.concatenate([np.ones((len(near), 1), bool), union[:, :-1] < sketch], axis=1)
        shared = (np.bitwise_count(sketches[i] & sketches[near]) * inside).sum(axis=1, dtype=np.int64)
        wanted = np.where(union[:, -1] >= sketch, enough, up * union[:, -1] // down)
        for j in near[shared >= wanted].tolist():
            a, b = root(i), root(j)
            if a != b:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if down * common >= up * (len(sets[i]) + len(sets[j]) - common):
                    parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(sets))]


def _sketches(rows: DataFrame, words: int, sketch: int) -> DataFrame:
    """Per row: id, number of shingles, a digest of the whole set (null if it is empty) and the sketch."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = [shingle_hashes(t, words) for t in part["text"].to_pylist()]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.record_batch([part["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array([s[:sketch].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                  ["id", "n_shingles", "digest", "sketch"])

    kind = rows.schema["id"].dataType.simpleString()
    return written(rows.mapInArrow(summarize, f"id {kind}, n_shingles long, digest binary, sketch array<long>"), "sketches")


def _candidates(classes: DataFrame, similarity: Fraction, sketch: int) -> DataFrame:
    """(``a``, ``b``): documents on one inverted list, each with the list's first document."""
    values = classes.select("id", "digest", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    share = float(similarity)
    # Of a small set the sketch is the whole set, and so may be that of any set similar to it.
    needed = F.when(F.col("size") < share * sketch, F.ceil(F.col("size") * share)).otherwise(least_shared(similarity, sketch))
    own = Window.partitionBy("digest", "id")
    listed = (values.join(shared, "value")
              .withColumn("rank", F.row_number().over(own.orderBy("docs", "value")))
              .withColumn("unshared", F.col("size") - F.count("*").over(own))
              .where(F.col("unshared") + F.col("rank") <= F.col("size") - needed + 1))
    listed = written(listed.select("value", "id"), "lists")
    first = listed.groupBy("value").agg(F.min("id").alias("b"))
    return listed.join(first, "value").select(F.col("id").alias("a"), "b").where("a != b").distinct()


def _verified(rows: DataFrame, clusters: DataFrame, similarity: Fraction, words: int, sketch: int, block: int) -> DataFrame:
    """(``a``, ``b``) links that join all similar documents of each cluster, found on full sets."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = clusters.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster"), "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    members = written(members, "members")
    # The ids alone are small enough to reach every task, so that other texts aren't moved.
    texts = rows.join(written(members.select("id"), "member-ids"), "id", "left_semi").join(members, "id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = texts.select("id", "text", "cluster", "block", other.alias("other")).select(
        "id", "text", "cluster", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, blocks = table["id"].combine_chunks(), table["block"].to_pylist()
        sets = [shingle_hashes(t, words) for t in table["text"].to_pylist()]
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        left, right = ([n for n, b in enumerate(blocks) if b == x] for x in (i, j))
        found = link_similar(sets, left, right, similarity, sketch)
        linked = [n for n, first in enumerate(found) if n != first]
        return pa.table([ids.take(pa.array(linked, pa.int64())), ids.take(pa.array([found[n] for n in linked], pa.int64()))], ["a", "b"])

    kind = rows.schema["id"].dataType.simpleString()
    return tasks.groupBy("cluster", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, similarity: Fraction = Fraction(85, 100), words: int = WORDS, sketch: int = SKETCH,
                    block: int = BLOCK, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have at least this Jaccard
    ``similarity``. ``component_id`` is the smallest id that a document reaches over links, itself
    included, and the document with that id is kept. Texts without words are linked
    with nothing. Rows that repeat an id are texts of one document; rows without an id are
    kept, without a component.
    """
    rows = short_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = _sketches(rows, words, sketch)
    classes = written(sketches.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("first")), "classes")
    firsts = sketches.join(classes, (sketches["digest"] == classes["digest"]) & (sketches["id"] == classes["first"])).select(
        "id", sketches["digest"], "sketch")
    clusters = connected_components(_candidates(firsts, similarity, sketch))
    components = connected_components(_verified(rows.where("id is not null"), clusters, similarity, words, sketch, block))
    by_class = classes.join(components, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (sketches.select("id", "n_shingles", "digest").join(by_class, "digest", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
