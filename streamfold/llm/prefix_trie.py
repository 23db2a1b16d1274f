"""The trie of conversation prefixes, with totals over every subtree.

A node stands for the first turns that some conversations have in common. Totals are passed upwards by
time-forward processing: nodes come sorted from the deepest level to the root, and each sends its totals
to its parent through a priority queue that hands them out when the parent's turn has come. The queue spills to disk.

* A node's subtree is a shard once few enough conversations pass through the node. The
  shards are settled side by side; what their roots send is added up per parent and settled in a last step over the few
  nodes above them.
* A node that only one conversation reaches has known totals, so only the first one of each such tail
  takes part. That keeps long conversations out of the shards.
* Turns are numbered and prefixes hashed over ranges of about equal size, so no conversation has to fit in one task.
"""

from __future__ import annotations

import heapq
import marshal
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.llm.tables import written
from streamfold.operators.ordered import in_ranges

WORD = r"[^\x20\x09-\x0D]+"
# A shard has at most this many conversations, or this share of all turns if that is more, which
# leaves at most 1 / share nodes above the shards.
SHARD_CONVERSATIONS = 1000
SHARD_SHARE = 1 / 100_000
# Messages that a queue keeps in memory.
QUEUE_SIZE = 200_000
_ROOT = "0"


class Trie(NamedTuple):
    """``nodes``: one row per prefix; ``ends``: for every conversation, the ``node`` of its last turn."""

    nodes: DataFrame
    ends: DataFrame


class SpillingQueue:
    """A priority queue of tuples, the smallest first, with at most ``size`` of them in memory.

    What is too much is written as a sorted run to a temporary file, which belongs to the
    running task alone and is gone when it ends.
    """

    def __init__(self, size: int = QUEUE_SIZE):
        self.size, self.heap, self.runs, self.pushed = size, [], [], 0

    def push(self, priority: tuple, message: tuple) -> None:
        # The running number keeps messages of equal priority from being compared.
        heapq.heappush(self.heap, (priority, self.pushed, message))
        self.pushed += 1
        if len(self.heap) > self.size:
            run = self._stored(sorted(self.heap))
            self.heap = []
            heapq.heappush(self.runs, (next(run), run))

    def pop(self, priority: tuple) -> Iterator[tuple]:
        """All messages of exactly this priority, which must be the least in the queue."""
        while self.heap and self.heap[0][0] == priority:
            yield heapq.heappop(self.heap)[2]
        while self.runs and self.runs[0][0][0] == priority:
            (_, _, message), run = self.runs[0]
            following = next(run, None)
            if following is None:
                heapq.heappop(self.runs)
            else:
                heapq.heapreplace(self.runs, (following, run))
            yield message

    @staticmethod
    def _stored(entries: list[tuple]) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:
            for entry in entries:
                marshal.dump(entry, file)
            file.seek(0)
            for _ in range(len(entries)):
                yield marshal.load(file)


def _over_ranges(rows: DataFrame, order: list[str], value: Column, combined: Column, join: str, name: str) -> DataFrame:
    """``rows`` with ``name``: ``value`` accumulated along ``order`` over each conversation, which may span several ranges.

    ``combined`` accumulates the ranges' totals (column ``total``) in the same way, and the SQL expression ``join`` puts
    ``carried`` and ``local`` together.
    """
    within = Window.partitionBy("range", "conv").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("local", value.over(within))
    earlier = Window.partitionBy("conv").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("range", "conv").agg(value.alias("total"))
    # Only the first conversation of a range can go on from an earlier one, so this side has at most one row per range.
    carried = totals.withColumn("carried", combined.over(earlier)).where("carried is not null").select("range", "conv", "carried")
    return local.join(F.broadcast(carried), ["range", "conv"], "left").withColumn(name, F.expr(join)).drop("local", "carried")


def _prefixes(turns: DataFrame, ranges: int | None) -> DataFrame:
    """Per turn: ``conv``, ``depth`` (from 1), the prefix that ends with it (``a``, ``b``), the one before (``pa``, ``pb``) and its ``words``."""
    order = ["turn", "role", "digest"]
    placed = _over_ranges(in_ranges(turns, ["conv", *order], ranges), order, F.count(F.lit(1)), F.sum("total"),
                          "local + coalesce(carried, 0L)", "depth")
    # A prefix is known by two checksums of its turns and their places, of which the last can be taken off again.
    for lane in "ab":
        placed = placed.withColumn(f"t{lane}", F.xxhash64(F.lit(lane), "depth", "role", "digest"))
    rows = written(placed.select("range", "conv", "depth", "words", "ta", "tb"), "turns")
    for lane in "ab":
        rows = _over_ranges(rows, ["depth"], F.bit_xor(f"t{lane}"), F.bit_xor("total"), "local ^ coalesce(carried, 0L)", lane)
        rows = rows.withColumn(f"p{lane}", F.col(lane).bitwiseXOR(F.col(f"t{lane}")))
    return rows.select("conv", "depth", "words", "a", "b", "pa", "pb")


def _settled(nodes: DataFrame, kind: str, queue_size: int) -> DataFrame:
    """Totals of whole subtrees, each of which lies in one partition.

    ``nodes`` has ``depth``, ``a``, ``b``, ``pa``, ``pb``, ``conv``, ``n_convs``, what has come in from elsewhere (``n_children``, ``n_leaves``,
    ``saved_tokens``, the node's own included) and ``top``, which marks nodes whose parent isn't here.
    """
    names = ["depth", "a", "b", "pa", "pb", "conv", "n_convs", "n_children", "n_leaves", "saved_tokens", "top"]
    types = dict(zip(names, ["long", "long", "long", "long", "long", kind, "long", "long", "long", "long", "boolean"])) | {"parent_conv": kind}

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, schema = SpillingQueue(queue_size), None
        for batch in batches:
            schema = schema or pa.schema([*(batch.schema.field(n) for n in names), pa.field("parent_conv", batch.schema.field("conv").type)])
            done: list[tuple] = []
            for row in zip(*(batch[n].to_pylist() for n in names)):
                depth, a, b, above_a, above_b, conv, members, children, leaves, saved, top = row
                for child in queue.pop((-depth, a, b)):
                    children, leaves, saved = children + 1, leaves + child[8], saved + child[9]
                    done.append((*child, conv))
                    if len(done) == 10_000:
                        yield _batch(done, schema)
                        done = []
                settled = (depth, a, b, above_a, above_b, conv, members, children, leaves or 1, saved, top)
                if top:
                    done.append((*settled, None))
                else:
                    queue.push((1 - depth, above_a, above_b), settled)
            yield _batch(done, schema)

    return (nodes.select(*names).sortWithinPartitions(F.col("depth").desc(), "a", "b")
            .mapInArrow(settle, ", ".join(f"{n} {t}" for n, t in types.items())))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * len(schema), schema)], schema=schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS,
                queue_size: int = QUEUE_SIZE, ranges: int | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text") -> Trie:
    """The trie of all conversations' first turns, from the textless root down.

    Per node: ``node`` (its name), ``conv_id`` (the smallest conversation through it), ``depth``, ``parent_conv_id`` (its parent's
    ``conv_id``, null for the root), ``n_convs``, ``n_children`` and, over its subtree, itself included, ``n_leaves`` and ``saved_tokens``: the words of each
    node's last turn times its conversations but one, which is what sharing the prefixes saves.

    Turns go by number, a null first; turns of equal number by role and then by the text's MD5. Null roles and
    texts are empty. Repeated rows are turns of their own. Rows without a
    conversation id are left out. ``conversations`` may list ids in ``id_column`` besides, to include conversations without turns.
    Ids are integers or text. Without any conversation there is no node.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("conv"), F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
        F.md5(text.cast("binary")).alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    kind = rows.schema["conv"].dataType.simpleString()
    prefixes = written(_prefixes(rows, ranges), "prefixes")
    ids = prefixes.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(id_column)).where(F.col(id_column).isNotNull()))
    last = F.max(F.struct("depth", "a", "b"))
    ends = prefixes.groupBy("conv").agg(last.alias("last"))
    ends = written(ids.distinct().join(ends, "conv", "left").select("conv", "last.*"), "conversations")

    found = written(prefixes.groupBy("depth", "a", "b").agg(
        F.min("pa").alias("pa"), F.min("pb").alias("pb"), F.min("conv").alias("conv"), F.count("*").alias("n_convs"),
        F.max("words").alias("words")), "nodes")
    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(zero.alias(n) for n in ("depth", "a", "b", "pa", "pb")), "conv", "n_convs", zero.alias("words"))
    many = max(shard_conversations, int(prefixes.count() * SHARD_SHARE))

    # The nodes that only one conversation reaches: the first of each tail takes part, the others' totals are known.
    single = found.where("n_convs = 1")
    tails = written(single.groupBy("conv").agg(F.min("depth").alias("first"), F.max("depth").alias("last")), "tails")
    single = single.join(tails, "conv").withColumn("n_children", (F.col("depth") < F.col("last")).cast("long"))
    rest = single.where("depth > first").select("depth", "a", "b", "conv", "n_convs", "n_children", F.lit(1).cast("long").alias("n_leaves"),
                                                zero.alias("saved_tokens"), F.col("conv").alias("parent_conv"))

    # The nodes above the shards: at most 1 / SHARD_SHARE, because a turn belongs to one node.
    upper = written(found.where(F.col("n_convs") > many).unionByName(root), "upper-nodes")
    keys = F.broadcast(upper.select("depth", "a", "b"))
    shards = prefixes.join(keys, ["depth", "a", "b"], "left_anti").groupBy("conv").agg(F.min(F.struct("depth", "a", "b")).alias("shard"))
    own = (F.col("n_convs") - 1) * F.col("words")
    lower = (found.where(f"n_convs between 2 and {many}").withColumn("n_children", zero).withColumn("n_leaves", zero)
             .unionByName(single.where("depth = first").drop("first", "last").withColumn("n_leaves", F.lit(1).cast("long")))
             .join(keys, ["depth", "a", "b"], "left_anti").join(shards, "conv")
             .withColumn("saved_tokens", own).withColumn("top", F.col("shard") == F.struct("depth", "a", "b")))
    lower = written(_settled(lower.repartition("shard"), kind, queue_size), "shards")

    sent = lower.where("top").groupBy(F.col("depth") - 1, "pa", "pb").agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")).toDF(
        "depth", "a", "b", "n_children", "n_leaves", "sent")
    over = upper.join(sent, ["depth", "a", "b"], "left").na.fill(0, ["n_children", "n_leaves", "sent"]).withColumn(
        "saved_tokens", F.col("sent") + own).withColumn("top", F.col("depth") == 0)
    over = _settled(over.coalesce(1), kind, queue_size)
    parents = F.broadcast(upper.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv").alias("above")))
    below = lower.join(parents, ["depth", "pa", "pb"], "left").withColumn(
        "parent_conv", F.when(F.col("top"), F.col("above")).otherwise(F.col("parent_conv")))

    names = rest.columns
    nodes = rest.unionByName(below.select(*names)).unionByName(over.select(*names)).select(
        _node().alias("node"), F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens")
    return Trie(nodes, ends.select(F.coalesce(_node(), F.lit(_ROOT)).alias("node"), F.col("conv").alias("conv_id")))


def _node() -> Column:
    return F.when(F.col("depth") == 0, F.lit(_ROOT)).when(
        F.col("depth").isNotNull(), F.concat_ws("-", F.col("depth").cast("string"), F.hex("a"), F.hex("b")))
