"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.tables import written

# A node with more links than this is a hub, or with more than this share of all links if that is more. So there are
# at most 2 / HUB_SHARE hubs.
HUB_LINKS = 500
HUB_SHARE = 1 / 100_000


def connected_components(edges: DataFrame, hub_links: int = HUB_LINKS) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of the edges (``a``, ``b``).

    Each round links the neighbours of every node to the smallest of them, first the
    larger ones, then the smaller ones, until all links of a component lead to its
    smallest node. That takes about as many rounds as the logarithm of its size.
    """
    links = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _summary(links)
    while True:
        hub = max(hub_links, int(state[0] * HUB_SHARE))
        both = links.union(links.select("b", "a"))
        larger = written(_with_least(both.where("b > a"), both, hub).select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct(), "larger-neighbours")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = _with_least(larger, larger, hub).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(smaller.union(least).distinct(), "links")
        before, state = state, _summary(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _with_least(rows: DataFrame, links: DataFrame, hub: int) -> DataFrame:
    """``rows`` with ``m``, the smallest neighbour of their ``a`` over ``links``.

    The links of a hub stay where they are and get its neighbour by a broadcast; only those of other nodes are moved.
    """
    least = links.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    hubs = F.broadcast(least.where(F.col("n") > hub).select("a", "m"))
    others = rows.join(hubs.select("a"), "a", "left_anti").join(least.where(F.col("n") <= hub).select("a", "m"), "a")
    return rows.join(hubs, "a").unionByName(others)


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
