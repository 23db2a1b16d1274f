"""Word operators over text topics: tokens, counts, the per-token changelog and sketches."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions.codec import encode_long
from streamfold.functions.text import utf8_text, word_tokens
from streamfold.operators.ordered import DEFAULT_OFFSET_SPAN, attach_scalar, offset_bucket, running_count


def tokenize(records: DataFrame, value: str = "value") -> DataFrame:
    """One row per token: partition, offset, pos (0-based), word.

    ``records`` must hold one row per record (see ``sources.topics.records``).
    """
    return records.select(
        "partition", "offset",
        F.posexplode(word_tokens(utf8_text(value))).alias("pos", "word"),
    )


def count_words(tokens: DataFrame) -> DataFrame:
    """All-time count per word; the map-side partial count absorbs hot words."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_changelog(tokens: DataFrame, span: int = DEFAULT_OFFSET_SPAN, counted: DataFrame | None = None) -> DataFrame:
    """Per-token running count: each token with its word's count up to and including it.

    Order is (partition, offset, pos). Ranks come from offset buckets, so a
    word holding a large share of tokens is still spread over many tasks.
    ``counted`` (``word``, ``count``) holds counts from earlier tokens to go on from.
    """
    return running_count(
        tokens, keys=["word"], order=["partition", "offset", "pos"],
        buckets=[F.col("partition"), offset_bucket("offset", span)], name="count", counted=counted,
    ).select("partition", "offset", "pos", "word", "count")


def text_changelog(records: DataFrame, span: int = DEFAULT_OFFSET_SPAN, counted: DataFrame | None = None) -> DataFrame:
    """The changelog of :func:`word_changelog`, made from whole records: texts are moved between tasks, not their tokens.

    A text takes a fraction of the room of its tokens with their positions. Tokens are counted per word and offset
    range; each range then gets its records together with the counts its words start from, and goes on from there.
    ``records`` (``partition``, ``offset``, ``value``) are read twice, so they should be stored.
    """
    spot = ["partition", "_range"]
    texts = records.select("partition", offset_bucket("offset", span).alias("_range"), "offset", "value")
    held = (texts.select(*spot, F.explode(word_tokens(utf8_text("value"))).alias("word"))
            .groupBy("word", *spot).agg(F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy("word").orderBy(*spot).rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("word", *spot, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    if counted is not None:
        starts = starts.join(counted.select("word", "count"), "word", "left").select(
            "word", *spot, (F.col("_start") + F.coalesce("count", F.lit(0))).alias("_start"))
    ranges = texts.unionByName(starts.where("_start > 0"), allowMissingColumns=True).repartition(*spot)
    words = F.when(F.col("_start").isNull(), word_tokens(utf8_text("value"))).otherwise(F.array("word"))
    so_far = (Window.partitionBy(*spot, "word").orderBy(F.col("_start").desc_nulls_last(), "offset", "pos")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranges.select(*spot, "offset", "_start", F.posexplode(words).alias("pos", "word"))
            .withColumn("count", F.sum(F.coalesce("_start", F.lit(1))).over(so_far))
            .where(F.col("_start").isNull()).select("partition", "offset", "pos", "word", "count"))


def count_records(counts: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """Count rows as count-topic records: key = UTF-8 word, value = 8-byte big-endian count."""
    return counts.select(F.col(word).cast("binary").alias("key"), encode_long(count).alias("value"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words; ties by word in UTF-8 byte order.

    Planned as a per-partition top-k merged once (TakeOrderedAndProject). The
    at most ``k`` rows left are ranked by sorting them as one bounded array,
    so no window runs over an unpartitioned input.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    entry = F.struct((-F.col("count")).alias("neg"), F.col("word").alias("word"))
    ranked = top.agg(F.sort_array(F.collect_list(entry)).alias("l")).select(F.posexplode("l").alias("i", "e"))
    return ranked.select((F.col("i") + 1).alias("rank"), F.col("e.word").alias("word"), (-F.col("e.neg")).alias("count"))


def distinct_words_approx(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (relative std. error ``rsd``)."""
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


_HH_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("tokens", T.LongType()),
])


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Each estimate undercounts by at most (tokens seen) / (capacity + 1).
    Summaries of partitions merge by adding counters.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        total = 0
        for batch in batches:
            total += len(batch)
            for word, n in batch["word"].value_counts(sort=False, dropna=False).items():
                counters[word] = counters.get(word, 0) + int(n)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {w: c - cut for w, c in counters.items() if c > cut}
        out = pd.DataFrame({"word": list(counters), "n": list(counters.values())})
        out["tokens"] = 0
        yield pd.concat([out, pd.DataFrame({"word": [None], "n": [0], "tokens": [total]})], ignore_index=True)
    return summarize


def heavy_hitters(tokens: DataFrame, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Words with at least ``share`` of all tokens, with counts within ``error`` x tokens.

    Memory per task is bounded by the summary size, and only the summaries
    (capacity x partitions rows) are shuffled. A word is reported when its
    estimate reaches ``share - error/2``: estimates never overcount and
    undercount by at most ``error/2`` of the tokens, so every word at ``share``
    is reported, and none below ``share - error/2``.
    """
    capacity = int(2 / error)
    summaries = tokens.select("word").mapInPandas(_misra_gries(capacity), _HH_SCHEMA)
    merged = summaries.groupBy("word").agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens"))
    total = merged.where(F.col("word").isNull()).select(F.col("tokens").alias("_total"))
    words = merged.where(F.col("word").isNotNull())
    return (attach_scalar(words, total)
            .where(F.col("n") >= (F.lit(share) - F.lit(error) / 2) * F.col("_total"))
            .select("word", F.col("n").cast("double").alias("est_count")))


def trending(tokens: DataFrame, k: int = 20) -> DataFrame:
    """Per ``day``, the ``k`` words whose share of all tokens rose most clearly since the day before.

    ``tokens`` has ``day`` and ``word``. The score is the log-likelihood ratio of the word's counts on the two days
    against one common share; words whose share didn't rise are left out, as are days whose day before has no tokens.
    Ties go by word in UTF-8 byte order. Each task keeps its own best ``k`` words of a day before they meet.
    """
    counts = tokens.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("day").agg(F.sum("count").alias("all"))
    before = counts.select(F.date_add("day", 1).alias("day"), "word", F.col("count").alias("count_before"))
    days = totals.join(totals.select(F.date_add("day", 1).alias("day"), F.col("all").alias("all_before")), "day")
    a, b, all_a, all_b = (F.col(c).cast("double") for c in ("count", "count_before", "all", "all_before"))
    share = (a + b) / (all_a + all_b)
    score = 2 * (a * F.ln(a / (all_a * share)) + F.when(b > 0, b * F.ln(b / (all_b * share))).otherwise(0.0))
    risen = counts.join(before, ["day", "word"], "left").na.fill(0, ["count_before"]).join(days, "day").where(a / all_a > b / all_b)
    best = Window.partitionBy("day").orderBy(F.col("score").desc(), "word")
    return (risen.withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("day", "rank", "word", "count", "score"))
