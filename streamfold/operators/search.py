"""Ranked text search over a topic: a stored inverted index and lookups in it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.functions.text import utf8_text
from streamfold.operators.ordered import attach_scalar
from streamfold.session import work_dir

# How soon repeats of a word stop counting, and how much long lines are held back (the usual BM25 settings).
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
# Postings that one task sorts, or scores; larger topics get more tasks.
ROWS_PER_TASK = 1_000_000


def search_words(text: Column | str) -> Column:
    """All words of a text, lower-cased: runs of ASCII letters, digits and underscores."""
    return F.regexp_extract_all(F.lower(F.col(text) if isinstance(text, str) else text), F.lit("([A-Za-z0-9_]+)"), F.lit(1))


def word_runs(words: Column | str) -> Column:
    """Where each word's run begins in a sorted list of words (0-based), followed by the list's size."""
    words = F.col(words) if isinstance(words, str) else words
    begins = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
    return F.concat(begins, F.array(F.size(words)))


def write_line_index(recs: DataFrame, path: str) -> None:
    """Write the word index of a text topic's records (``partition``, ``offset``, ``value``) to the new folder ``path``.

    ``postings`` has a row per word and line: how often the line holds the word (``tf``) and how many words it has
    (``length``). It is sorted by word, so a lookup reads only the row groups of its words, and a word that most lines
    hold is spread over many files. ``words`` has the number of lines per word (``df``), ``lines`` how many lines
    there are and their mean length. Lines without words aren't indexed.

    The lines are written once with their words sorted, so that each line's words are counted where it lies. Their
    number sets the number of tasks that sort the postings, so no task's share grows with the topic.
    """
    spark = recs.sparkSession
    sorted_lines = work_dir(spark, "sorted-lines")
    (recs.select("partition", "offset", F.array_sort(search_words(utf8_text("value"))).alias("w")).where(F.size("w") > 0)
     .select("partition", "offset", "w", word_runs("w").alias("runs")).write.parquet(sorted_lines))
    lines = spark.read.schema("partition int, offset long, w array<string>, runs array<int>").parquet(sorted_lines)
    length = F.element_at("runs", -1)
    lines.agg(F.count(F.lit(1)).alias("n"), F.sum(length).alias("total"), F.sum(F.size("runs") - 1).alias("postings")).select(
        "n", F.try_divide("total", "n").alias("mean_length"), F.coalesce("postings", F.lit(0)).alias("postings")).write.parquet(f"{path}/lines")
    tasks = _tasks(spark.read.parquet(f"{path}/lines").first()["postings"])
    held = F.transform(F.slice("runs", 1, F.size("runs") - 1), lambda begin, i: F.struct(
        F.get("w", begin).alias("word"), (F.get("runs", i + 1) - begin).cast("long").alias("tf")))
    postings = lines.select("partition", "offset", length.alias("length"), F.inline(held))
    postings.repartitionByRange(tasks, "word", "partition", "offset").sortWithinPartitions("word", "partition", "offset").write.parquet(
        f"{path}/postings")
    spark.read.parquet(f"{path}/postings").groupBy("word").agg(F.count(F.lit(1)).alias("df")).write.parquet(f"{path}/words")


def _tasks(rows: int) -> int:
    return max(1, math.ceil(rows / ROWS_PER_TASK))


def search_lines(spark: SparkSession, path: str, lookups: DataFrame, id_: str, text: str, k: int = 10) -> DataFrame:
    """The ``k`` lines of the index in ``path`` that match each lookup best, by BM25: ``id_``, rank, partition, offset, score.

    Every line holding any word of the lookup is scored. Equal scores, rounded to nine decimals, go by position.
    Lookups without words give no row. The looked-up words are written first: Spark then knows their size and broadcasts
    them while they are small, and the number of postings to score, which they tell, sets the number of tasks.
    """
    asked = lookups.select(id_, F.array_sort(F.array_distinct(search_words(text))).alias("_words")).where(F.size("_words") > 0)
    # Texts with the same words are one search, named by the smallest id.
    searches = asked.groupBy("_words").agg(F.min(id_).alias("_search"))
    terms = searches.select("_search", F.explode("_words").alias("word")).join(spark.read.parquet(f"{path}/words"), "word")
    rarity = F.ln(1 + (F.col("n") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighed = attach_scalar(terms, spark.read.parquet(f"{path}/lines")).select(
        "_search", "word", "df", rarity.alias("_weight"), "mean_length")
    asked_words = work_dir(spark, "asked-words")
    weighed.write.parquet(asked_words)
    weighed = spark.read.schema(weighed.schema).parquet(asked_words)
    tasks = _tasks(weighed.agg(F.sum("df")).first()[0] or 0)
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    part = F.col("_weight") * (SATURATION + 1) * F.col("tf") / (F.col("tf") + held_back)
    scored = (spark.read.parquet(f"{path}/postings").join(weighed, "word").select("_search", "partition", "offset", part.alias("_part"))
              .repartition(tasks, "_search", "partition", "offset").groupBy("_search", "partition", "offset")
              .agg(F.round(F.sum("_part"), 9).alias("score")))
    best = Window.partitionBy("_search").orderBy(F.col("score").desc(), "partition", "offset")
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return asked.join(searches, "_words").join(top, "_search").select(id_, "rank", "partition", "offset", "score")
