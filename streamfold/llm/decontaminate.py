"""Benchmark passages in training texts, found with a distributed positional inverted index.

The index holds, for each word of the benchmark, where it stands in which
document. A passage is looked up from its rarest words: their lists, shifted by
the words' places in the passage, are intersected first, and only the few
alignments left are compared word by word. All steps are joins and aggregates on
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.llm.tables import written

WINDOW = 13
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and all characters beyond ASCII, with A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def passages(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """A row per word of each item: ``item`` (a number), ``item_id``, ``place``, ``term`` and the item's ``size`` in words."""
    rows = items.select(F.monotonically_increasing_id().alias("item"), F.col(id_column).alias("item_id"),
                        words(F.col(text_column)).alias("words"))
    return written(rows.select("item", "item_id", F.size("words").alias("size"), F.posexplode("words").alias("place", "term")), "passages")


def build_index(docs: DataFrame, terms: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Postings of the ``terms`` in all documents: ``term``, ``doc`` (a row number) and ``place``.

    Each document also has one posting of the empty term, at the place after its
    last word, with its ``id``. Every file is a segment sorted by term, so that
    looking up a few terms reads a few row groups.
    """
    wanted = written(terms.select("term").union(terms.sparkSession.createDataFrame([("",)], "term string")).distinct(), "terms")
    rows = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_column).alias("id"), words(F.col(text_column)).alias("words"))
    postings = rows.select("doc", "id", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("place", "term")).join(wanted, "term")
    return written(postings.select("term", "doc", "place", F.when(F.col("term") == "", F.col("id")).alias("id"))
                   .sortWithinPartitions("term", "doc", "place"), "index")


def find_near(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Documents (``doc``, ``item``) that have all words of an item, each at most ``slop`` words off its place in it.

    ``phrases`` is what :func:`passages` returns. Shifted places are dealt into
    overlapping stretches, so that no list of a whole document or word comes together.
    """
    shifted = index.select("term", "doc", "place").join(phrases.select("item", "size", "term", F.col("place").alias("offset")), "term")
    start = F.col("place") - F.col("offset")
    stretch = F.floor(start / (slop + 1))
    found = (shifted.select("doc", "item", "size", F.struct(start.alias("start"), "offset").alias("hit"),
                            F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
             .groupBy("doc", "item", "size", "stretch").agg(F.collect_set("hit").alias("hits")))
    whole = F.exists("hits", lambda first: F.size(F.array_distinct(F.transform(
        F.filter("hits", lambda h: h["start"].between(first["start"], first["start"] + slop)), lambda h: h["offset"]))) == F.col("size"))
    return found.where(whole).select("doc", "item").distinct()


def _alignments(index: DataFrame, phrases: DataFrame, window: int) -> DataFrame:
    """(``doc``, ``item``, ``start``) where the two rarest words of some window of the item stand in their places.

    ``start`` is where the item's first word would stand.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    rarest = F.array_sort(F.collect_list(F.struct("n", "place", "term")).over(ahead))
    pairs = (phrases.join(frequency, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
             .select("item", "size", "place", rarest.alias("words"))
             .where(F.col("place") <= F.greatest(F.col("size") - window, F.lit(0)))
             .where(F.col("words")[0]["n"] > 0)
             .select("item", F.col("words")[0].alias("a"), F.coalesce(F.get("words", F.lit(1)), F.col("words")[0]).alias("b"))
             .select("item", F.col("a.term").alias("term"), F.col("a.place").alias("offset"),
                     F.col("b.term").alias("next_term"), F.col("b.place").alias("next_offset")).distinct())
    pairs = written(pairs, "rarest-words")
    lists = index.select("term", "doc", "place")
    first = lists.join(pairs, "term").select(
        "doc", "item", (F.col("place") - F.col("offset")).alias("start"), "next_term", "next_offset")
    following = lists.join(pairs.select(F.col("next_term").alias("term")).distinct(), "term").select(
        F.col("term").alias("next_term"), "doc", F.col("place").alias("next_place"))
    first = first.withColumn("next_place", F.col("start") + F.col("next_offset"))
    return written(first.join(following, ["doc", "next_place", "next_term"]).select("doc", "item", "start").distinct(), "alignments")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                       text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``n_hit`` (words in any benchmark passage) and ``items`` (sorted ids, as strings).

    A passage is ``window`` consecutive words of an item, or all words of a shorter
    one. Null texts have no words, and items without words match nothing. Every row
    of ``docs`` gives one row, repeated ids included; repeated items count once, and
    those without an id add hits but no item.
    """
    phrases = passages(benchmark, item_id_column, item_text_column)
    index = build_index(docs, phrases, id_column, text_column)
    aligned = _alignments(index, phrases, window)
    expected = aligned.join(phrases, "item").select(
        "doc", "item", "item_id", "size", "start", "term", (F.col("start") + F.col("place")).alias("place"))
    # Only documents with an alignment matter from here on; their postings are few.
    near = written(aligned.select("doc").distinct(), "aligned-documents")
    matched = index.select("term", "doc", "place").join(near, "doc").join(expected, ["doc", "place", "term"])
    alignment = Window.partitionBy("doc", "item", "start")
    run = F.col("place") - F.row_number().over(alignment.orderBy("place"))
    length = F.count("*").over(Window.partitionBy("doc", "item", "start", "run"))
    hits = (matched.withColumn("run", run).withColumn("length", length)
            .where(F.col("length") >= F.least(F.col("size"), F.lit(window))))
    by_doc = hits.groupBy("doc").agg(F.count_distinct("place").alias("n_hit"),
                                     F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (index.where(F.col("term") == "").select("doc", F.col("id").alias(id_column), F.col("place").cast("long").alias("n_words"))
            .join(by_doc, "doc", "left")
            .select(id_column, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated(n_words: Column, n_hit: Column, share: int = 20) -> Column:
    """Whether benchmark passages make up at least one ``share``-th of a document's words."""
    return (n_hit > 0) & (share * n_hit >= n_words)
