"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept, as a written table, and returns a
DataFrame. All but the last keep the columns of the documents table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.decontaminate import find_contamination, is_contaminated
from streamfold.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from streamfold.llm.near_duplicates import near_duplicates
from streamfold.llm.packing import pack_sequences, token_pieces
from streamfold.llm.queries import tokenizer_file
from streamfold.llm.secret_scan import redact_secrets
from streamfold.llm.tables import written

# Below this probability a text is in no language that the model knows.
MIN_LANGUAGE_SCORE = 0.35
# Documents whose word shingles are alike to this degree or more count as duplicates.
DUPLICATE_SIMILARITY = Fraction(4, 5)


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts without letters and those that several languages fit about equally.

    The labels in ``docs`` train the model; without any, all documents stay. A text in a language
    that no label names is often taken for one of the others, and stays then.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs
    judged = identify_languages(docs, model, language="its language", score="how sure")
    return judged.where((F.col("its language") != UNKNOWN) & (F.col("how sure") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; rows without an id stay."""
    dropped = written(near_duplicates(docs, DUPLICATE_SIMILARITY).where("not kept").select("doc_id").distinct(), "duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = find_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    dropped = written(found.where(is_contaminated(F.col("n_words"), F.col("n_hit"))).select("doc_id").distinct(), "contaminated")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay. ``n_chars``, if there is one, follows the text."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The training sequences of at most 2048 tokens, each with its token ids and the places of its documents' pieces."""
    return pack_sequences(token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0))


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again as the next one's input."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), f"stage-{name.replace(' ', '-').lower()}")
    return docs
