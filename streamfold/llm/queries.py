"""The operators applied to whole tables: each query takes a session and the folder that holds them.

Tokenizer files lie in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.centroids import cluster_vectors
from streamfold.llm.decontaminate import find_contamination, is_contaminated
from streamfold.llm.fingerprints import compare_edits
from streamfold.llm.language_id import fit_language_model, identify_languages
from streamfold.llm.lattice_lm import score_texts
from streamfold.llm.near_duplicates import near_duplicates
from streamfold.llm.packing import pack, token_pieces
from streamfold.llm.secret_scan import KINDS, scan_secrets
from streamfold.llm.token_counts import token_counts
from streamfold.llm.token_files import read_token_files, write_token_files
from streamfold.llm.url_filter import Rule, filter_urls
from streamfold.llm.warc import page_of, read_archives, write_archives
from streamfold.session import work_dir

URL_RULES = (Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
             Rule("com/fr/", "allow"), Rule("com/de/", "block"))
# Globs of hosts that no rule decides on but whose names give them away.
SPAM_HOSTS = ("*spam**", "*pills**", "*casino**")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _fold(of: int) -> Column:
    """A document's fold, from 0 to before ``of``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 2048 tokens."""
    return token_counts(_documents(spark, tables), tokenizer_file("word_bpe_49k.json"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return filter_urls(spark.read.parquet(f"{tables}/pages.parquet"), URL_RULES, SPAM_HOSTS)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = scan_secrets(_documents(spark, tables))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    assign, access, hexadecimal, entropy = (F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS)
    return found.select("doc_id", assign, access, hexadecimal, F.sha2(listed(of(*KINDS[:3])), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), entropy)


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document under a model of six of seven folds."""
    return score_texts(_documents(spark, tables), _fold(7) == 2, tokenizer_file("piece_bpe_32k.model"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint, and how near it is to that of an edited form and of the next document."""
    return compare_edits(_documents(spark, tables))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place, length and checksum in token files written in id order and read back."""
    path = work_dir(spark, "token-files")
    write_token_files(_documents(spark, tables), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, by a model of three of four folds."""
    docs = _documents(spark, tables)
    model = fit_language_model(docs.where(_fold(4) != 2))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    pieces = token_pieces(_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pack(pieces).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words and items shared with the benchmark, and whether they make up a twentieth of it."""
    found = find_contamination(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    return near_duplicates(_documents(spark, tables))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as read back from web archives that hold each shared payload once."""
    path = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return read_archives(spark, path).select(
        page_of(F.col("record_id")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of(F.col("refers_to")).cast("long").alias("refers_to"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's cluster and distance, with the clusters' inertias and a digest of their centroids."""
    found = cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
