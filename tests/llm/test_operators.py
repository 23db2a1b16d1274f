"""The operators on small tables with odd rows, against plain-Python versions."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute_force
from streamfold.llm import queries
from streamfold.llm.components import connected_components
from streamfold.llm.decontaminate import build_index, find_contamination, find_near, passages
from streamfold.llm.fingerprints import with_next
from streamfold.llm.language_id import fit_language_model, identify_languages
from streamfold.llm.lattice_lm import score_texts
from streamfold.llm.near_duplicates import near_duplicates
from streamfold.llm.packing import pack, pack_sequences, sequences, token_pieces
from streamfold.llm.secret_scan import redact_secrets, scan_secrets
from streamfold.llm.token_counts import token_counts
from streamfold.llm.token_files import read_token_files, write_token_files
from streamfold.llm.url_filter import Rule, filter_urls

PASSAGE = " ".join(f"word{i}" for i in range(30))
LONG = " ".join(f"Ein{i % 977} und{i % 31}" for i in range(20_000))
ROWS = [(1, None), (2, ""), (3, " \n "), (4, PASSAGE), (5, PASSAGE.upper() + "  "), (6, PASSAGE + " and one more"), (7, "one two"),
        (8, "One\ttwo"), (9, LONG), (10, "the the the the " * 20), (11, "x " + " ".join(PASSAGE.split()[5:18]) + " y"),
        (12, " ".join(PASSAGE.split()[5:17])), (13, "É, été; 12-3"), (40, PASSAGE)]
ITEMS = [(1, PASSAGE), (2, "one two"), (3, None), (4, "the the the"), (5, ""), (None, "12 3"), (1, PASSAGE)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents whose further columns have the names that operators use themselves."""
    return spark.createDataFrame([(i, t, "s", 1, "k") for i, t in ROWS], "doc_id long, text string, id string, score int, word string").repartition(3)


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def rows(df):
    """The rows as tuples, in order."""
    return sorted(tuple(r) for r in df.collect())


def test_near_duplicates(docs):
    want = [(d, n, c, d == c) for d, n, c in brute_force.components(ROWS)]
    assert rows(near_duplicates(docs)) == want
    assert rows(near_duplicates(docs, block=2)) == want
    assert near_duplicates(docs.limit(0)).isEmpty()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7)], "a long, b long")
    for hub_links in (3, 500):
        assert rows(connected_components(edges, hub_links)) == [(i, 0) for i in range(41)] + [(90, 90), (100, 90)]


def test_contamination(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert rows(find_contamination(docs, items)) == sorted(brute_force.contamination(ROWS, ITEMS))
    assert find_contamination(docs.limit(0), items).isEmpty()
    assert find_contamination(docs, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "a red big fox runs"), (2, "red fox"), (3, "fox red"), (4, "red a b c fox")], "doc_id long, text string")
    phrases = passages(spark.createDataFrame([(1, "red fox")], "item_id long, text string"))
    index = build_index(docs, phrases)
    ids = index.where("term = ''").select("doc", "id")
    found = {slop: [r.id for r in find_near(index, phrases, slop).join(ids, "doc").orderBy("id").collect()] for slop in (0, 1, 3)}
    assert found == {0: [2], 1: [1, 2], 3: [1, 2, 3, 4]}


def test_likelihoods(docs, tokenizers):
    found = score_texts(docs, F.col("doc_id") % 3 == 1, f"{tokenizers}/piece_bpe_32k.model")
    got = rows(found.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"))
    want = brute_force.unigram_scores(ROWS, {i for i, _ in ROWS if i % 3 == 1})
    assert [g[:4] for g in got] == [w[:4] for w in want] and [g[4] for g in got] == pytest.approx([w[4] for w in want])
    assert found.where("score >= 0 or isnan(score)").isEmpty()
    assert score_texts(docs.limit(0), F.lit(False), f"{tokenizers}/piece_bpe_32k.model").isEmpty()


def test_token_counts_files_and_sequences(spark, docs, tokenizers, scratch):
    path = f"{tokenizers}/byte_bpe_50k.json"
    from tokenizers import Tokenizer
    ids = {i: Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for i, t in ROWS}
    assert rows(token_counts(docs, path, 100)) == [(i, len((t or "").encode()), len(ids[i]), len(ids[i]) > 100) for i, t in ROWS]
    write_token_files(docs, f"{scratch}/files", path, end_id=7)
    start, want = 0, []
    for i, _ in ROWS:
        want.append((i, start, len(ids[i]) + 1, np.array([*ids[i], 7], "<u4").tobytes()))
        start += len(ids[i]) + 1
    assert [(*r[:3], bytes(r[3])) for r in rows(read_token_files(spark, f"{scratch}/files"))] == want
    packed = pack(token_pieces(docs, path, end_id=7, capacity=64), 64, open_bins=4, pieces_per_task=500)
    whole = {r.sequence_id: bytes(r.ids) for r in sequences(packed).collect()}
    assert max(map(len, whole.values())) <= 4 * 64
    back = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.piece == 0 or r.length == 64
        back[r.doc_id] = back.get(r.doc_id, b"") + whole[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]
    assert back == {i: np.array([*x, 7], "<u4").tobytes() for i, x in ids.items()}
    assert token_counts(docs.limit(0), path).isEmpty() and pack(token_pieces(docs.limit(0), path, 7)).isEmpty()


def test_sequences_built_while_packing_equal_the_plan(docs, tokenizers):
    pieces = token_pieces(docs, f"{tokenizers}/byte_bpe_50k.json", end_id=7, capacity=64)
    built = pack_sequences(pieces, 64, open_bins=4, pieces_per_task=500).collect()
    assert sorted((r.sequence_id, r.length, bytes(r.ids)) for r in built) == [
        (s, n, bytes(ids)) for s, n, ids in rows(sequences(pack(pieces, 64, open_bins=4, pieces_per_task=500)))]
    assert pack_sequences(pieces.limit(0)).isEmpty()


def test_packed_documents_carry_their_ids(spark, tokenizers, scratch, docs, monkeypatch):
    plans = []
    monkeypatch.setattr(queries, "pack", lambda pieces: plans.append(pack(pieces)) or plans[-1])
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = queries.packed_documents(spark, scratch).collect()
    whole = {r.sequence_id: bytes(r.ids) for r in sequences(plans[0]).collect()}
    assert [r.ids_crc32 for r in found] == [zlib.crc32(whole[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]) for r in found]


def test_next_text(docs):
    texts = [t or "" for _, t in ROWS]
    assert rows(with_next(docs)) == [(i, t, n) for (i, _), t, n in zip(ROWS, texts, [texts[-1], *texts])]
    assert with_next(docs.limit(0)).isEmpty()


def test_languages(spark):
    data = [(i, " ".join(["the", "and", "that"][i % 3:] * 5) if i % 2 else " ".join(["und", "der", "nicht"][i % 3:] * 5), "en" if i % 2 else "de") for i in range(60)]
    docs = spark.createDataFrame([*data, (90, None, "en"), (91, "12 ½²①Ⅷ ?!", None), (92, "", "de")], "doc_id long, text string, lang string")
    model = fit_language_model(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert all(found[i][0] == lang and 0.5 < found[i][1] <= 1 for i, _, lang in data)
    assert [found[i] for i in (90, 91, 92)] == [("und", 0.0)] * 3
    assert fit_language_model(docs.limit(0)) is None
    assert identify_languages(docs, None).select("lang_pred").distinct().collect()[0][0] == "und"


def test_secrets(spark):
    # Credentials below are made up for the test.
    docs = spark.createDataFrame([(1, "my secret=abcdef1 here"), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.doc_id, [tuple(s) for s in r.spans]) for r in scan_secrets(docs).orderBy("doc_id").collect()] == [(1, [(3, 17, "assign")]), (2, []), (3, [])]
    assert [r.text for r in redact_secrets(docs).orderBy("doc_id").collect()] == ["my [secret] here", None, ""]


def test_urls(spark):
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/12", "http://evil.net/x.org/", "no url", None, "http://org", "x://org/?a://b", "http://best-pills.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("org/", "allow"), Rule("example.org/es/", "block")]
    assert rows(filter_urls(pages, rules, ["*pills*/**"])) == [
        (0, "a.example.org", "/es/1", "example.org/es/", "block"), (1, "example.org", "/en/12", "org/", "allow"),
        (2, "evil.net", "/x.org/", None, "allow"), (3, "", "", None, "allow"), (4, "", "", None, "allow"),
        (5, "org", "", None, "allow"), (6, "org", "/", "org/", "allow"), (7, "best-pills.net", "/", None, "block")]


def test_spam_hosts_are_blocked_without_a_path(spark):
    urls = ["http://casino.example", "http://my-casino.example?x=1", "http://casino.example/", "http://news.example/casino"]
    found = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), queries.URL_RULES, queries.SPAM_HOSTS)
    assert [r[-1] for r in rows(found)] == ["block", "block", "block", "allow"]
