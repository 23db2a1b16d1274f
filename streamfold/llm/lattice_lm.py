"""A language model over an existing subword vocabulary that sums over all segmentations of a text.

Piece probabilities come from the training texts. A word's probability is the sum
over all ways to cut it into pieces, by a forward recursion in log space; a text's is
the product over its words and its end. Each distinct word is scored once.

Texts are first coded in chunks against a word list of their own. Only those lists,
not the texts, meet across the cluster to get the words' counts and scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.llm.tables import short_batches, text_slices, written

# Text bytes that share one word list.
CHUNK_BYTES = 32 << 20
# Words of a list that are handed over at a time.
WORD_ROWS = 50_000
SPACE = "▁"


class PieceLattice:
    """Log10 probabilities of words from those of pieces.

    ``pieces`` maps a piece to its log10 probability, bytes (as ``<0x41>``) included: they
    spell characters that no piece covers.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.known: dict[str, float | None] = {}
        self.longest = max(map(len, pieces), default=1)
        for piece, score in pieces.items():
            for n in range(1, len(piece)):
                self.known.setdefault(piece[:n], None)
            self.known[piece] = score

    def score(self, word: str) -> float:
        """Log10 of the sum over all segmentations of the products of their pieces' probabilities."""
        text = SPACE + word
        # Paths end at most one piece ahead, so a long word needs no more places than its longest piece has.
        known, size, here, n = self.known, len(text), 0.0, min(len(text), self.longest) + 1
        arriving: list[list[float]] = [[] for _ in range(n)]
        arriving[0].append(0.0)
        for i in range(size + 1):
            paths = arriving[i % n]
            arriving[i % n] = []
            if len(paths) == 1:
                here = paths[0]
            else:
                top = max(paths)
                here = top + math.log10(sum([10.0 ** (p - top) for p in paths]))
            if i == size:
                break
            if known.get(text[i]) is None:
                arriving[(i + 1) % n].append(here + sum(self.pieces[f"<0x{b:02X}>"] for b in text[i].encode()))
            for j in range(i + 1, size + 1):
                part = text[i:j]
                if part not in known:
                    break
                score = known[part]
                if score is not None:
                    arriving[j % n].append(here + score)
        return here


def _coded(docs: DataFrame, id_column: str, text_column: str, held_out: Column) -> tuple[DataFrame, DataFrame]:
    """Texts as word numbers (``chunk``, ``id``, ``held_out``, ``codes``) and the chunks' word lists
    (``chunk``, ``code``, ``word``, ``trained``: its count in training texts)."""
    names = ["kind", "chunk", "id", "held_out", "codes", "code", "word", "trained"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, nothing = TaskContext.get().partitionId() << 32, 0, pa.nulls
        places: dict[bytes, int] = {}
        counts, kind = np.zeros(0, np.int64), pa.null()

        def word_list() -> Iterator[pa.RecordBatch]:
            words = pa.array(list(places), pa.binary()).cast(pa.string())
            for at in range(0, len(words), WORD_ROWS):
                part = words.slice(at, WORD_ROWS)
                n = len(part)
                yield pa.record_batch(
                    [pa.array(["word"] * n, pa.string()), pa.array([chunk] * n, pa.int64()), nothing(n, kind), nothing(n, pa.bool_()), nothing(n, pa.binary()),
                     pa.array(np.arange(at, at + n, dtype=np.int32)), part, pa.array(counts[at:at + n])], names)

        for part in text_slices(batches):
            words = [(t or "").encode().lower().split() for t in part["text"].to_pylist()]
            sizes = [len(w) for w in words]
            found, distinct = pd.factorize(np.array([w for text in words for w in text], dtype=object))
            place = np.fromiter((places.setdefault(w, len(places)) for w in distinct), np.int64, len(distinct))
            trained = np.repeat(~np.array(part["held_out"].to_pylist(), bool), sizes)
            counts = np.concatenate([counts, np.zeros(len(places) - len(counts), np.int64)])
            counts[place] += np.bincount(found[trained], minlength=len(distinct))
            codes, ends, rows, kind = place[found].astype("<u4"), np.cumsum(sizes), part.num_rows, part["id"].type
            yield pa.record_batch(
                [pa.array(["text"] * rows, pa.string()), pa.array([chunk] * rows, pa.int64()), part["id"], part["held_out"],
                 pa.array([codes[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary()),
                 nothing(rows, pa.int32()), nothing(rows, pa.string()), nothing(rows, pa.int64())], names)
            size += part["text"].nbytes
            if size >= CHUNK_BYTES:
                yield from word_list()
                places, counts, chunk, size = {}, counts[:0], chunk + 1, 0
        yield from word_list()

    rows = short_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = rows.schema["id"].dataType.simpleString()
    coded = written(rows.mapInArrow(code, f"kind string, chunk long, id {kind}, held_out boolean, codes binary, code int, word string, trained long"), "coded-texts")
    return (coded.where("kind = 'text'").select("chunk", "id", "held_out", "codes"),
            coded.where("kind = 'word'").select("chunk", "code", "word", "trained"))


def _piece_scores(vocabulary: DataFrame, vocabulary_path: str, ends: int) -> tuple[dict[str, float], float]:
    """Log10 probabilities of the pieces and of a text's end, each counted once more than it occurs."""
    import sentencepiece

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
        total = np.zeros(model.get_piece_size())
        for batch in batches:
            found = model.encode(batch["word"].to_pylist(), num_threads=1)
            weights = np.repeat(batch["trained"].to_numpy(), [len(f) for f in found])
            total += np.bincount([i for f in found for i in f], weights, minlength=len(total))
        pieces = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pieces), pa.array(total[pieces].astype(np.int64))], ["piece", "n"])

    counted = (vocabulary.where("trained > 0").select("word", "trained").mapInArrow(count, "piece long, n long")
               .groupBy("piece").agg(F.sum("n").alias("n")).collect())
    counts = {r["piece"]: r["n"] for r in counted}
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    total = math.log10(sum(counts.values()) + ends + len(usable) + 1)
    return ({model.id_to_piece(i): math.log10(counts.get(i, 0) + 1) - total for i in usable}, math.log10(ends + 1) - total)


def score_texts(docs: DataFrame, held_out: Column, vocabulary_path: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of those that aren't ``held_out``.

    ``vocabulary_path`` names a sentencepiece model whose pieces the lattice uses. Words
    are what stands between ASCII white space, with A-Z lower-cased, and each text has one end token after them.
    Per row: id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (single words with add-one smoothing) and ``score`` (the lattice). Null texts are
    empty; repeated rows all count and each get a row; a null ``held_out`` counts as false.
    """
    texts, words = _coded(docs, id_column, text_column, held_out)
    vocabulary = written(words.groupBy("word").agg(F.sum("trained").alias("trained")), "vocabulary")
    ends = texts.where("not held_out").count()
    known = vocabulary.agg(F.sum("trained"), F.count_if(F.col("trained") > 0)).first()
    train_tokens = (known[0] or 0) + ends
    floor = math.log10(train_tokens + known[1] + (ends > 0) + 1)
    pieces, end_score = _piece_scores(vocabulary, vocabulary_path, ends)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def marginal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(shared.value)
        for batch in batches:
            yield pa.record_batch([batch["word"], batch["trained"], pa.array(map(lattice.score, batch["word"].to_pylist()), pa.float64())],
                                  ["word", "trained", "score"])

    scored = vocabulary.mapInArrow(marginal, "word string, trained long, score double")
    lists = words.select("chunk", "code", "word").join(scored, "word").select(
        F.col("chunk").alias("list"), "code", "trained", "score")

    def total(texts: pa.Table, words: pa.Table) -> pa.Table:
        counts, scores = np.zeros(words.num_rows, np.int64), np.zeros(words.num_rows)
        code = words["code"].to_numpy()
        counts[code], scores[code] = words["trained"].to_numpy(), words["score"].to_numpy()
        base = np.log10(counts + 1) - floor
        rows = []
        for codes in texts["codes"].to_pylist():
            found = np.frombuffer(codes, "<u4")
            rows.append((len(found) + 1, int((counts[found] > 0).sum()) + (ends > 0), train_tokens,
                         float(base[found].sum()) + math.log10(ends + 1) - floor, float(scores[found].sum()) + end_score))
        return pa.table([texts["id"], texts["held_out"], *map(pa.array, zip(*rows))],
                        ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.groupBy("chunk").cogroup(lists.groupBy("list"))
            .applyInArrow(total, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("id", id_column))
