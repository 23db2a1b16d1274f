"""Language identification: a sparse multinomial logistic regression on TF-IDF weights of character n-grams.

Training follows the regularised leader (FTRL) under an elastic-net penalty, and a
temperature fitted on rows set aside turns scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.tables import short_batches, text_slices

# Hash buckets of n-grams of 1 to 3 characters.
BUCKETS = 1 << 16
# Labelled rows per language that the classifier is trained on (about, at most). Document
# frequencies come from all labelled rows.
ROWS_PER_LANGUAGE = 1000
EPOCHS = 2
# A model has a column of weights for each language.
MAX_LANGUAGES = 500
UNKNOWN = "und"

# ASCII characters as they count: letters as they are, all others as a space.
_PLAIN = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


class Penalty(NamedTuple):
    """FTRL's learning rate and its elastic-net penalty."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01


class LanguageModel(NamedTuple):
    """``weights`` has a row per bucket and one for the bias, and a column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        buckets, values = vector(text, self.idf)
        return _softmax((values @ self.weights[buckets]) / self.temperature)


def ngram_buckets(text: str) -> np.ndarray:
    """The bucket of every n-gram of 1 to 3 characters; case, digits and signs don't count."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    chars = np.where(chars < 128, _PLAIN[np.minimum(chars, 127)], chars)
    mix, found, gram = np.uint32(0x9E3779B1), [], chars
    for n in range(3):
        if n:
            gram = gram[:-1] * np.uint32(0x01000193) + chars[n:]
        found.append((gram + np.uint32(n)) * mix >> np.uint32(16))
        if len(chars) <= n + 1:
            break
    return np.concatenate(found)


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets in ``text`` and their TF-IDF weights, of Euclidean length 1; the bias comes last."""
    counts = np.bincount(ngram_buckets(text), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    values = counts[buckets] * idf[buckets]
    values /= max(float(np.sqrt(values @ values)), 1e-12)
    return np.append(buckets, BUCKETS), np.append(values, 1.0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], idf: np.ndarray, penalty: Penalty = Penalty(),
          epochs: int = EPOCHS) -> LanguageModel:
    """Fit on four fifths of the rows, in their order, and the temperature on the rest."""
    languages = sorted(set(labels))
    answers = [languages.index(x) for x in labels]
    vectors = [vector(t, idf) for t in texts]
    kept = [i for i in range(len(texts)) if i % 5 or len(texts) < 10]
    z, n = np.zeros((BUCKETS + 1, len(languages))), np.zeros((BUCKETS + 1, len(languages)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        over = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty.l1, 0)
        return -over / ((penalty.beta + np.sqrt(n[at])) / penalty.alpha + penalty.l2)

    for _ in range(epochs):
        for i in kept:
            buckets, values = vectors[i]
            w = weights(buckets)
            error = _softmax(values @ w)
            error[answers[i]] -= 1
            gradient = values[:, None] * error
            squares = n[buckets] + gradient ** 2
            z[buckets] += gradient - (np.sqrt(squares) - np.sqrt(n[buckets])) / penalty.alpha * w
            n[buckets] = squares
    fitted = weights(slice(None))
    aside = [i for i in range(len(texts)) if i not in set(kept)] or kept
    scores = np.array([vectors[i][1] @ fitted[vectors[i][0]] for i in aside])
    right = np.array([answers[i] for i in aside])

    def loss(temperature: float) -> float:
        return -float(np.log(_softmax(scores / temperature)[np.arange(len(aside)), right] + 1e-12).mean())

    return LanguageModel(languages, idf, fitted.astype(np.float32), min(np.geomspace(0.05, 20, 121).tolist(), key=loss))


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """Documents that have each bucket, over all rows of ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in text_slices(batches):
            for text in part["text"].to_pylist():
                if text:
                    present = np.zeros(BUCKETS, bool)
                    present[ngram_buckets(text)] = True
                    total += present
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "docs"])

    out = np.zeros(BUCKETS, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).collect():
        out[row["bucket"]] = row["docs"]
    return out


def fit_language_model(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, id_column: str = "doc_id",
                       text_column: str = "text", label_column: str = "lang") -> LanguageModel | None:
    """A model of the languages in ``labelled``; rows without text or label don't count, and without any there is no model.

    Document frequencies cover all rows. The classifier is fitted in one task on
    about ``rows_per_language`` rows of each language, chosen by a hash of the id. More
    than ``MAX_LANGUAGES`` different labels are an error.
    """
    rows = short_batches(labelled).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull())
    sizes = rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} different values")
    if not sizes:
        return None
    shares = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], rows_per_language / r["count"])))
    picked = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(1 << 30) < shares[F.col("lang")]
    sample = rows.where(picked & F.col("text").isNotNull())
    frequencies = _document_frequencies(rows)
    idf = np.log((1 + frequencies.max()) / (1 + frequencies)) + 1

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch["text"].to_pylist()
            labels += batch["lang"].to_pylist()
        if texts:
            model = train(texts, labels, idf)
            yield pa.record_batch([pa.array([model.languages]), pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.temperature])],
                                  ["languages", "weights", "temperature"])

    order = F.xxhash64("id", F.lit(1))
    found = (sample.repartition(1).sortWithinPartitions(order, "text").select("text", "lang")
             .mapInArrow(fit, "languages array<string>, weights binary, temperature double").collect())
    if not found:
        return None
    weights = np.frombuffer(found[0]["weights"], np.float32).reshape(BUCKETS + 1, -1)
    return LanguageModel(found[0]["languages"], idf.astype(np.float32), weights, found[0]["temperature"])


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text",
                       language: str = "lang_pred", score: str = "score") -> DataFrame:
    """The rows with their ``language`` and ``score``, its calibrated probability, in columns of these names.

    Only the text counts. A null text or one without any letter is ``und`` with
    score 0, as are all texts without a model. Columns of ``docs`` with these two names are replaced.
    """
    docs = short_batches(docs).drop(language, score)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches, text_column):
            languages, scores = [], []
            for text in part[text_column].to_pylist():
                if model is None or not text or not any(map(str.isalpha, text)):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    p = model.probabilities(text)
                    languages.append(model.languages[int(p.argmax())])
                    scores.append(min(1.0, float(p.max())))
            yield pa.record_batch([*part.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                  [*part.schema.names, language, score])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(identify, f"{fields}, `{language}` string, `{score}` double")
