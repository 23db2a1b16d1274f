"""Secrets in texts: fixed patterns, and strings too random to be words.

Besides the patterns, long strings of letters, digits and a few signs are
judged by the Shannon entropy of a window that slides over them. Random keys stay
above a bound that depends on the characters in use; words and repetitions don't.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.tables import short_batches, text_slices

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# Characters in the window; shorter strings aren't judged.
WINDOW = 20


class CharacterClass(NamedTuple):
    """Strings of these characters only count as random from ``bits`` of entropy per character on.

    Capitals and small letters must each make up a share of ``each_case`` at least.
    """

    pattern: re.Pattern[str]
    bits: float
    each_case: float = 0.0


# From narrow to wide; the first that a whole candidate fits applies. Digits alone never
# count, as account numbers look as random as keys. Names of joined words have few capitals.
CLASSES = (CharacterClass(re.compile(r"[0-9]+"), math.inf),
           CharacterClass(re.compile(r"[A-Za-z/_=+-]+"), 3.6, 0.3),
           CharacterClass(re.compile(r"[0-9a-fA-F]+"), 3.0),
           CharacterClass(re.compile(r"[A-Za-z0-9]+"), 3.6),
           CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8))

# Random-looking strings that aren't secrets: UUIDs, content hashes that name their kind, sample keys.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"sha(1|256|384|512)-.*", r".*(EXAMPLE|example).*")

def random_runs(text: str, bits: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Stretches of ``text`` covered by windows of at least ``bits`` of entropy per character.

    Each step updates the counts of the two characters that leave and enter.
    """
    counts: dict[str, int] = {}
    total, runs = 0.0, []
    plogp = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    for end, new in enumerate(text, 1):
        if end > window:
            old = text[end - window - 1]
            n = counts[old] = counts[old] - 1
            total += plogp[n] - plogp[n + 1]
        n = counts[new] = counts.get(new, 0) + 1
        total += plogp[n] - plogp[n - 1]
        if end >= window and math.log2(window) - total / window >= bits:
            start = end - window
            if runs and start <= runs[-1][1]:
                runs[-1] = (runs[-1][0], end)
            else:
                runs.append((start, end))
    return runs


def _mixes_case(text: str, share: float) -> bool:
    return min(sum(map(str.isupper, text)), sum(map(str.islower, text))) >= share * len(text)


def find_secrets(text: str, allowed: re.Pattern[str]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, by start and then kind as in ``KINDS``; code points, end exclusive."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    known = list(spans)
    for m in _CANDIDATE.finditer(text):
        kind = next(c for c in CLASSES if c.pattern.fullmatch(m[0]))
        if kind.bits < math.inf and not allowed.fullmatch(m[0]):
            runs = ((m.start() + a, m.start() + b) for a, b in random_runs(m[0], kind.bits) if _mixes_case(m[0][a:b], kind.each_case))
            spans += [(a, b, "entropy") for a, b in runs if not any(s <= a and b <= e for s, e, _ in known)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per row: its id and ``spans``, an array of (start, end, kind) of the secrets in its whole text.

    ``allowed`` patterns silence random-looking strings that they match whole, not
    the fixed patterns. Null and empty texts have no spans; repeated rows each keep theirs.
    """
    kind = "array<struct<start: long, end: long, kind: string>>"
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    quiet = re.compile("|".join(f"(?:{a})" for a in allowed) or r"(?!)")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t or "", quiet)] for t in part["text"].to_pylist()]
            yield pa.record_batch([part["id"], pa.array(found, spans)], ["id", "spans"])

    rows = short_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return (rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, spans {kind}")
            .withColumnRenamed("id", id_column))


def redact_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, mark: str = "[secret]",
                   text_column: str = "text") -> DataFrame:
    """The rows with each secret in the text replaced by ``mark``; overlapping ones by a single mark.

    All columns and rows stay as they are otherwise; a null text stays null.
    """
    quiet = re.compile("|".join(f"(?:{a})" for a in allowed) or r"(?!)")

    def clean(text: str | None) -> str | None:
        out, done = [], 0
        for start, end, _ in find_secrets(text or "", quiet):
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join([*out, text[done:]]) if out else text

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column):
            at = part.schema.get_field_index(text_column)
            texts = pa.array([clean(t) for t in part.column(at).to_pylist()], part.schema.field(at).type)
            yield part.set_column(at, part.schema.field(at), texts)

    return short_batches(docs).mapInArrow(redact, docs.schema)
