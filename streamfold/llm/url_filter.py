"""URL filtering by glob rules that one bit-parallel automaton tests all at once.

Rules are packed into the bits of 64-bit masks (multiword Shift-And): a bit is on
when its rule has matched up to that character. One shift, one OR and one AND per
URL character advance all rules over a whole batch of URLs.

A glob matches the canonical URL, which is the lower-cased host followed by the
path. ``*`` stands for any characters within the host (no ``/``), ``**`` for any
characters at all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` for a host and its subdomains where the path starts with the rule's, as in ``example.org/en/``."""

    target: str
    verdict: str

    def globs(self) -> list[str]:
        return [f"{self.target}**", f"*.{self.target}**"]


class GlobAutomaton:
    """Which of many globs match each of many texts (UTF-8)."""

    def __init__(self, globs: Sequence[str]):
        self.globs = list(globs)
        places: list[tuple[int | None, str]] = []  # the byte a bit stands for, and the wildcard before it
        first, last, self.open_end = [], [], []
        for glob in self.globs:
            first.append(len(places))
            parts = glob.replace("**", "\0").encode()
            wild = ""
            for byte in parts:
                if byte in b"\0*":
                    wild = "any" if byte == 0 or wild == "any" else "host"
                else:
                    places.append((byte, wild))
                    wild = ""
            places.append((None, wild))  # the end of the text
            last.append(len(places) - 1)
        size = -(-len(places) // 64)
        self.first, self.last = np.array(first), np.array(last)
        # step: the byte moves the automaton on to this bit; stay: a wildcard before the bit swallows the byte.
        step, stay = np.zeros((257, size * 64), bool), np.zeros((257, size * 64), bool)
        for bit, (byte, wild) in enumerate(places):
            step[256 if byte is None else byte, bit] = True
            if wild:
                stay[:256, bit] = True
                stay[ord("/"), bit] = wild == "any"
        self.step, self.stay = _words(step), _words(stay)
        start = np.zeros(size * 64, bool)
        start[self.first] = True
        self.start = _words(start[None])[0]

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row per text and a column per glob: True where the glob matches the whole text."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order], np.int64)
        # ``waiting`` has bit i on when all before place i has matched and place i is next.
        waiting = np.tile(self.start, (len(texts), 1))
        done = np.zeros_like(waiting)
        flat = np.frombuffer(b"".join(texts[i] for i in order) + b"\0", np.uint8)
        starts = np.cumsum(lengths) - lengths
        live = len(texts)
        for at in range(int(lengths[0]) + 1 if len(texts) else 0):
            ending = np.searchsorted(-lengths, -at, side="left")
            done[ending:live] = waiting[ending:live] & self.step[256]
            live = int(ending)
            if not live:
                break
            byte = flat[starts[:live] + at]
            now = waiting[:live]
            moved = now & self.step[byte]
            shifted = moved << np.uint64(1)
            shifted[:, 1:] |= moved[:, :-1] >> np.uint64(63)
            waiting[:live] = shifted | (now & self.stay[byte])
        found = np.empty((len(texts), len(self.globs)), bool)
        found[order] = (done[:, self.last // 64] >> (self.last % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
        return found


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def filter_urls(pages: DataFrame, rules: Sequence[Rule], blocked: Sequence[str] = (), default: str = "allow",
                id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Per row: its id, host, path, the longest rule that fits (or null) and the verdict.

    The host is what stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, with A-Z lower-cased; the path follows up to ``?`` or ``#``. Both are empty
    for a null URL or one without ``://``. Where no rule fits, a URL that one of the
    ``blocked`` globs matches is blocked and any other gets ``default``. Of two rules
    of one length, the one listed first wins. Repeated rows are each judged.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_column), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = pages.select(F.col(id_column).alias("id"),
                        F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()).alias("host"),
                        F.regexp_extract(url, pattern, 2).alias("path"))
    ranked = sorted(rules, key=lambda r: -len(r.target))
    globs = [g for r in ranked for g in r.globs()]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton([*globs, *blocked])
        for batch in batches:
            urls = [(h + p).encode() for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            found = automaton.matches(urls)
            fits = found[:, :len(globs)].reshape(len(urls), len(ranked), 2).any(axis=2)
            best = np.where(fits.any(axis=1), fits.argmax(axis=1), -1).tolist()
            bad = found[:, len(globs):].any(axis=1).tolist()
            yield pa.record_batch(
                [batch["id"], batch["host"], batch["path"],
                 pa.array([ranked[b].target if b >= 0 else None for b in best], pa.string()),
                 pa.array([ranked[b].verdict if b >= 0 else "block" if x else default for b, x in zip(best, bad)], pa.string())],
                ["id", "host", "path", "rule", "verdict"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", id_column))
