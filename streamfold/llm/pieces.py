"""Whole-text tokenization through a bounded table of text pieces.

A text is cut where neither byte-level nor word-end BPE joins characters: before a
space that a non-blank character follows, and between letters, digits, signs and a
line end. So a text's tokens are the tokens of its pieces, one after the other. The
cuts are found on the bytes of many texts at once. Each worker process encodes a
piece once and looks it up afterwards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa

# What a byte belongs to. There is no cut beside OTHER bytes, except before a space: among them are apostrophes
# (contractions), the signs of special tokens, most white space, and characters that may combine with the one before.
OTHER, LETTER, DIGIT, SIGN, LINE_END, SPACE = range(6)
_KINDS = np.zeros(256, np.uint8)
for _kind, _characters in ((LETTER, b"[A-Za-z\xc3-\xc5\xd0\xd1]"), (DIGIT, b"[0-9]"), (SIGN, rb"[!-&(-/:;=?@\[-`{}~]"), (LINE_END, b"\n"), (SPACE, b" ")):
    _KINDS[[b for b in range(256) if re.match(_characters, bytes([b]))]] = _kind
# Bytes that start a character which is never white space.
_SOLID = np.array([33 <= b < 127 or 0xC3 <= b < 0xE0 or b > 0xE3 for b in range(256)])

# Words of these letters, with or without a space before, can go to the tokenizer's model alone.
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ſ]+")

# Pieces a worker keeps (about 100 MB): half of them in use, the others from before.
MAX_PIECES = 500_000
# UTF-8 bytes of pieces that go to the tokenizer in one text.
ENCODE_BYTES = 1 << 15


def split_safely(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """The pieces of all texts, end to end, and for each text the number of pieces before it, with their total last."""
    whole = pa.array(texts, pa.string())
    _, ends, data = whole.buffers()
    bounds = np.frombuffer(ends, np.int32)[:len(texts) + 1]
    size = int(bounds[-1]) if len(texts) else 0
    if not size:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8)[:size]
    kinds = _KINDS[raw]
    # Letters of two bytes, but for the signs × and ÷, and İ, whose lower case ends in a mark.
    lead = np.flatnonzero((kinds == LETTER) & (raw > 127))
    pair = raw[lead].astype(np.uint16) << 8 | raw[lead + 1]
    kinds[lead + 1] = kinds[lead] = np.where(np.isin(pair, (0xC397, 0xC3B7, 0xC4B0)), OTHER, LETTER)

    plain = (kinds >= LETTER) & (kinds <= SIGN)
    cut = np.zeros(size, bool)
    cut[1:] = plain[:-1] & (kinds[1:] != kinds[:-1]) & (plain[1:] | (kinds[1:] == LINE_END))
    cut[2:] |= plain[:-2] & (kinds[1:-1] == LINE_END) & plain[2:]
    space = np.flatnonzero(kinds == SPACE)
    a, b, c = (raw.take(space + k, mode="clip") for k in (1, 2, 3))
    # Two frequent groups of signs share their first byte with white space: dashes and quotes, and those of Latin-1.
    solid = _SOLID[a] | (a == 0xE2) & (b == 0x80) & (c >= 0x90) & (c < 0xA8) | (a == 0xC2) & (b > 0xA0)
    cut[space[solid]] = True
    # What follows a text's last byte is another text.
    last = bounds[1:][bounds[1:] > 0] - 1
    cut[last[kinds[last] == SPACE]] = False
    cut[bounds[:-1][bounds[:-1] < size]] = True
    starts = np.append(np.flatnonzero(cut), size).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data), np.searchsorted(starts, bounds)


def by_bytes(texts: Iterable[str], limit: int) -> Iterator[list[str]]:
    """Runs of texts of about ``limit`` bytes each; a longer text makes a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


class PieceEncoder:
    """Token ids of whole texts as the tokenizer's library gives them, without added special tokens."""

    def __init__(self, path: str, max_pieces: int = MAX_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_pieces = max_pieces
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.form, self.letters = (False, ""), {}
        self._probe()

    def ids(self, texts: list[str]) -> list[bytes]:
        """Per text, its token ids as little-endian unsigned 32-bit integers."""
        ids, bounds = self._joined(texts)
        return [ids[a:b] for a, b in pairwise(bounds)]

    def lengths(self, texts: list[str]) -> list[int]:
        """Per text, its number of tokens."""
        return [(b - a) // 4 for a, b in pairwise(self._joined(texts)[1])]

    def _joined(self, texts: list[str]) -> tuple[bytes, list[int]]:
        """The ids of all texts, end to end, and the places where each text's begin, with their end last."""
        pieces, first = split_safely(texts)
        if not len(pieces):
            return b"", first.tolist()
        coded = pieces.dictionary_encode()
        found = pa.array(self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        _, ends, ids = found.take(coded.indices).buffers()
        return ids.to_pybytes(), np.frombuffer(ends, np.int64)[first].tolist()

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces, which are encoded unless they are known."""
        if len(self.known) > self.max_pieces // 2:
            # Rare pieces go when they haven't been seen for a while; the others come back from the older table.
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = [pieces[i] for i in missing]
        learned = {p: ids for p in new if (ids := self.older.get(p)) is not None} if self.older else {}
        self._learn(learned, [p for p in new if p not in learned] if learned else new)
        self.known.update(learned)
        for i, p in zip(missing, new):
            found[i] = learned[p]
        return found

    def _learn(self, table: dict[str, bytes], pieces: list[str]) -> None:
        """Encode the pieces; words go to the tokenizer's model alone."""
        if self.letters:
            words = [p for p in pieces if _WORD.fullmatch(p)]
            table.update(zip(words, self._words(words)))
            pieces = [p for p in pieces if p not in table]
        for batch in by_bytes(pieces, ENCODE_BYTES):
            table.update(zip(batch, self._encode(batch)))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return _packed(e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _words(self, words: list[str]) -> list[bytes]:
        tokenize, (lower, mark), letters = self.tokenizer.model.tokenize, self.form, self.letters
        spelled = ((w if w.isascii() else w.translate(letters)).replace(" ", mark) for w in (map(str.lower, words) if lower else words))
        return _packed([t.id for t in tokenize(w)] for w in spelled)

    def _probe(self) -> None:
        """Find out what the tokenizer's model gets for a word: in lower case or not, with a mark for the space or not.

        If no form gives the tokenizer's own ids, words are encoded like any other piece.
        """
        from tokenizers.pre_tokenizers import ByteLevel

        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = {c: spelled(chr(c))[0][0] for c in range(0xC0, 0x180)}
        words = ["the", "Word", "CAPITALS", "reEntrant", "x", "élève", "GRÖSSE", "señor"]
        words += [" " + w for w in words]
        want = self._encode(words)
        for self.form in ((True, ""), (False, "\u0120")):
            self.letters = letters
            if self._words(words) == want:
                return
        self.letters = {}


def _packed(ids: Iterable[list[int]]) -> list[bytes]:
    """Each list as little-endian unsigned 32-bit integers."""
    ids = list(ids)
    flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
    return [flat[a:b] for a, b in pairwise(accumulate((4 * len(x) for x in ids), initial=0))]


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This worker process's encoder for the tokenizer file."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
