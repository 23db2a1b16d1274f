"""Plain-Python versions of what the operators compute, for small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def lowered(text):
    return (text or "").translate(ASCII_LOWER)


def contamination(docs, items, window=13):
    """(id, words, hit words, sorted item ids) per document, by comparing every window with every position."""
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = pattern.findall(lowered(text))
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    out = []
    for doc, text in docs:
        words = pattern.findall(lowered(text))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (w := tuple(words[k:k + size])) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[w]
        out.append((doc, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


def components(docs, similarity=85, size=5):
    """(id, set size, smallest linked id) per document, by comparing all pairs."""
    sets = {}
    for doc, text in docs:
        words = [w for w in re.split("[\x20\x09-\x0D]+", lowered(text)) if w]
        sets[doc] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    least = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) and least[a] != least[b]:
                low, high = sorted((least[a], least[b]))
                least = {d: low if x == high else x for d, x in least.items()}
    return [(d, len(sets[d]), least[d]) for d in sets]


def unigram_scores(docs, held_out):
    """(id, tokens, known tokens, training tokens, log10 probability by add-one counts) per document."""
    tokens = {d: [*(w for w in re.split("[\x20\x09-\x0D]+", lowered(t)) if w), None] for d, t in docs}
    counts = Counter(w for d, ws in tokens.items() if d not in held_out for w in ws)
    total = sum(counts.values())
    return [(d, len(ws), sum(counts[w] > 0 for w in ws), total,
             sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)) for d, ws in tokens.items()]


def segmentation_score(word, pieces):
    """Log10 of the summed probabilities of all ways to cut ``word`` into pieces, by trying them all."""
    def total(text):
        return 1.0 if not text else sum(10 ** pieces[text[:n]] * total(text[n:]) for n in range(1, len(text) + 1) if text[:n] in pieces)
    return math.log10(total(word))
