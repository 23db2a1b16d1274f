"""Simple-8b coding of unsigned integers in 64-bit words, in blocks that decode independently.

A word holds a selector in its top 4 bits and up to 30 values below them. The
values of a block of 128 share no word with another block, and each block's
first word is listed, so blocks are coded and decoded many at a time. Values of
over 60 bits stand in a list of escapes; their word holds the position there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 128
# Values per word and bits per value, by selector from 1 on; selector 0 is an escape.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
_COUNTS = np.array([1, *(n for n, _ in LAYOUTS)])
_WIDTHS = np.array([60, *(b for _, b in LAYOUTS)])


class Coded(NamedTuple):
    """Coded values: the words, the first word of each block, the escapes and the number of values."""

    words: np.ndarray
    blocks: np.ndarray
    escapes: np.ndarray
    size: int


def encode(values: np.ndarray) -> Coded:
    """Code unsigned integers of up to 64 bits."""
    size = len(values)
    blocks = -(-size // BLOCK)
    padded = np.zeros(blocks * BLOCK + 64, np.uint64)
    padded[:size] = values
    # Per position, the selector that packs the most values from there on. Where one fits, so do all
    # after it, so that is 1 and the number of those that don't fit. ``widest`` is the greatest width
    # of the next ``span`` values; each longer span is the union of two of the last.
    widest, span = np.frexp(padded.astype(np.float64))[1].astype(np.uint8), 1
    best = np.ones(len(padded), np.uint8)
    for count, bits in reversed(LAYOUTS):
        if count > span:
            widest = np.maximum(widest[:len(widest) - (count - span)], widest[count - span:])
            span = count
        best[:len(widest)] += widest > bits
    best[best > len(LAYOUTS)] = 0
    ends = np.minimum(np.arange(1, blocks + 1) * BLOCK, size)
    at, active, firsts, owners = np.arange(blocks) * BLOCK, np.arange(blocks), [], []
    while len(active):
        firsts.append(at[active])
        owners.append(active)
        at[active] += _COUNTS[best[at[active]]]
        active = active[at[active] < ends[active]]
    first = np.concatenate(firsts) if firsts else np.zeros(0, np.int64)
    owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
    order = np.argsort(first, kind="stable")
    first, owner = first[order], owner[order]
    selectors = best[first]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(LAYOUTS, 1):
        chosen = np.flatnonzero(selectors == selector)
        start, end = first[chosen], ends[owner[chosen]]
        for k in range(count):
            value = np.where(start + k < end, padded[start + k], np.uint64(0))
            words[chosen] |= value << np.uint64(k * bits)
    escaped = np.flatnonzero(selectors == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return Coded(words, np.searchsorted(owner, np.arange(blocks)), padded[first[escaped]], size)


def decode(coded: Coded, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The values of the blocks from ``first_block`` to before ``last_block`` (default: all)."""
    blocks = len(coded.blocks)
    last_block = blocks if last_block is None else last_block
    bounds = np.append(coded.blocks, len(coded.words))
    words = coded.words[bounds[first_block]:bounds[last_block]]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    owner = np.repeat(np.arange(first_block, last_block), np.diff(bounds[first_block:last_block + 1]))
    # A block's last word may be filled up with zeros; they are cut by the block's size.
    counts = _COUNTS[selectors]
    before = np.cumsum(counts) - counts
    new_block = np.searchsorted(owner, np.arange(first_block, last_block))
    within = before - before[new_block][owner - first_block] if len(words) else before
    start = (owner - first_block) * BLOCK + within
    size = min(last_block * BLOCK, coded.size) - first_block * BLOCK
    out = np.zeros(max(0, (last_block - first_block)) * BLOCK + 64, np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS, 1):
        chosen = np.flatnonzero(selectors == selector)
        room = BLOCK - within[chosen]
        for k in range(count):
            inside = k < room
            out[start[chosen][inside] + k] = (words[chosen][inside] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    escaped = np.flatnonzero(selectors == 0)
    out[start[escaped]] = coded.escapes[words[escaped].astype(np.int64)]
    return out[:max(0, size)]
