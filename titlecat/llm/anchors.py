"""Content-chosen anchors: a sparse set of positions that equal windows always share.

A window is `length` consecutive tokens. Its anchor is the short gram with the smallest
hash inside it (the leftmost on ties), so two equal windows have the same anchor at the same
offset wherever they stand. Consecutive windows with one anchor form a run, and only one row
per run has to be compared across documents instead of one per token.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Windows handled at once; bounds the memory of a very long text.
BLOCK = 1 << 19
_POSITION_BITS = np.uint64(20)
_POSITION_MASK = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, kept between calls."""
    table = _powers[base]
    if len(table) < n:
        steps = np.full(max(n, 2 * len(table)), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A hash of every `gram` consecutive codes, from one running sum."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes)), out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * _powers_of(_INVERSE, len(codes) - gram + 1)
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _runs_of_block(codes: np.ndarray, length: int, gram: int):
    hashes = gram_hashes(codes, gram)
    width = length - gram + 1
    least = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span:])
    at = (least & _POSITION_MASK).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
    return first, np.diff(np.append(first, len(at))), hashes[at[first]]


def anchor_runs(codes: np.ndarray, length: int, gram: int):
    """(first window, number of windows, anchor hash) of each run of one text, as arrays."""
    windows = len(codes) - length + 1
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    parts = []
    for at in range(0, windows, BLOCK):
        first, count, key = _runs_of_block(codes[at: at + BLOCK + length - 1], length, gram)
        parts.append((first + at, count, key))
    return tuple(np.concatenate(column) for column in zip(*parts))


def run_digests(data: bytes, width: int, first: np.ndarray, count: np.ndarray,
                length: int) -> np.ndarray:
    """A hash of all tokens under each run; `width` is the bytes each token takes in `data`."""
    begin, end = first * width, (first + count + (length - 1)) * width
    return np.fromiter(
        (xxh3_64_intdigest(data[a:b]) for a, b in zip(begin.tolist(), end.tolist())),
        np.uint64, len(first))


def covered(starts: np.ndarray, counts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal [begin, end) token spans under the windows starting in [start, start + count)."""
    spans: list[tuple[int, int]] = []
    for i in np.argsort(starts, kind="stable").tolist():
        begin, end = int(starts[i]), int(starts[i] + counts[i]) + length - 1
        if spans and begin <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((begin, end))
    return spans
