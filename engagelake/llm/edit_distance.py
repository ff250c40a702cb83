"""Whether texts are within a number of edits of each other, for many pairs at once.

For each number of edits in turn, every pair keeps how far each diagonal of its
comparison gets. So the work grows with the square of the edits, not with the length
of the texts, and like texts are soon done, however long they are.
"""

from __future__ import annotations

import numpy as np

_RUN = 32
#: How many numbers the diagonals of pairs compared together may take.
_CELLS = 1 << 18


def _characters(texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All characters as numbers with ``end`` after each text, where each text starts, and its length."""
    length = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(length + 1) - length - 1
    joined = np.frombuffer("\0".join([*texts, "\0" * _RUN]).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    joined[starts + length] = end
    return joined, starts, length


def _advance(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many characters from x[i] on equal those from y[j] on, for each i and j."""
    same = np.zeros(len(i), np.int64)
    left = np.flatnonzero(x[i] == y[j])
    same[left] = 1
    left = left[x[i[left] + 1] == y[j[left] + 1]]
    runs_x, runs_y = (np.lib.stride_tricks.sliding_window_view(v, _RUN) for v in (x, y))
    while len(left):
        differ = runs_x[i[left] + same[left]] != runs_y[j[left] + same[left]]
        more = np.where(differ.any(axis=1), differ.argmax(axis=1), _RUN)
        same[left] += more
        left = left[more == _RUN]
    return same


def _compare(xs: list[str], ys: list[str], most: np.ndarray) -> np.ndarray:
    x, x_start, m = _characters(xs, 0x110000)
    y, y_start, n = _characters(ys, 0x110001)
    found, pair, middle = np.zeros(len(xs), bool), np.arange(len(xs)), int(most.max()) + 1
    reach = np.full((len(xs), 2 * middle + 1), -(1 << 40), np.int64)
    reach[:, middle] = 0
    for edits in range(middle):
        diagonal = np.arange(-edits, edits + 1)
        band = reach[:, middle - edits : middle + edits + 1]
        if edits:
            before, after = (reach[:, middle - edits + k : middle + edits + 1 + k] for k in (-1, 1))
            band = np.maximum(np.maximum(band, after) + 1, before)
            band = np.minimum(band, np.minimum(m[pair][:, None], n[pair][:, None] - diagonal))
        row, column = np.nonzero(band >= 0)
        at = band[row, column]
        band[row, column] = at + _advance(x, y, x_start[pair[row]] + at, y_start[pair[row]] + at + diagonal[column])
        reach[:, middle - edits : middle + edits + 1] = band
        last = n[pair] - m[pair]
        done = (np.abs(last) <= edits) & (band[np.arange(len(pair)), np.clip(last + edits, 0, 2 * edits)] >= m[pair])
        found[pair[done]] = True
        going = ~done & (most[pair] > edits)
        if not going.all():
            pair, reach = pair[going], reach[going]
        if not len(pair):
            break
    return found


def within_edits(xs: list[str], ys: list[str], most: np.ndarray) -> np.ndarray:
    """For each pair of texts, whether at most ``most`` characters need to be inserted, deleted or replaced."""
    found, order, first = np.zeros(len(xs), bool), np.argsort(most, kind="stable"), 0
    while first < len(xs):
        cells = (2 * most[order[first:]] + 3) * np.arange(1, len(xs) - first + 1)
        own = order[first : first + max(1, int(np.searchsorted(cells, _CELLS)))]
        found[own] = _compare([xs[i] for i in own], [ys[i] for i in own], most[own])
        first += len(own)
    return found
