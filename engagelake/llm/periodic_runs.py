"""Stretches of a text that repeat themselves, and the text with each said once.

A run is a stretch of words with period q (words q apart are equal) that can't grow
to either side. Its later words equal those q before them: they lie on one diagonal,
at lag q, of the table of equal words. The search goes through a text once for each
range of lags, in steps of a few words. The earlier places of the words at hand
lengthen the matches at their lags; where a lag no longer matches, its diagonal
ends, and a run is reported at once if it was long enough. Only matching lags are held.

A run of period q matches for at least q words, so larger lags take larger steps,
and a frequent word costs nothing. A text without repetition is left after two ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelake.llm.fingerprints import repeated, span_fingerprints, windows, within, word_spans
from engagelake.llm.tables import per_block

LEAST = 12
_BASE = 0xD1342543DE82EF95
SCHEMA = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs array<struct<start: long, length: long, period: long>>, collapsed binary"
)


def _earlier(keys: np.ndarray, at: np.ndarray, step: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) of each window at a multiple of ``step`` and each equal one ``least`` to ``most`` words before."""
    order = np.argsort(keys, kind="stable")
    group = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    scale = int(at[-1]) + most + 2
    ranked = group * scale + at[order]  # ascends: by key, then by place
    mine = at[order] % step == 0
    first = np.searchsorted(ranked, np.maximum(ranked[mine] - most, group[mine] * scale))
    counts = np.maximum(np.searchsorted(ranked, ranked[mine] - least, side="right") - first, 0)
    place = np.repeat(at[order][mine], counts)
    other = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    lag = place - at[order][other]
    order = np.lexsort((lag, place))
    return place[order], lag[order]


def _diagonals(place: np.ndarray, lag: np.ndarray, step: int) -> Iterator[tuple[int, int, int]]:
    """Go through matches in the order of their places; yield (lag, first place, last place) when a lag stops matching."""
    active: dict[int, int] = {}
    bounds = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
    before = -1
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        here = int(place[begin])
        if here != before + step:
            yield from ((d, first, before) for d, first in active.items())
            active = {}
        matched = {d: active.pop(d, here) for d in lag[begin:end].tolist()}
        yield from ((d, first, before) for d, first in active.items())
        active, before = matched, here
    yield from ((d, first, before) for d, first in active.items())


class _Matches:
    """How far words equal those some lag before them, by sums over the words' fingerprints."""

    def __init__(self, words: np.ndarray, texts: np.ndarray) -> None:
        self.powers = np.full(len(words) + 1, _BASE, np.uint64)
        self.powers[:1] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.append(np.uint64(0), np.cumsum(words * self.powers[:-1]))
        self.begin = np.searchsorted(texts, texts)
        self.end = np.searchsorted(texts, texts, side="right")

    def grown(self, at: np.ndarray, lag: np.ndarray, most: int, back: bool) -> np.ndarray:
        """``at`` moved over the words of its text that match on from there, or back from there, ``most`` at the most."""
        inside = at - (not back)
        for size in (1 << i for i in reversed(range(most.bit_length()))):
            x = at - size if back else at
            fine = (x - lag >= self.begin[inside]) & (x + size <= self.end[inside])
            x, d = np.where(fine, x, lag), lag
            fine &= self.sums[np.where(fine, x + size, 0)] - self.sums[x] == (self.sums[np.where(fine, x - d + size, 0)] - self.sums[x - d]) * self.powers[d]
            at = at + np.where(fine, -size if back else size, 0)
        return at


def find_runs(words: np.ndarray, texts: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Rows (first word, end, smallest period) of all runs with ``least`` words and two periods or more, in order.

    ``words`` holds a fingerprint for each word of several texts, ``texts`` the text
    of each, ascending.
    """
    found, matches = [np.zeros((0, 3), np.int64)], _Matches(words, texts)
    step, low, high = max(least // 4, 1), 1, least - 1
    wanted = np.arange(len(words))  # the words of texts that may still have a run
    while len(wanted) >= 2 * step:
        at, keys = windows(words[wanted], texts[wanted], step)
        keys = within(keys, texts[wanted[at]])
        many, _ = repeated(keys)
        at, keys = wanted[at[many]], keys[many]
        if not len(at):
            break
        diagonals = np.array(list(_diagonals(*_earlier(keys, at, step, low, high), step)), np.int64).reshape(-1, 3)
        lag, first, last = diagonals.T
        first = matches.grown(first, lag, step, back=True) - lag
        last = matches.grown(last + step, lag, step, back=False)
        long = last - first >= np.maximum(least, 2 * lag)
        found.append(np.stack([first, last, lag], axis=1)[long])
        wanted = wanted[np.isin(texts[wanted], texts[at])]
        step, low, high = 2 * step, high + 1, 8 * step - 1
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)  # a run also matches at multiples of its period
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Find all runs of every whole text, and keep only the first period of each.

    Returns doc_id, n_runs, the longest run (start, length, period, exponent_milli:
    length in thousandths of the period; ties go to the smallest start, then period),
    all ``runs`` and the ``collapsed`` text: the words left, joined by one space. A
    text without runs has nulls for the longest one, and keeps all its words. Null
    and empty texts have no words. Repeated rows and null ids each keep their own row.
    """

    def collapse(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
        starts, ends, text = word_spans(data, offsets)
        runs = find_runs(span_fingerprints(data, starts, ends), text, least)
        first = np.searchsorted(text, np.arange(len(offsets)))
        owner = text[runs[:, 0]]
        begin, end, period = runs[:, 0] - first[owner], runs[:, 1] - first[owner], runs[:, 2]
        bounds = np.searchsorted(owner, np.arange(len(offsets)))
        longest = np.lexsort((period, begin, begin - end, owner))[bounds[:-1][np.diff(bounds) > 0]]
        best = {name: np.full(len(offsets) - 1, -1) for name in ("start", "length", "period")}
        for name, value in zip(best, (begin, end - begin, period), strict=True):
            best[name][owner[longest]] = value[longest]
        none, raw, collapsed = best["start"] < 0, data.tobytes(), []
        for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            words = raw[a:b].split()  # bytes split at just the separators of words
            if not none[row]:
                own = slice(bounds[row], bounds[row + 1])
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, begin[own] + period[own], 1)
                np.add.at(gone, end[own], -1)
                words = [w for w, n in zip(words, np.cumsum(gone).tolist()) if not n]
            collapsed.append(b" ".join(words))
        every = pa.StructArray.from_arrays([pa.array(x) for x in (begin, end - begin, period)], ["start", "length", "period"])
        best["exponent_milli"] = 1000 * best["length"] // best["period"]
        return (
            {"n_runs": np.diff(bounds)}
            | {name: pa.array(value, mask=none) for name, value in best.items()}
            | {"runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), every), "collapsed": pa.array(collapsed, pa.binary())}
        )

    return per_block(docs, "text", ["doc_id"], SCHEMA, collapse).withColumn("collapsed", F.col("collapsed").cast("string"))
