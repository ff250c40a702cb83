"""Words, lines and windows of whole texts as 64-bit fingerprints, a block of texts at a time.

A block is the UTF-8 bytes of several texts and the offset of each text in them.
Everything is computed with NumPy over those bytes, so no text becomes a Python
string. A word is a maximal run of bytes other than space and tab to carriage
return. Equal byte strings always have equal fingerprints; different ones share
one with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_STEP = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int) -> np.ndarray:
    steps = np.full(_STEP, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


#: Lower-case ASCII, and what stands between words of letters.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
NO_LETTER = np.array([c < 0x80 and not chr(c).isalpha() for c in range(256)])


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows with about ``limit`` bytes together.

    A text is never split: one longer than the limit has a block of its own. A
    null text is empty.
    """
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_binary(texts.type) or pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def _spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside``, cut where a text begins."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    fresh = np.ones(len(inside) + 1, dtype=bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    fresh[:-1] = ~inside
    fresh[offsets] = True
    return starts, np.flatnonzero(inside & fresh[1:]) + 1


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text (its index in the block) of every word."""
    starts, ends = _spans(~separator[data], offsets)
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line that is not empty; lines end at newlines only."""
    starts, ends = _spans(data != 0x0A, offsets)
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and text of each word without case, digits or punctuation (ASCII)."""
    data = LOWER[data]
    starts, ends, text = word_spans(data, offsets, NO_LETTER)
    return span_fingerprints(data, starts, ends), text


def _sums(values: np.ndarray, codes: np.ndarray | None, *cuts: np.ndarray) -> list[np.ndarray]:
    """Sums of values[i] * base**i before each position of the sorted ``cuts``, in steps of bounded memory."""
    out = [np.zeros(len(x), np.uint64) for x in cuts]
    before, scale = np.uint64(0), 1
    for at in range(0, len(values) + 1, _STEP):
        piece = values[at : at + _STEP]
        piece = (piece if codes is None else codes[piece]) * _UP[: len(piece)]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece, out=sums[1:])
        sums *= np.uint64(scale)
        sums += before
        for x, y in zip(cuts, out, strict=True):
            lo, hi = np.searchsorted(x, [at, at + _STEP])
            y[lo:hi] = sums[x[lo:hi] - at]
        before, scale = sums[-1], scale * pow(_BASE, _STEP, 1 << 64) & _MASK
    return out


def _unscaled(sums: np.ndarray, starts: np.ndarray) -> np.ndarray:
    high = np.array([pow(_INVERSE, _STEP * k, 1 << 64) for k in range(int(starts[-1]) // _STEP + 1 if len(starts) else 1)], np.uint64)
    return sums * _DOWN[starts % _STEP] * high[starts // _STEP]


def span_fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of the bytes of each span; starts and ends ascend."""
    with np.errstate(over="ignore"):
        first, last = _sums(data, _CODES, starts, ends)
        return mix(_unscaled(last - first, starts) + (ends - starts).astype(np.uint64))


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all spans one after another, and how many each has."""
    sizes = ends - starts
    return data[np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)], sizes


def windows(words: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, fingerprint) of every window of ``size`` words within one text."""
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.flatnonzero(texts[: len(texts) - size + 1] == texts[size - 1 :])
    return starts, sequence_fingerprints(words, starts, starts + size)


def sequence_fingerprints(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of each run of words [start, end), from the words' own; starts and ends ascend."""
    with np.errstate(over="ignore"):
        first, last = _sums(words, None, starts, ends)
        return mix(_unscaled(last - first, starts) + (ends - starts).astype(np.uint64))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks over ``keys``: those that occur more than once, and all but the first of each."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    many, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return many, later


def within(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Keys that can be equal only within one text."""
    with np.errstate(over="ignore"):
        return mix(keys + mix(texts.astype(np.uint64) + np.uint64(1)))


def signed(x: np.ndarray) -> pa.Array:
    """Unsigned 64-bit fingerprints as Spark's long."""
    return pa.array(x.view(np.int64))
