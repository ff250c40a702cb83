"""Removing passages whose exact words occur anywhere else.

Level-wise doubling: a long window can only be repeated if its parts are. So short
windows are compared first, one chosen from each long window by a rule that looks
at nothing but its words; equal long windows choose the same. Only what is repeated
goes on to windows of twice the length, up to the length that counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelake.llm.fingerprints import span_fingerprints, windows, word_spans
from engagelake.llm.tables import broadcast_if_small, per_block, saved

WINDOW = 35
#: Word ranges [from, to) of one text, as packed pairs of 32-bit integers.
RANGES = np.dtype("<i4")


def _join_ranges(spans: np.ndarray) -> np.ndarray:
    """Merge touching or overlapping [from, to) rows; ascending."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.ones(len(spans), bool)
    new[1:] = spans[1:, 0] > reach[:-1]
    first = np.flatnonzero(new)
    return np.stack([spans[first, 0], reach[np.append(first[1:], len(spans)) - 1]], axis=1)


def _candidates(level: int, window: int):
    """For each long window still in question, the part that stands for it at this level."""

    def scan(data: np.ndarray, offsets: np.ndarray, hashes: pa.Array, alive: pa.Array | None = None) -> dict[str, object]:
        starts, ends, text = word_spans(data, offsets)
        words = span_fingerprints(data, starts, ends)
        first = np.searchsorted(text, np.arange(len(offsets)))
        keys = hashes.to_numpy()
        _, lead, copies = np.unique(keys, return_index=True, return_counts=True)
        weight = np.zeros(len(keys), np.int64)  # copies within the block speak once
        weight[lead] = copies
        asked = np.zeros(len(words) + 1, np.int64)
        for i in np.flatnonzero(weight):
            spans = np.array([[0, first[i + 1] - first[i]]]) if alive is None else np.frombuffer(alive[i].as_buffer(), RANGES).reshape(-1, 2)
            spans = np.minimum(spans + first[i], max(first[i], first[i + 1] - window + 1))
            np.add.at(asked, spans[:, 0], 1)
            np.add.at(asked, spans[:, 1], -1)
        full = np.flatnonzero(np.cumsum(asked)[:-1] > 0)
        grams = np.full(len(words) + window, np.iinfo(np.uint64).max, np.uint64)
        at, found = windows(words, text, level)
        grams[at] = found
        choice = np.lib.stride_tricks.sliding_window_view(grams, window - level + 1)[full].argmin(axis=1) + full if len(full) else full
        new = np.ones(len(full), bool)
        new[1:] = (choice[1:] != choice[:-1]) | (full[1:] != full[:-1] + 1)
        run = np.flatnonzero(new)
        row = text[full[run]]
        begin = full[run] - first[row]
        length = np.diff(np.append(run, len(full)))
        return {"row": row, "gram": grams[choice[run]].view(np.int64), "span": (begin << 32) | (begin + length), "many": weight[row] > 1}

    return scan


def _keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by gram, those whose gram occurs more than once; each text's place once."""
    last: np.ndarray | None = None  # the final row so far: gram, hash, span, many; sent only once it is known to repeat
    sent = False
    for batch in batches:
        rows = np.stack([batch.column("gram").to_numpy(), batch.column("hash").to_numpy(), batch.column("span").to_numpy(), batch.column("many").cast(pa.int64()).to_numpy()])
        if last is not None:
            rows = np.concatenate([last, rows], axis=1)
        if not rows.shape[1]:
            continue
        same = rows[0, 1:] == rows[0, :-1]
        keep = rows[3] > 0
        keep[1:] |= same
        keep[:-1] |= same
        keep[1:] &= ~(same & (rows[1, 1:] == rows[1, :-1]) & (rows[2, 1:] == rows[2, :-1]))
        if last is not None and sent:
            keep[0] = False
        last, sent = rows[:, -1:], bool(keep[-1]) or (len(keep) > 1 and bool(same[-1])) or (len(keep) == 1 and sent)
        yield pa.RecordBatch.from_pydict({"hash": pa.array(rows[1][keep]), "span": pa.array(rows[2][keep])})


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for spans in batch.column("spans"):
            x = spans.values.to_numpy()
            packed.append(_join_ranges(np.stack([x >> 32, x & 0xFFFFFFFF], axis=1)).astype(RANGES).tobytes())
        yield pa.RecordBatch.from_pydict({"hash": batch.column("hash"), "alive": pa.array(packed, pa.binary())})


def repeated_starts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where windows start that also start elsewhere: hash of the text, and packed word ranges ``alive``.

    Texts without any are absent. Equal texts share a row.
    """
    keyed = docs.where("text is not null").select("text", F.xxhash64("text").alias("hash"))
    level, alive = -(-window // 2), None
    while True:
        texts = keyed if alive is None else keyed.join(broadcast_if_small(alive), "hash")
        aside = ["hash"] if alive is None else ["hash", "alive"]
        rows = per_block(texts, "text", ["hash"], "hash long, gram long, span long, many boolean", _candidates(level, window), aside)
        rows = rows.repartition("gram").sortWithinPartitions("gram", "hash", "span").mapInArrow(_keep_repeated, "hash long, span long")
        spans = rows.groupBy("hash").agg(F.collect_set("span").alias("spans"))
        alive = saved(spans.mapInArrow(_pack, "hash long, alive binary"), "repeated_windows")
        if level == window:
            return alive
        level = min(window, 2 * level)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop every word covered by ``window`` words in a row that also start anywhere else.

    Returns doc_id, n_words, n_removed, kept_sha256 and the ``kept`` words joined
    by one space. "Anywhere else" includes the same text and other rows, so both
    of two repeated rows lose all their words if they have enough. Nothing is kept
    as the original: all occurrences go. Null and empty texts have no words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept": []}
            for text, alive in zip(batch.column("text"), batch.column("alive"), strict=True):
                words = (text.as_py() or b"").split()  # bytes split at just the separators of words
                kept, at = [], 0
                if alive.is_valid:
                    spans = np.frombuffer(alive.as_buffer(), RANGES).reshape(-1, 2).astype(np.int64)
                    for begin, end in _join_ranges(spans + [0, window - 1]).tolist():
                        kept += words[at:begin]
                        at = end
                kept += words[at:]
                joined = b" ".join(kept)
                for name, value in zip(out, (len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | out)

    marked = docs.withColumn("hash", F.xxhash64("text")).join(broadcast_if_small(repeated_starts(docs, window)), "hash", "left")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept binary"
    return marked.select("doc_id", F.col("text").cast("binary"), "alive").mapInArrow(cut, schema).withColumn("kept", F.col("kept").cast("string"))
