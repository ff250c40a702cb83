"""Packing tokenized documents into training sequences of a fixed size.

Documents that fit are never cut. Best-fit decreasing places the longest piece
first, each into the open sequence with the least room that still holds it. A
segment tree over the amounts of remaining room finds that sequence in
logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from engagelake.llm.tables import per_block, saved
from engagelake.llm.tokenizing import gather, pieces, worker_memo

PIECES_PER_TASK = 200_000
SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Room:
    """Open sequences by how much room they have left, 1 to ``size``."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``length``."""
        count, node = self.count, length + self.leaves
        while not count[node]:
            while node & 1:  # a right child: nothing larger under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not count[node]:
                node += 1
        room = node - self.leaves
        self._change(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there, in order of falling length."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, opened = Room(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = room.take(length)
        if found is None:
            found, opened = (opened, size), opened + 1
        sequence[i], offset[i] = found[0], size - found[1]
        if found[1] > length:
            room.add(found[0], found[1] - length)
    return sequence, offset


def document_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """Token pieces of at most ``size`` ids, one row each: doc_id, piece, start, length, ids_crc32.

    A document is its ids and then ``end_id``. Only a longer one is cut, and then
    only its first piece may be shorter than ``size``.
    """
    with open(tokenizer_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
        memo = worker_memo(shared.value)
        starts, ends, text = pieces(data, offsets)
        ids, sizes = gather(memo, memo.find(data, starts, ends))
        totals = np.bincount(text, sizes, len(offsets) - 1).astype(np.int64)
        ids = np.insert(ids, np.cumsum(totals), end_id).astype("<u4")
        totals += 1
        counts = -(-totals // size)
        row = np.repeat(np.arange(len(totals)), counts)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        head = totals - size * (counts - 1)
        start = np.where(piece > 0, head[row] + (piece - 1) * size, 0)
        length = np.where(piece > 0, size, head[row])
        at = (np.cumsum(totals) - totals)[row] + start
        crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
        return {"row": row, "piece": piece.astype(np.int32), "start": start, "length": length, "ids_crc32": np.array(crc, np.int64)}

    return per_block(docs, "text", ["doc_id"], SCHEMA, cut)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 2, pieces_per_task: int = PIECES_PER_TASK
) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens; one row for each piece.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Pieces
    are dealt evenly to tasks of about ``pieces_per_task``, and each task packs
    its own; a share that large leaves at most a few sequences part empty. A null
    or empty text is one piece holding just ``end_id``. Repeated rows and null
    ids are packed like any other row.
    """
    table = saved(document_pieces(docs, tokenizer_file, size, end_id), "document_pieces")
    tasks = max(1, round(table.count() / pieces_per_task))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([], SCHEMA_ARROW)])
        sequence, offset = best_fit(rows.column("length").to_numpy(), size)
        sequence += TaskContext.get().partitionId() << 32
        yield from rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    return table.repartition(tasks).mapInArrow(pack, f"{SCHEMA}, sequence_id long, offset long")


SCHEMA_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
