"""Token counts of whole texts without moving a word between tasks.

Two tiers answer for each word. The first is a compact table of the lengths of
frequent words, broadcast to all tasks. The second is each worker's own memory of
the words it has met; only what neither knows is encoded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelake.llm.fingerprints import blocks, span_fingerprints
from engagelake.llm.tables import per_block
from engagelake.llm.tokenizing import Memo, load_tokenizer, pieces, worker_memo

FREQUENT_WORDS = 16_384
SCHEMA = "doc_id long, n_bytes long, n_tokens long"


def frequent_words(docs: DataFrame, words: int = FREQUENT_WORDS) -> list[bytes]:
    """The most frequent words of all texts. A task sends just the counts of its own most frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                starts, ends, _ = pieces(data, offsets)
                _, first, counts = np.unique(span_fingerprints(data, starts, ends), return_index=True, return_counts=True)
                first, counts = first[counts > 1], counts[counts > 1]
                for start, end, n in zip(starts[first].tolist(), ends[first].tolist(), counts.tolist(), strict=True):
                    word = data[start:end].tobytes()
                    seen[word] = seen.get(word, 0) + n
                if len(seen) > 8 * words:
                    seen = _top(seen, 4 * words)
        top = _top(seen, words)
        yield pa.RecordBatch.from_pydict({"word": pa.array(top.keys(), pa.binary()), "n": pa.array(top.values(), pa.int64())})

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words)
    return top.select("word").toArrow().column("word").to_pylist()


def _top(counts: dict[bytes, int], words: int) -> dict[bytes, int]:
    return dict(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:words])


def word_lengths(words: list[bytes], definition: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints (ascending) and token counts of ``words``."""
    memo = Memo(load_tokenizer(definition))
    lengths = np.array([len(memo.encode(w.decode("utf-8", "replace"))) for w in words], np.int32)
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(sizes)
    keys = span_fingerprints(np.frombuffer(b"".join(words), np.uint8), ends - sizes, ends) if words else np.zeros(0, np.uint64)
    order = np.argsort(keys)
    return keys[order], lengths[order]


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048, words: int = FREQUENT_WORDS) -> DataFrame:
    """Bytes and tokens of every text: doc_id, n_bytes, n_tokens, over_limit.

    The tokenizer must drop white space and never merge across it. Its special
    strings inside a text count as it does by default; none are added. A null
    text counts as empty: 0 bytes, 0 tokens. Repeated rows and null ids each keep
    their own row. The table holds the ``words`` most frequent words
    of all texts; it saves work and never changes a count.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        definition = f.read()
    table = word_lengths(frequent_words(docs, words), definition)
    shared = spark.sparkContext.broadcast((definition, *table))

    def count(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
        definition, known, lengths = shared.value
        starts, ends, text = pieces(data, offsets)
        keys = span_fingerprints(data, starts, ends)
        tokens = np.zeros(len(keys), np.int64)
        missed = np.ones(len(keys), bool)
        if len(known):
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            missed = known[at] != keys
            tokens = np.where(missed, 0, lengths[at]).astype(np.int64)
        if missed.any():
            memo = worker_memo(definition)
            entries = memo.find(data, starts[missed], ends[missed], keys[missed])
            tokens[missed] = np.diff(memo.bounds)[entries]
        return {"n_bytes": np.diff(offsets), "n_tokens": np.bincount(text, tokens, len(offsets) - 1).astype(np.int64)}

    return per_block(docs, "text", ["doc_id"], SCHEMA, count).withColumn("over_limit", F.col("n_tokens") > limit)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
