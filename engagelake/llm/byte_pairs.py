"""Byte-pair encoding of texts into token ids, and back.

A word starts as single characters. Two lists describe it: its parts, and for each
boundary between two parts the rank of their merge in the vocabulary. The least
rank is looked for again and again; its boundary is deleted, and only the ranks of
the boundaries beside it are looked up anew. Words are short, so these scans are cheap.
Words beyond ``SHORT`` characters keep the same ranks in a heap instead.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers.pre_tokenizers import ByteLevel

from engagelake.llm.fingerprints import blocks, gathered
from engagelake.llm.tables import per_block
from engagelake.llm.tokenizing import Memo, gather, load_tokenizer, pieces

SHORT = 256
_NONE = 1 << 62
_memos: dict[str, PairMemo] = {}


class Merges:
    """The vocabulary and ranked merges of a tokenizer file."""

    def __init__(self, definition: bytes) -> None:
        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout") or model.get("byte_fallback") or model.get("unk_token"):
            raise ValueError("only byte-pair models without prefixes, dropout or unknown tokens are supported")
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        if not all({c, c + self.end} <= self.ids.keys() for c in ByteLevel.alphabet()):
            raise ValueError("the vocabulary lacks some of the 256 bytes")
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.size = max(self.ids.values()) + 1
        self.ranks = {self.ids[a] * self.size + self.ids[b]: i for i, (a, b) in enumerate(pairs)}

    def encode(self, word: str) -> list[int]:
        """Ids of a word that is not empty."""
        parts = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.end]]
        return self._scan(parts) if len(parts) <= SHORT else self._by_heap(parts)

    def _scan(self, parts: list[int]) -> list[int]:
        get, size = self.ranks.get, self.size
        ranks = [get(a * size + b, _NONE) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < _NONE:
            i = ranks.index(least)
            del parts[i + 1], ranks[i]
            part = parts[i] = self.merged[least]
            if i:
                ranks[i - 1] = get(parts[i - 1] * size + part, _NONE)
            if i < len(ranks):
                ranks[i] = get(part * size + parts[i + 1], _NONE)
        return parts

    def _by_heap(self, parts: list[int]) -> list[int]:
        n = len(parts)
        after, before = [*range(1, n + 1)], [*range(-1, n)]

        def rank(i: int) -> int:
            return self.ranks.get(parts[i] * self.size + parts[after[i]], _NONE) if i >= 0 and after[i] < n else _NONE

        heap = [(r, i) for i in range(n) if (r := rank(i)) < _NONE]
        heapq.heapify(heap)
        while heap:
            least, i = heapq.heappop(heap)
            if parts[i] < 0 or rank(i) != least:
                continue
            gone = after[i]
            parts[i], parts[gone] = self.merged[least], -1
            after[i] = after[gone]
            before[after[i]] = i
            for k in (before[i], i):
                if (r := rank(k)) < _NONE:
                    heapq.heappush(heap, (r, k))
        return [x for x in parts if x >= 0]


class PairMemo(Memo):
    """Ids of the pieces of text that a worker has met, each merged once."""

    def __init__(self, definition: bytes) -> None:
        super().__init__(load_tokenizer(definition))
        self.merges = Merges(definition)
        self.added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")" if self.added else r"(?!)()")

    def encode(self, text: str) -> list[int]:
        """Ids of a piece: strings of added tokens as such, then each word of the rest by its merges."""
        if self.plain(text):
            return self.merges.encode(text.translate(self.forms))
        ids: list[int] = []
        for part in self.split.split(text):
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                normal = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                    ids += self.merges.encode(word)
        return ids


def _memo(definition: bytes) -> PairMemo:
    key = hashlib.sha256(definition).hexdigest()
    if key not in _memos:
        _memos[key] = PairMemo(definition)
    return _memos[key]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text: doc_id, n_tokens, and ``ids`` as little-endian unsigned 32-bit integers.

    Nothing is added, cut or padded. Strings of special tokens inside a text become
    those tokens. Null and empty texts have no tokens. Repeated rows and null ids
    each keep their own row; other columns are not carried along.
    """
    with open(tokenizer_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
        starts, ends, text = pieces(data, offsets)
        memo = _memo(shared.value)
        ids, sizes = gather(memo, memo.find(data, starts, ends))
        counts = np.bincount(text, sizes, len(offsets) - 1).astype(np.int64)
        bounds = np.append(0, np.cumsum(counts)) * 4
        packed = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
        return {"n_tokens": counts, "ids": packed.cast(pa.binary())}

    return per_block(docs, "text", ["doc_id"], "doc_id long, n_tokens long, ids binary", encode)


def _token_bytes(definition: bytes) -> tuple[np.ndarray, np.ndarray, bool]:
    """The bytes of all tokens in a row, where each begins, and whether a space goes between tokens."""
    tokenizer, decoder = load_tokenizer(definition), json.loads(definition)["decoder"]
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"no decoder of type {decoder['type']}")
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    if decoder:  # printable bytes stand for themselves, the others for characters from 256 on
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        spelled = [bytes(byte[c] for c in x) if all(map(byte.__contains__, x)) else x.encode() for x in tokens]
    else:
        spelled = [b" " + x.encode() for x in tokens]
    return np.frombuffer(b"".join(spelled), np.uint8), np.append(0, np.cumsum([len(x) for x in spelled])), not decoder


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the text that each row's ``ids`` spell as ``decoded``, special tokens included.

    A tokenizer without a decoder puts one space between tokens. Null ids and none
    at all spell an empty text. All columns stay but for an earlier ``decoded``.
    """
    with open(tokenizer_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(_token_bytes(f.read()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, begin, spaced = shared.value
        for batch in batches:
            for first, data, offsets in blocks(batch.column("ids")):
                ids = np.frombuffer(data.tobytes(), "<u4")
                spelled, sizes = gathered(letters, begin[ids], begin[ids + 1])
                ends = np.append(0, np.cumsum(sizes))[offsets // 4]
                if spaced:  # each token brings a space before it; the first of a text has none
                    full = np.diff(offsets) > 0
                    spelled = np.delete(spelled, ends[:-1][full])
                    ends = ends - np.append(0, np.cumsum(full))
                rows = batch.slice(first, len(offsets) - 1)
                text = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(spelled)])
                yield pa.RecordBatch.from_arrays([*rows.columns, text.cast(pa.binary())], [*rows.schema.names, "decoded"])

    own = encoded.drop("decoded")
    return own.mapInArrow(decode, StructType([*own.schema, StructField("decoded", BinaryType())])).withColumn("decoded", F.col("decoded").cast("string"))
