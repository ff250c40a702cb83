"""Tokenizing many texts by encoding each distinct piece of text once per worker.

A tokenizer splits a text before it merges, so a text may be cut wherever that
split always cuts too; each piece then has the same ids wherever it occurs.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from engagelake.llm.fingerprints import span_fingerprints

MEMO_ENTRIES = 1_000_000
PUNCTUATION = b",.;:!?"
#: Latin letters that are one or two bytes in UTF-8.
LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "\u00aa\u00b5\u00ba")
_memos: dict[str, Memo] = {}


def load_tokenizer(definition: bytes) -> Tokenizer:
    """A tokenizer from its JSON file's bytes, whole texts in, no parallel threads inside a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_PRINTABLE = _table(bytes(range(0x21, 0x7F)))
_WORD = _table(b"".join(bytes([c]) for c in range(0x30, 0x7B) if chr(c).isalnum()))
_PUNCTUATION = _table(PUNCTUATION)


class Memo:
    """What pieces of text encode to, by fingerprint. It starts afresh when it holds ``limit`` pieces."""

    def __init__(self, tokenizer: Tokenizer, limit: int = MEMO_ENTRIES) -> None:
        self.tokenizer, self.limit = tokenizer, limit
        for token in tokenizer.get_added_tokens_decoder().values():
            if set(token.content) & set(" " + PUNCTUATION.decode()):
                raise ValueError(f"texts are cut where the token {token.content!r} could stand")
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.forms = {ord(c): "".join(x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal(c))) for c in " " + LETTERS}
        self._clear()

    def plain(self, text: str) -> bool:
        """Whether a piece is one word of letters that have fixed forms in the merge step."""
        return text.lstrip(" ").isalpha() and text.rfind(" ") < 1 and all(map(self.forms.__contains__, map(ord, text)))

    def encode(self, text: str) -> list[int]:
        """The ids of a piece. A plain word goes straight to the merge step."""
        if self.plain(text):
            return [x.id for x in self.tokenizer.model.tokenize(text.translate(self.forms))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _clear(self) -> None:
        self.keys, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray | None = None) -> np.ndarray:
        """The entry of each span, encoding those not seen before. Entry e has ids[bounds[e]:bounds[e + 1]]."""
        keys = span_fingerprints(data, starts, ends) if keys is None else keys
        distinct, first, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        if not known.all():
            new = first[~known]
            raw = data.tobytes()
            texts = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            ids = [self.encode(x) for x in texts]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            entries = np.arange(len(self.bounds) - 1, len(self.bounds) - 1 + len(ids))
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
            self.keys = np.insert(self.keys, at[~known], distinct[~known])
            self.entry = np.insert(self.entry, at[~known], entries)
            at = np.searchsorted(self.keys, distinct)
        return self.entry[at][back] if len(distinct) else np.zeros(0, np.int64)


def worker_memo(definition: bytes) -> Memo:
    """This worker process's memo for a tokenizer; it outlives the task."""
    key = hashlib.sha256(definition).hexdigest()
    if key not in _memos:
        _memos[key] = Memo(load_tokenizer(definition))
    return _memos[key]


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of pieces that tokenizers of words and punctuation never merge across.

    Such a tokenizer joins at most one space to the word after it, and parts
    words from punctuation. So a text is cut before each single space between two
    characters that are surely not white space (printable ASCII, or a character
    of two bytes), and before punctuation that follows a letter or digit.
    Elsewhere it stays whole.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    space, lead = data == 0x20, (data >= 0xC3) & (data <= 0xDF)
    solid = _PRINTABLE[data]
    after = solid | lead
    before = solid
    before[1:] |= lead[:-1]
    cut = np.zeros(len(data), bool)
    cut[1:-1] = space[1:-1] & before[:-2] & after[2:]
    word = _WORD[data]
    word[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut[1:] |= _PUNCTUATION[data[1:]] & word[:-1]
    # What stands next to a text's first or last character belongs to another text.
    filled = np.flatnonzero(np.diff(offsets))
    last = offsets[filled + 1] - 1
    cut[last[space[last]]] = False
    cut[offsets[filled]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(offsets, starts, side="right") - 1


def gather(memo: Memo, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the entries in order, and how many each has."""
    begin, sizes = memo.bounds[entries], np.diff(memo.bounds)[entries]
    total = int(sizes.sum())
    at = np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(begin, sizes)
    return memo.ids[at], sizes
