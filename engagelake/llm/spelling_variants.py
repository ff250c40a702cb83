"""Groups of words that are spelled almost alike, each under its most used form.

A word's letters are taken as a set of (letter, its how-manieth) pairs: a letter
inserted or deleted changes one such element, a letter replaced changes two. The
elements are dealt to a few parts, so two words one edit apart agree in all but two
parts at most. Every choice of that many parts gives an exact signature (PartEnum);
words that share one are candidates. An edit also leaves one half of a word as it
was, so each signature carries a half, which tells words of the same letters apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelake.llm.fingerprints import LOWER, blocks, gathered, span_fingerprints, word_spans
from engagelake.llm.tables import saved

PARTS = 4
_LETTER = np.array([chr(c).isalpha() and c < 0x80 for c in range(256)])


def letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with A-Z in lower case, and start, end and text of each run of letters from A to Z and U+00C0 to U+00FF."""
    latin = data == 0xC3  # leads the two bytes of U+00C0 to U+00FF, and nothing else
    letter = _LETTER[data] | latin
    letter[1:] |= latin[:-1]
    plain = np.where(letter, LOWER[data], np.uint8(0x20))
    return plain, *word_spans(plain, offsets)


def word_uses(docs: DataFrame, least_letters: int = 5, least_uses: int = 3) -> DataFrame:
    """How often each word occurs in all texts: ``word``, ``n``. Each block of texts is counted before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                plain, starts, ends, _ = letter_words(data, offsets)
                long = ends - starts >= least_letters
                starts, ends = starts[long], ends[long]
                _, first, counts = np.unique(span_fingerprints(plain, starts, ends), return_index=True, return_counts=True)
                letters, sizes = gathered(plain, starts[first], ends[first])
                bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
                words = pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
                yield pa.RecordBatch.from_pydict({"word": words, "n": pa.array(counts)})

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
    return counted.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


def _signatures(word: str) -> set[int]:
    """Keys of which two words share one at least if they are one edit apart."""
    seen: dict[str, int] = {}
    parts = [0] * PARTS
    for c in word:
        k = seen[c] = seen.get(c, 0) + 1
        parts[(7 * ord(c) + 3 * k) % PARTS] += hash((ord(c), k))  # hashes of numbers are the same in all workers
    keys, size = set(), len(word)
    for half in {size // 2, (size + 1) // 2}:
        for side, text in enumerate((word[:half], word[size - half :])):
            own = zlib.crc32(text.encode())
            keys |= {hash((half, side, own, a, b, parts[a], parts[b])) for a, b in combinations(range(PARTS), PARTS - 2)}
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (x, y) of different words of which one edit makes the other, in both orders, with the uses ``n`` of y."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list(_signatures(w)) for w in batch.column("word").to_pylist()]
            row = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
            yield pa.RecordBatch.from_pydict({"key": pa.array([k for own in keys for k in own], pa.int64())} | {n: batch.column(n).take(row) for n in ("word", "n")})

    signed = words.select("word", "n").mapInArrow(sign, "key long, word string, n long")
    # Spark takes the signatures to be as few as the words and would send them all through the driver.
    x, y = signed.alias("x"), signed.hint("merge").alias("y")
    near = F.expr("x.key = y.key and x.word < y.word and abs(length(x.word) - length(y.word)) <= 1 and levenshtein(x.word, y.word, 1) = 1")
    pairs = x.join(y, near).select(F.struct("x.word", "x.n").alias("a"), F.struct("y.word", "y.n").alias("b")).distinct()
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.select(both.alias("p")).select(F.col("p.a.word").alias("x"), F.col("p.b.word").alias("y"), F.col("p.b.n").alias("n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where following ``form`` from each ``word`` ends. Paths double, so the steps grow with the logarithm of the longest."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = roots.selectExpr("word root", "root further")
        joined = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        joined = saved(joined, "word_roots")
        roots = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_uses: int = 3, ratio: int = 2) -> DataFrame:
    """Each frequent word of all texts with the form it is likely a variant of.

    Returns word, form, root, n, n_near, form_n. Words are runs of letters from A to
    Z and U+00C0 to U+00FF without the case of A to Z, with at least ``least_letters``
    letters and ``least_uses`` uses. Two are near if one letter inserted, deleted or
    replaced makes them equal. The form is the most used near word (ties: the first
    in code-point order) if it has ``ratio`` times the word's uses or more, else null; the
    root is where forms lead in the end, or the word itself. Null and empty texts
    have no words; repeated rows count each time.
    """
    words = saved(word_uses(docs, least_letters, least_uses), "word_uses")
    best = F.min(F.struct((-F.col("n")).alias("rank"), F.col("y").alias("form")))
    near = near_words(words).groupBy("x").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, words["word"] == near["x"], "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    fits = -F.col("best.rank") >= ratio * F.col("n")
    known = known.select("word", "n", "n_near", F.when(fits, F.col("best.form")).alias("form"), F.when(fits, -F.col("best.rank")).alias("form_n"))
    known = saved(known, "near_forms")
    rooted = known.join(_roots(known.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
