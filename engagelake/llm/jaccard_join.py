"""Which documents share most of their word n-grams, by T-occurrence search.

Every n-gram has an inverted list of the documents that hold it. Two documents of
x and y n-grams are similar only if they meet in T of the lists. DivideSkip sets
a document's T - 1 longest lists aside, merges the other, short ones to find who
else is in any of them, and probes the long lists only for those candidates. Here
a shuffle by n-gram sorts and merges the short lists of all documents at once,
and binary search in a candidate's sorted n-grams probes the long ones.

Each set also has a bitmap of parities. Two sets differ in at least as many n-grams
as their bitmaps in bits, which rules most pairs of a large group out unprobed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelake.llm.fingerprints import LOWER, blocks, mix, signed, span_fingerprints, windows, word_spans
from engagelake.llm.linking import inverted_lists, linked_groups
from engagelake.llm.tables import broadcast_if_small, per_block, saved, text_key

SKETCH = 1 << 26
PARITIES = 512
PARITY_FIELDS = [f"p{i}" for i in range(PARITIES // 64)]


def _grams(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct n-grams of each text; a shorter text is one n-gram of all its words."""
    data = LOWER[data]
    starts, ends, text = word_spans(data, offsets)
    words = span_fingerprints(data, starts, ends)
    at, grams = windows(words, text, size)
    bounds = np.searchsorted(text[at], np.arange(len(offsets)))
    out = [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    counts = np.bincount(text, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[first[i] : first[i] + counts[i]]
        out[i] = windows(own, np.zeros(len(own), np.int64), len(own))[1]
    return out


def _set_key(grams: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].astype(np.int64))


def long_lists(docs: DataFrame, size: int) -> np.ndarray:
    """A fixed-size table of n-gram buckets, true where some task met far more n-grams than by chance.

    It only decides which lists count as long. Any choice gives the same result;
    a good one keeps passages that many documents share out of the merge.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, met = np.zeros(SKETCH, np.uint8), 0
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                for grams in _grams(data, offsets, size):
                    at = grams & np.uint64(SKETCH - 1)
                    seen[at] += seen[at] < 255
                    met += len(grams)
        load = met / SKETCH
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.flatnonzero(seen > 2 + load + 4 * load**0.5))})

    found = docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long").distinct().toArrow()
    long = np.zeros(SKETCH, bool)
    long[found.column("bucket").to_numpy()] = True
    return np.packbits(long)


def _in_long_lists(grams: np.ndarray, long: np.ndarray) -> np.ndarray:
    at = grams & np.uint64(SKETCH - 1)
    return (long[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 == 1


def _parities(grams: np.ndarray) -> np.ndarray:
    """For each of PARITIES buckets, whether it holds an odd number of the n-grams; packed in 64-bit integers."""
    counts = np.bincount(((grams >> np.uint64(32)) & np.uint64(PARITIES - 1)).astype(np.int64), minlength=PARITIES)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _may_overlap(x: str, y: str, percent: int) -> Column:
    """Whether the bitmaps of rows x and y leave room for the overlap."""
    differ = " + ".join(f"bit_count({x}.parities.{p} ^ {y}.parities.{p})" for p in PARITY_FIELDS)
    return F.expr(f"({differ}) * {100 + percent}L <= ({x}.about + {y}.about) * {100 - percent}L")


def gram_sets(docs: DataFrame, size: int, percent: int, long: np.ndarray) -> DataFrame:
    """One row for each text: how many n-grams it has, a key of the set, its short lists and its parities.

    Texts of a block with the same set send their lists once. ``rank`` is lowest for
    sets with the largest share of n-grams in long lists: of a group of near copies,
    those that were changed least, and so are like most others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(long)

    def describe(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
        sets = _grams(data, offsets, size)
        keys = [_set_key(x) for x in sets]
        lists: list[np.ndarray | None] = []
        ranks, parities = np.zeros(len(sets), np.int64), np.zeros((len(sets), len(PARITY_FIELDS)), np.int64)
        met: set[int] = set()
        for i, (key, grams) in enumerate(zip(keys, sets, strict=True)):
            if key in met or not len(grams):
                lists.append(None)
                continue
            met.add(key)
            late = _in_long_lists(grams, shared.value)
            least = -(-percent * len(grams) // 100)  # no similar document shares fewer
            lists.append(np.concatenate([grams[~late], grams[late]])[: len(grams) - least + 1].view(np.int64))
            ranks[i], parities[i] = -1000 * int(late.sum()) // len(grams), _parities(grams)
        sizes = np.array([len(x) for x in sets], np.int64)
        packed = pa.StructArray.from_arrays([pa.array(x) for x in parities.T.copy()], PARITY_FIELDS)
        return {"n": sizes, "set": np.array(keys, np.int64), "lists": pa.array(lists, pa.list_(pa.int64())), "rank": ranks, "parities": packed}

    keyed = docs.withColumn("hash", F.xxhash64("text"))
    schema = f"doc_id long, hash long, n long, set long, lists array<long>, rank long, parities struct<{', '.join(f'{p}: long' for p in PARITY_FIELDS)}>"
    return per_block(keyed, "text", ["doc_id", "hash"], schema, describe)


def _enough(count: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether two sets of sizes a and b that meet in ``count`` short lists can still reach the overlap.

    Past the shorter reach of their short lists, at most the long lists of one of them remain.
    """
    needed = F.ceil(percent * (a + b) / (100.0 + percent) - 1e-9)
    beyond = F.greatest(F.ceil(percent * a / 100.0), F.ceil(percent * b / 100.0)) - 1
    return count >= needed - beyond


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets really overlap enough."""
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select(F.col("b").alias("set"))).distinct()
    holders = sets.join(wanted, "set").groupBy("set").agg(F.min(F.struct(F.col("doc_id").alias("id"), "hash")).alias("key"))
    holders = broadcast_if_small(saved(holders, "set_holders"))

    def list_grams(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
        return {"grams": pa.array([x.tobytes() for x in _grams(data, offsets, size)], pa.binary())}

    texts = docs.select(text_key().alias("key"), "text").join(holders, "key").select("set", "text")
    grams = saved(per_block(texts, "text", ["set"], "set long, grams binary", list_grams).dropDuplicates(["set"]), "set_grams")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = sorted((np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)), key=len)
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    left = grams.select(F.col("set").alias("a"), F.col("grams").alias("a_grams"))
    right = grams.select(F.col("set").alias("b"), F.col("grams").alias("b_grams"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "a_grams", "b_grams")
    return both.mapInArrow(probe, "a long, b long")


def document_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The ``group`` of each text with words, by its id and hash, and its number of n-grams ``n``; null for texts without."""
    sets = saved(gram_sets(docs, size, percent, long_lists(docs, size)), "gram_sets")
    rows = sets.select(F.explode("lists").alias("gram"), "set", F.col("n").alias("about"), "rank")
    lists = inverted_lists(rows, order="rank")
    groups = linked_groups(
        lists,
        close=lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b),
        enough=lambda met, a, b: _enough(met, a, b, percent),
        verify=lambda pairs: _verified(pairs, docs, sets, size, percent),
        details=sets.where("lists is not null").select("set", "parities").dropDuplicates(["set"]),
        possible=lambda x, y: _may_overlap(x, y, percent),
    )
    named = sets.select("doc_id", "hash", "n", "set").join(groups.selectExpr("node set", "component"), "set", "left")
    return named.select("doc_id", "hash", "n", F.when(F.col("n") > 0, F.coalesce("component", "set")).alias("group"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more over word n-grams.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    can reach. Texts are compared whole, in lower-case ASCII. A text with fewer
    words than ``size`` is one n-gram of them all. A text without words, or null,
    has none and links with nothing. Documents with the same n-grams are one set,
    which is compared once. Rows with a null id take part; a group without any id
    has a null component_id.

    Large groups of near copies never meet pair by pair: members are first linked
    to the smallest set of their lists, and then only documents that are still
    apart are compared.
    """
    groups = saved(document_groups(docs, size, percent), "document_groups")
    smallest = groups.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    worded = groups.where("n > 0").join(smallest, "group").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return worded.union(groups.where("n = 0").select("doc_id", "n", "doc_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, with all its columns.

    Of repeated rows one stays. Texts without words are no copies and all stay.
    """
    groups = saved(document_groups(docs).where("n > 0").select(F.struct(F.col("doc_id").alias("id"), "hash").alias("__key"), "group"), "document_groups")
    kept = groups.groupBy("group").agg(F.min("__key").alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = groups.join(kept, "group").groupBy("__key", "kept").agg(F.count("*").alias("n"))
    copies = saved(copies.select("__key", (F.col("__key") != F.col("kept")).alias("gone"), "n").where("gone or n > 1"), "copies")
    keyed = docs.withColumn("__key", text_key())
    single = keyed.join(broadcast_if_small(copies.select("__key")), "__key", "left_anti")
    repeated = keyed.join(broadcast_if_small(copies.where("not gone").select("__key")), "__key", "left_semi").dropDuplicates(["__key"])
    return single.union(repeated).drop("__key")
