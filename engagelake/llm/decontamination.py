"""Finding benchmark items inside training documents.

A document that holds most of an item's shingles must hold at least one of any few
of them. How few depends on the item's size, so items are signed by size: each with
just enough of its smallest shingle hashes (MinHashes) that no document with the
required share can miss all of them. Documents that meet a signature are then
compared with the whole item, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelake.llm.tables import broadcast_if_small, saved, text_key

SHINGLE = 5
PERCENT = 80


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingles(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words; fewer words are one shingle together, none give none."""
    n = F.size(words)
    every = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(F.col(words), i + k) for k in range(1, size)]))
    return F.when(n >= size, F.slice(every, 1, F.greatest(n - size + 1, F.lit(0)))).when(n > 0, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(F.expr("array()").cast("array<bigint>"))


def _runs(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, as those of whole items that are shorter than a shingle."""
    every = F.transform(words, lambda w, i: F.xxhash64(F.array_join(F.slice(F.col(words), i + 1, F.lit(size)), " ")))
    return F.slice(every, F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(0)))


def contained_items(docs: DataFrame, items: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Pairs of a document and an item of which it holds ``percent`` percent of the shingles or more.

    Returns the text's ``key``, doc_id, item_id, n_shared and n_shingles (the item's). Texts are read
    whole and compared in lower case. Null and empty texts hold nothing and are in
    nothing. An item shorter than a shingle is found wherever all its words follow
    each other. Repeated rows count once.
    """
    named = items.select("item_id", _words("text").alias("words")).select("item_id", F.array_distinct(_shingles("words", size)).alias("shingles"), F.least(F.size("words"), F.lit(size)).alias("run"))
    named = saved(named.where(F.size("shingles") > 0).distinct().withColumn("item", F.xxhash64("item_id", "shingles")), "benchmark_items")
    short = [row.run for row in named.where(f"run < {size}").select("run").distinct().collect()]
    held_shingles = F.concat(_shingles("words", size), *[_runs("words", n) for n in short])
    least = F.ceil(F.size("shingles") * percent / 100)
    signed = named.select("item", F.explode(F.slice(F.array_sort("shingles"), 1, (F.size("shingles") - least + 1).cast("int"))).alias("shingle"))
    signed = broadcast_if_small(saved(signed, "item_signatures"))

    held = docs.where("text is not null").select(text_key().alias("key"), _words("text").alias("words"))
    met = held.select("key", F.explode(held_shingles).alias("shingle")).join(signed, "shingle").select("key", "item").distinct()
    met = broadcast_if_small(saved(met.groupBy("key").agg(F.collect_list("item").alias("items")), "likely_leaks"))

    texts = docs.select(text_key().alias("key"), "text").join(met, "key").dropDuplicates(["key"])
    texts = texts.select("key", "items", _words("text").alias("words")).select("key", "items", held_shingles.alias("held"))
    both = texts.select("key", "held", F.explode("items").alias("item")).join(broadcast_if_small(named), "item")
    counted = both.select("key", F.col("key.id").alias("doc_id"), "item_id", F.size(F.array_intersect("shingles", "held")).alias("n_shared"), F.size("shingles").alias("n_shingles"))
    return counted.where(f"100 * n_shared >= {percent} * n_shingles")


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaked = broadcast_if_small(saved(contained_items(docs, items).select(F.col("key").alias("__key")).distinct(), "leaked_documents"))
    return docs.withColumn("__key", text_key()).join(leaked, "__key", "left_anti").drop("__key")
