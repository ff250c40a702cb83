"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelake.llm.tables import discard, saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node it can reach: ``node``, ``component``.

    ``links`` has the long columns a and b; order, repeats and self-links don't
    matter. Nodes without links are absent. Each step first hangs a node's larger
    neighbours on its least one, then its smaller ones; the paths halve, so the
    steps grow with the logarithm of the longest path. Counts combine before the
    shuffle, so a node linked to most others costs no single task.
    """
    star = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(star)
    while True:
        both = star.union(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = saved(large.where("a <> b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        done, star = star, saved(small.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "links")
        discard(done, large)
        before, state = state, _state(star)
        if state == before:
            break
    roots = star.select(F.col("b").alias("node")).distinct()
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
