"""Who watches what, and who comes back: audience overlap and weekly cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATED_VIDEOS = 10


def related_videos(rows: DataFrame, media: DataFrame, k: int = RELATED_VIDEOS) -> DataFrame:
    """The ``k`` videos whose audience overlaps most with each video's own.

    Similarity is the shared visitors over those of either video. Visitors with the
    same set of videos are counted together first, so pairs are formed once for
    each different set and not once for each visitor.
    """
    watched = rows.where("media_id IS NOT NULL AND visitor_id IS NOT NULL").select("media_id", "visitor_id").distinct()
    sizes = watched.groupBy("media_id").agg(F.count("*").alias("visitors"))
    sets = watched.groupBy("visitor_id").agg(F.array_sort(F.collect_list("media_id")).alias("videos"))
    sets = sets.where(F.size("videos") > 1).groupBy("videos").agg(F.count("*").alias("visitors"))
    first = sets.select("visitors", "videos", F.posexplode("videos").alias("at", "a"))
    pairs = first.select("visitors", "a", F.explode(F.expr("slice(videos, at + 2, size(videos))")).alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.sum("visitors").alias("shared_visitors"))
    both = shared.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "shared_visitors")
    both = both.select(F.col("p.a").alias("media_id"), F.col("p.b").alias("related_media_id"), "shared_visitors")
    both = both.join(sizes, "media_id").join(sizes.selectExpr("media_id related_media_id", "visitors others"), "related_media_id")
    similar = both.withColumn("similarity", F.col("shared_visitors") / (F.col("visitors") + F.col("others") - F.col("shared_visitors")))
    best = Window.partitionBy("media_id").orderBy(F.desc("similarity"), F.desc("shared_visitors"), "related_media_id")
    ranked = similar.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    titled = ranked.join(media.selectExpr("media_id related_media_id", "title related_title"), "related_media_id", "left")
    return titled.select("media_id", "position", "related_media_id", "related_title", "shared_visitors", "similarity")


def visitor_retention(rows: DataFrame) -> DataFrame:
    """How many visitors of each weekly cohort came back in each later week.

    A cohort is named by the Monday (UTC) of its visitors' first week. Weeks in
    which none of them watched are absent.
    """
    week = F.to_date(F.date_trunc("week", "date"))
    weeks = rows.where("visitor_id IS NOT NULL AND date IS NOT NULL").select("visitor_id", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("visitor_id"))
    later = weeks.withColumn("cohort_week", cohort).withColumn("weeks_later", (F.datediff("week", "cohort_week") / 7).cast("int"))
    counts = later.groupBy("cohort_week", "weeks_later").agg(F.count("*").alias("visitors"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))
