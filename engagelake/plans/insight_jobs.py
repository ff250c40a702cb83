"""Jobs on audiences, on how figures and titles stood in the past, and on stored layers.

Jobs that write layers put them under ``root``, or in a new folder of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.operators import audience, history
from engagelake.operators import report as R
from engagelake.plans.day_layers import add_batches, erase_visitors
from engagelake.plans.medallion import medallion_rebuild
from engagelake.plans.star import fact_in_days, star_from_layers, star_from_tables
from engagelake.plans.storage import write_then_read
from engagelake.session import configure, run_folder
from engagelake.sources import tables as T


def related_videos(spark: SparkSession, tables: str) -> DataFrame:
    """For each video, the ten others that most of its viewers share, to suggest next."""
    star = star_from_tables(spark, tables)
    return audience.related_videos(R.default_selection(star.fact), star.dim_media)


def visitor_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly cohorts of visitors and how many of them came back in each later week."""
    return audience.visitor_retention(star_from_tables(spark, tables).fact)


def kpi_history(spark: SparkSession, tables: str) -> DataFrame:
    """The headline KPIs as they stood after each load date."""
    configure(spark)
    return history.kpi_history(T.landed_events(spark, tables))


def dim_media_history(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Every title a video has had, when, and the plays made under it; also written as a table."""
    silver = star_from_tables(spark, tables).silver
    versions = history.title_versions(T.title_lookups(spark, tables))
    out = os.path.join(root or run_folder(spark, "dim_media_history"), "dim_media_history")
    return write_then_read(spark, history.plays_by_title(versions, silver).select(
        "media_id", "version", "title", "valid_from", "valid_to", "plays"), out)


def report_day_range(
    spark: SparkSession, tables: str, start_day: str = "2025-04-01", end_day: str = "2025-04-14", root: str | None = None
) -> DataFrame:
    """Headline KPIs of a day range, read from the gold tables this job writes first."""
    configure(spark)
    root = root or run_folder(spark, "report_day_range")
    medallion_rebuild(spark, T.landed_events(spark, tables), root)
    kpis = R.kpis(fact_in_days(star_from_layers(spark, root), start_day, end_day))
    days = [F.lit(day).cast("date").alias(name) for day, name in ((start_day, "start_day"), (end_day, "end_day"))]
    return kpis.select(*days, "*")


def visitor_erasure(spark: SparkSession, tables: str, visitor_keys: list[str] | None = None, root: str | None = None) -> DataFrame:
    """The star after visitors were erased from all layers; by default the one with most events."""
    configure(spark)
    landed = T.landed_events(spark, tables)
    root = root or run_folder(spark, "visitor_erasure")
    if visitor_keys is None:
        counts = landed.where("visitor_key IS NOT NULL").groupBy("visitor_key").count()
        visitor_keys = [r.visitor_key for r in counts.orderBy(F.desc("count"), "visitor_key").limit(1).collect()]
    add_batches(spark, root, landed, F.col("load_date"))
    erase_visitors(spark, root, visitor_keys)
    return star_from_layers(spark, root).enriched
