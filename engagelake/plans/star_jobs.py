"""Jobs that publish the silver layer and the gold star from landed events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.operators import audits
from engagelake.operators.conform import conform_events as conform
from engagelake.operators.conform import public_silver
from engagelake.operators.star import masked_visitors as mask
from engagelake.operators.star import register_gold, star_integrity as integrity
from engagelake.plans.star import star_from_tables
from engagelake.plans.storage import write_then_read
from engagelake.session import configure, run_folder
from engagelake.sources.tables import landed_events


def conform_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed event mapped to the seven silver fields plus its surrogate key, repeats kept."""
    configure(spark)
    return conform(landed_events(spark, tables))


def _stored(df: DataFrame, table: str, root: str | None, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table under ``root``, or in a new folder if there is none, and read it back."""
    return write_then_read(df.sparkSession, df, os.path.join(root or run_folder(df.sparkSession, table), table), partition_by)


def silver_events(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Write ``silver``: one row per surrogate key, the latest delivery winning."""
    return public_silver(_stored(star_from_tables(spark, tables).silver, "silver", root))


def dim_media(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Write the media dimension: title, channel and first-seen time per media id."""
    return _stored(star_from_tables(spark, tables).dim_media, "dim_media", root)


def dim_visitor(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Write the visitor dimension: IP address and country of each visitor's earliest event."""
    return _stored(star_from_tables(spark, tables).dim_visitor, "dim_visitor", root)


def fact_media_engagement(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Write the fact by event day: one row per silver event with its keys, time and measures."""
    fact = star_from_tables(spark, tables).fact.withColumn("event_day", F.to_date("date"))
    return _stored(fact, "fact_media_engagement", root, ["event_day"]).drop("event_day")


def enriched_engagement(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows with media and visitor attributes, as the dashboard reads them."""
    return star_from_tables(spark, tables).enriched


def masked_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Visitor dimension with the last IPv4 octet zeroed and other addresses removed."""
    return mask(star_from_tables(spark, tables).dim_visitor)


def gold_registration(spark: SparkSession, tables: str) -> DataFrame:
    """Register the gold tables under their SQL names and count their rows."""
    star = star_from_tables(spark, tables)
    return register_gold(spark, star.dim_media, star.dim_visitor, star.fact)


def star_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """Violations of the star's key rules: duplicate and NULL keys, orphan fact rows."""
    star = star_from_tables(spark, tables)
    return integrity(star.dim_media, star.dim_visitor, star.fact)


def shared_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Titles held by more than one media id, whose report rows merge."""
    return audits.shared_titles(star_from_tables(spark, tables).dim_media)


def visitor_country_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Visitors whose events report more than one country, with the one kept."""
    star = star_from_tables(spark, tables)
    return audits.visitor_country_conflicts(star.silver, star.dim_visitor)


def media_title_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Media ids whose events carry more than one title, with the one kept."""
    star = star_from_tables(spark, tables)
    return audits.media_title_changes(star.silver, star.dim_media)


def late_event_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per load date: rows, rows landing two or more days late, and the largest lag."""
    configure(spark)
    return audits.late_event_audit(landed_events(spark, tables))


def redelivery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per load date: rows, keys, keys redelivered from earlier loads, exact repeats."""
    configure(spark)
    return audits.redelivery_report(landed_events(spark, tables))
