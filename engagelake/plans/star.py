"""Silver and gold built lazily from landed events.

``build_star`` composes the whole refinement as one lazy plan; the report jobs
read its parts, and Catalyst prunes what a given report does not use (a left
join to a dimension whose columns are unused is removed, since the dimension
is unique on its key).
"""

from __future__ import annotations

from dataclasses import dataclass

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.operators.conform import conform_events, silver_events
from engagelake.operators.star import (
    FACT_COLUMNS,
    MEDIA_KEY,
    VISITOR_KEY,
    enriched_engagement,
    fact_media_engagement,
    lookup_key,
    media_lookup,
    visitor_lookup,
)
from engagelake.session import configure
from engagelake.sources.tables import landed_events


#: The fact as written, partitioned by day.
FACT_LAYER = (
    "surrogate_key string, media_id string, visitor_id string, date timestamp, play_count long, play_rate double, "
    "total_watch_time long, watched_percent double, event_day date"
)

SILVER_LAYER = (
    "surrogate_key string, media_id string, title string, visitor_id string, ip_address string, country string, "
    "captured_timestamp string, watched_percent double, event_ts timestamp, silver_processed_at timestamp, extracted_at string"
)


@dataclass(frozen=True)
class Star:
    silver: DataFrame
    media_lookup: DataFrame
    visitor_lookup: DataFrame
    fact: DataFrame

    @property
    def dim_media(self) -> DataFrame:
        return self.media_lookup.drop(MEDIA_KEY)

    @property
    def dim_visitor(self) -> DataFrame:
        return self.visitor_lookup.drop(VISITOR_KEY)

    @property
    def enriched(self) -> DataFrame:
        return enriched_engagement(self.fact, self.media_lookup, self.visitor_lookup)


def star_from_silver(silver: DataFrame) -> Star:
    return Star(silver, media_lookup(silver), visitor_lookup(silver), fact_media_engagement(silver))


def build_star(landed: DataFrame, processed_at: Column | None = None) -> Star:
    return star_from_silver(silver_events(conform_events(landed), processed_at))


def star_from_tables(spark: SparkSession, tables: str) -> Star:
    configure(spark)
    return build_star(landed_events(spark, tables))


def star_from_layers(spark: SparkSession, root: str) -> Star:
    """The star as written by a medallion run under ``root``.

    This is how reports run in production: the layers are built once, and every
    dashboard query reads the narrow gold tables, with day filters pruning the
    fact's ``event_day`` partitions, instead of refining raw events again.
    """
    configure(spark)
    silver = spark.read.schema(SILVER_LAYER).parquet(os.path.join(root, "silver"))
    media = spark.read.parquet(os.path.join(root, "dim_media"))
    visitors = spark.read.parquet(os.path.join(root, "dim_visitor"))
    fact = spark.read.schema(FACT_LAYER).parquet(os.path.join(root, "fact_media_engagement"))
    return Star(
        silver,
        media.select(lookup_key("media_id", MEDIA_KEY), "*"),
        visitors.select(lookup_key("visitor_id", VISITOR_KEY), "*"),
        fact,
    )


def fact_in_days(star: Star, first_day: str, last_day: str) -> DataFrame:
    """Fact rows of an inclusive day range; on written layers the bounds reach
    the scan as partition filters."""
    first, last = (F.lit(d).cast("date") for d in (first_day, last_day))
    fact = star.fact
    if "event_day" in fact.columns:
        fact = fact.filter(F.col("event_day").between(first, last))
    return fact.filter(F.to_date("date").between(first, last)).select(*FACT_COLUMNS)


def day_range(star: Star, first_day: str, last_day: str) -> DataFrame:
    """Enriched rows of an inclusive day range."""
    return enriched_engagement(fact_in_days(star, first_day, last_day), star.media_lookup, star.visitor_lookup)
