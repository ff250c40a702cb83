"""How results and titles stood in the past."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagelake.operators.conform import best_per_key, conform_events, silver_preference, with_event_ts
from engagelake.sources.api_pages import lookup_title

#: What a silver row adds to the headline figures.
MEASURED = ("media_id", "visitor_id", "event_ts", "watched_percent")


def silver_versions(landed: DataFrame) -> DataFrame:
    """Each event as silver held it from one of its load dates (``since``) to the next (``until``).

    ``until`` is NULL for the version in force. An event has a version for each
    load date that delivered it, however often it came that day.
    """
    delivered = best_per_key(conform_events(landed, carry=("load_date",)), ("load_date",))
    loads = Window.partitionBy("surrogate_key").orderBy("load_date")
    state = F.min_by(F.struct("media_id", "visitor_id", "captured_timestamp", "watched_percent"), silver_preference())
    versions = delivered.select(
        state.over(loads.rowsBetween(Window.unboundedPreceding, 0)).alias("row"),
        F.col("load_date").alias("since"),
        F.lead("load_date").over(loads).alias("until"),
    )
    return with_event_ts(versions.select("row.*", "since", "until")).select(*MEASURED, "since", "until")


def kpi_history(landed: DataFrame) -> DataFrame:
    """The headline figures after each load date, from the rows landed by then.

    Rows are summed by the period they were in force, and only those few sums are
    spread over the load dates; nothing is subtracted, so means stay plain.
    """
    dates = landed.agg(F.array_sort(F.collect_set("load_date"))).scalar()
    dated = silver_versions(landed).where("event_ts IS NOT NULL")

    def spread(periods: DataFrame, in_force: Callable[[Column], Column]) -> DataFrame:
        """One row for each load date after which a row was in force."""
        return periods.withColumn("dates", dates).withColumn("load_date", F.explode(F.filter("dates", in_force)))

    sums = dated.groupBy("since", "until").agg(
        F.count("*").alias("plays"), F.sum("watched_percent").alias("percent"), F.count("watched_percent").alias("known")
    )
    sums = spread(sums, lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until")))).groupBy("load_date")
    sums = sums.agg(F.sum("plays").alias("total_plays"), (F.sum("percent") / F.nullif(F.sum("known"), F.lit(0))).alias("avg_watched_pct"))

    def present(column: str, name: str) -> DataFrame:
        """Distinct ids in force after each load date: for good from some date on, and for a while before it."""
        spans = F.collect_set(F.when(F.col("until").isNotNull(), F.struct("since", "until")))
        ids = dated.where(F.col(column).isNotNull()).groupBy(column)
        ids = ids.agg(F.min(F.when(F.col("until").isNull(), F.col("since"))).alias("stays"), spans.alias("spans"))
        good = ids.where("stays IS NOT NULL").groupBy("stays").agg(F.count("*").alias("n"))
        early = lambda d: (F.col("stays").isNull() | (d < F.col("stays"))) & F.exists("spans", lambda s: (d >= s["since"]) & (d < s["until"]))
        before = spread(ids.where(F.size("spans") > 0), early).groupBy("load_date").agg(F.count("*").alias("n"))
        both = spread(good, lambda d: d >= F.col("stays")).select("load_date", "n").union(before)
        return both.groupBy("load_date").agg(F.sum("n").alias(name))

    out = landed.select("load_date").distinct().join(sums, "load_date", "left")
    out = out.join(present("visitor_id", "unique_visitors"), "load_date", "left").join(present("media_id", "active_videos"), "load_date", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return out.select("load_date", count("total_plays"), count("unique_visitors"), "avg_watched_pct", count("active_videos"))


def title_versions(lookups: DataFrame) -> DataFrame:
    """Every title a media id has had, numbered from 1, with the period it was valid.

    Lookups that gave no title say nothing. A title that returns is a new version.
    """
    order = Window.partitionBy("media_id").orderBy("looked_up_at", "lookup_id")
    named = lookups.select("media_id", "looked_up_at", "lookup_id", lookup_title().alias("title")).where("title IS NOT NULL")
    changed = named.withColumn("before", F.lag("title").over(order)).where("before IS NULL OR before <> title")
    return changed.select(
        "media_id",
        F.row_number().over(order).alias("version"),
        "title",
        F.col("looked_up_at").alias("valid_from"),
        F.lead("looked_up_at").over(order).alias("valid_to"),
    )


def plays_by_title(versions: DataFrame, silver: DataFrame) -> DataFrame:
    """Add to each title version the dated plays made while it was valid; the first also has all earlier ones.

    A media id's few version starts travel as one array, so an event meets them in
    one row however many titles its video has had.
    """
    starts = versions.groupBy("media_id").agg(F.array_sort(F.collect_list("valid_from")).alias("starts"))
    dated = silver.where("event_ts IS NOT NULL").select("media_id", "event_ts").join(starts, "media_id")
    version = F.greatest(F.lit(1), F.size(F.filter("starts", lambda s: s <= F.col("event_ts"))))
    plays = dated.groupBy("media_id", version.alias("version")).agg(F.count("*").alias("plays"))
    return versions.join(plays, ["media_id", "version"], "left").withColumn("plays", F.coalesce("plays", F.lit(0).cast("long")))
