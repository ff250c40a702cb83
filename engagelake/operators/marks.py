"""High-water marks of incremental ingestion, kept per media id.

The checkpoint history is an append-only table of (run_id, media_id, mark,
committed_at); a NULL media id is an old global mark that applies to every
media id. A fetch commits a new mark only when it paged to a clean end and
landed something, so a failed fetch never skips events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagelake.functions.columns import EPOCH_TEXT, UNKNOWN_TITLE

MARK_COLUMNS = ("run_id", "media_id", "mark", "committed_at")

LANDED_COLUMNS = (
    "response_id",
    "position",
    "run_id",
    "target_media_id",
    "media_name",
    "event_key",
    "visitor_key",
    "ip",
    "country",
    "received_at",
    "created_at",
    "percent_viewed",
    "extracted_at",
    "load_date",
)


def epoch() -> Column:
    return F.lit(EPOCH_TEXT).cast("timestamp")


def current_marks(media_ids: DataFrame, history: DataFrame) -> DataFrame:
    """Mark each media id starts from: the greatest mark stored for it or globally.

    ``media_ids`` has a ``media_id`` column. The global mark is one scalar
    subquery, so no cross join is formed; repeated commits change nothing.
    """
    ids = media_ids.select("media_id").filter(F.col("media_id").isNotNull()).distinct()
    per = history.filter(F.col("media_id").isNotNull()).groupBy("media_id").agg(F.max("mark").alias("_m"))
    glob = history.filter(F.col("media_id").isNull()).agg(F.max("mark")).scalar()
    out = ids.join(per, "media_id", "left")
    return out.select("media_id", F.coalesce(F.greatest(F.col("_m"), glob), epoch()).alias("mark"))


def new_events_since_mark(timed: DataFrame, marks: DataFrame) -> DataFrame:
    """Events strictly newer than their media id's mark, compared as instants."""
    joined = timed.join(marks.select("media_id", F.col("mark").alias("_mark")), "media_id", "left")
    mark = F.coalesce(F.col("_mark"), epoch())
    return joined.filter(F.col("event_time").isNotNull() & (F.col("event_time") > mark)).drop("_mark")


def attach_titles(events: DataFrame, titles: DataFrame) -> DataFrame:
    """Title per event's media id, and per run where ``titles`` has runs; the placeholder without a lookup."""
    keys = [c for c in ("run_id", "media_id") if c in titles.columns]
    joined = events.join(titles.select(*keys, F.col("title").alias("_title")), keys, "left")
    return joined.withColumn("media_name", F.coalesce(F.col("_title"), F.lit(UNKNOWN_TITLE))).drop("_title")


def landing_rows(new_events: DataFrame, titles: DataFrame, starts: DataFrame) -> DataFrame:
    """Events as landed: provenance stamped, event time resolved into received_at.

    ``extracted_at`` is the run's start and ``load_date`` its UTC date. Keeps
    ``page``, ``event_time`` and ``ended_cleanly`` for the commit step.
    """
    titled = attach_titles(new_events, titles)
    with_run = titled.join(starts, "run_id", "left")
    return with_run.select(
        "response_id",
        "position",
        "run_id",
        F.col("media_id").alias("target_media_id"),
        "media_name",
        "event_key",
        "visitor_key",
        "ip",
        "country",
        F.col("time_text").alias("received_at"),
        "created_at",
        "percent_viewed",
        F.col("run_start").alias("extracted_at"),
        F.to_date("run_start").alias("load_date"),
        "page",
        "event_time",
        "ended_cleanly",
    )


def commit_marks(landed: DataFrame, committed_at: Column | None = None) -> DataFrame:
    """New mark of each cleanly ended fetch that landed events: its latest event time."""
    stamp = committed_at if committed_at is not None else F.current_timestamp()
    clean = landed.filter(F.col("ended_cleanly"))
    per = clean.groupBy("run_id", F.col("target_media_id").alias("media_id")).agg(F.max("event_time").alias("mark"))
    return per.select("run_id", "media_id", "mark", stamp.alias("committed_at"))


def ingest_freshness(media_ids: DataFrame, marks: DataFrame, timed: DataFrame, new_events: DataFrame) -> DataFrame:
    """Per media id: its mark, the newest event the API serves, and how many are new."""
    latest = timed.groupBy("media_id").agg(F.max("event_time").alias("latest_event_time"))
    counts = new_events.groupBy("media_id").agg(F.count(F.lit(1)).alias("new_events"))
    out = marks.join(latest, "media_id", "left").join(counts, "media_id", "left")
    return out.select(
        "media_id",
        "mark",
        "latest_event_time",
        F.coalesce(F.col("new_events"), F.lit(0)).cast("long").alias("new_events"),
    )


def replay_runs(timed: DataFrame, fetches: DataFrame, initial: DataFrame, lookback_days: int = 0) -> tuple[DataFrame, DataFrame]:
    """Apply fetch runs in start order, each using the marks earlier runs committed.

    A mark only ever moves to the greatest landed time of a cleanly ended fetch,
    and a fetch lands exactly its events above the mark in force. So the mark in
    force for a run is the initial mark raised to the latest event time of every
    earlier clean fetch of that media id: a running maximum, computed with one
    window over per-fetch rows (not over events), with no loop over runs.

    ``timed`` holds decoded events with ``run_id``, ``media_id``, ``event_time``;
    ``fetches`` has ``run_id``, ``media_id``, ``ended_cleanly``, ``run_start``;
    ``initial`` has ``media_id``, ``mark``. Returns (landed events, commits). Events
    up to ``lookback_days`` older than the mark land too (again, if they had before),
    so late ones aren't lost; a mark never moves back.
    """
    latest = timed.filter(F.col("event_time").isNotNull()).groupBy("run_id", "media_id").agg(
        F.max("event_time").alias("_max_t")
    )
    per_fetch = fetches.join(latest, ["run_id", "media_id"], "left").join(
        initial.select("media_id", F.col("mark").alias("_init")), "media_id", "left"
    )
    w = Window.partitionBy("media_id").orderBy("run_start", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max(F.when(F.col("ended_cleanly"), F.col("_max_t"))).over(w)
    per_fetch = per_fetch.withColumn("mark_in_force", F.coalesce(F.greatest(F.col("_init"), earlier), epoch()))
    after = F.greatest(epoch(), F.col("mark_in_force") - F.make_dt_interval(F.lit(lookback_days)))
    in_force = per_fetch.select("run_id", "media_id", after.alias("_after"))
    landed = timed.join(in_force, ["run_id", "media_id"], "inner").filter(
        F.col("event_time").isNotNull() & (F.col("event_time") > F.col("_after"))
    ).drop("_after")
    commits = per_fetch.filter(
        F.col("ended_cleanly") & F.col("_max_t").isNotNull() & (F.col("_max_t") > F.col("mark_in_force"))
    ).select("run_id", "media_id", F.col("_max_t").alias("mark"), "run_start")
    return landed, commits
