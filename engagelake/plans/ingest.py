"""Incremental ingestion of recorded API pages into the JSON landing zone.

The lazy pieces (validation, cutoff, decoding, marks) come from
``sources.api_pages`` and ``operators.marks``; this module adds the writes:
events land as JSON under ``load_date=`` folders, one sub-folder per fetch, so
landing a fetch again replaces it instead of duplicating it; marks are appended
to the checkpoint history only after the data they cover is written, and only
for fetches not committed before.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagelake.operators import marks as M
from engagelake.plans.storage import append, path_exists, read_parquet_or_empty, replace_partitions
from engagelake.sources import api_pages as P

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS, "dateFormat": "yyyy-MM-dd"}

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("target_media_id", T.StringType()),
        T.StructField("media_name", T.StringType()),
        T.StructField("event_key", T.StringType()),
        T.StructField("visitor_key", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("percent_viewed", T.DoubleType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("load_date", T.DateType()),
    ]
)

MARKS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("media_id", T.StringType()),
        T.StructField("mark", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

FETCH_LOG_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("media_id", T.StringType())])


@dataclass(frozen=True)
class PageFeed:
    """Every lazy stage of ingestion for one set of recorded pages."""

    validated: DataFrame
    kept: DataFrame
    timed: DataFrame
    marks: DataFrame
    new_events: DataFrame
    landed: DataFrame
    starts: DataFrame


def page_feed(pages: DataFrame, lookups: DataFrame, history: DataFrame) -> PageFeed:
    validated = P.page_validation(pages)
    kept = P.pagination_cutoff(validated)
    starts = P.run_starts(pages)
    timed = P.event_time_resolution(P.decode_pages(kept))
    marks = M.current_marks(pages, history)
    new = M.new_events_since_mark(timed, marks)
    landed = M.landing_rows(new, P.media_titles(lookups), starts)
    return PageFeed(validated, kept, timed, marks, new, landed, starts)


def ingest_errors(validated: DataFrame, timed: DataFrame) -> DataFrame:
    """Rejected input: each invalid stop page (position NULL, with its reason) and
    each kept event whose time cannot be read (reason 'bad_time')."""
    bad_stops = P.stop_pages(validated).filter(~F.col("valid")).select(
        "response_id", F.lit(None).cast("int").alias("position"), "reason"
    )
    bad_times = timed.filter(F.col("event_time").isNull()).select(
        "response_id", "position", F.lit("bad_time").alias("reason")
    )
    return bad_stops.unionByName(bad_times)


def _fetch_column() -> Column:
    return F.concat_ws("-", F.col("run_id").cast("string"), F.col("target_media_id"))


def land_events(landed: DataFrame, landing: str, unit: str = "fetch") -> None:
    """Write landed rows as JSON, in a folder for each load date and ``unit`` within it.

    Only the units present are replaced, so earlier loads stay and nothing landed
    again appears twice. A job that always lands whole runs takes ``run_id`` as its
    unit, which makes far fewer folders than one for each fetch.
    """
    own = [_fetch_column().alias("fetch")] if unit == "fetch" else []
    replace_partitions(landed.select(*LANDED_SCHEMA.fieldNames(), *own), landing, ["load_date", unit], fmt="json", **JSON_OPTIONS)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Landed rows read back with their types; empty if nothing has landed."""
    if not path_exists(spark, landing):
        return spark.createDataFrame([], LANDED_SCHEMA)
    schema = T.StructType(list(LANDED_SCHEMA.fields) + [T.StructField("fetch", T.StringType())])
    df = spark.read.schema(schema).options(**JSON_OPTIONS).json(landing)
    return df.select(*LANDED_SCHEMA.fieldNames())


def commit_new_marks(spark: SparkSession, landed: DataFrame, marks_path: str, committed_at: Column | None = None) -> DataFrame:
    """Append marks of cleanly ended fetches not committed before; returns them."""
    commits = M.commit_marks(landed, committed_at)
    done = read_parquet_or_empty(spark, marks_path, MARKS_SCHEMA).select("run_id", "media_id")
    fresh = commits.join(done, ["run_id", "media_id"], "left_anti")
    append(fresh, marks_path)
    return read_parquet_or_empty(spark, marks_path, MARKS_SCHEMA)


def incremental_ingest(
    spark: SparkSession,
    pages: DataFrame,
    lookups: DataFrame,
    history: DataFrame,
    out_root: str,
    committed_at: Column | None = None,
) -> DataFrame:
    """Land every new event of ``pages`` and then commit per-media marks.

    Writes ``errors/`` (rejected pages and unreadable times), ``landing/``
    (JSON under load-date folders) and appends to ``marks/``. Returns the landed
    rows as read back from the landing zone.
    """
    feed = page_feed(pages, lookups, history)
    ingest_errors(feed.validated, feed.timed).write.mode("append").parquet(os.path.join(out_root, "errors"))
    landed = feed.landed.persist()
    land_events(landed, os.path.join(out_root, "landing"))
    commit_new_marks(spark, landed, os.path.join(out_root, "marks"), committed_at)
    landed.unpersist()
    return read_landing(spark, os.path.join(out_root, "landing"))


def land_fetches_once(spark: SparkSession, landed: DataFrame, out_root: str) -> None:
    """Land the fetches of ``landed`` that the fetch log does not list yet, then
    log them. A crash between the two steps only causes a re-land, which
    replaces the same folders."""
    log_path = os.path.join(out_root, "fetch_log")
    done = read_parquet_or_empty(spark, log_path, FETCH_LOG_SCHEMA).withColumnRenamed("media_id", "target_media_id")
    todo = landed.join(done, ["run_id", "target_media_id"], "left_anti").persist()
    land_events(todo, os.path.join(out_root, "landing"))
    append(todo.select("run_id", F.col("target_media_id").alias("media_id")).distinct(), log_path)
    todo.unpersist()


def ingest_with_restart(
    spark: SparkSession,
    pages: DataFrame,
    lookups: DataFrame,
    history: DataFrame,
    out_root: str,
    stop_before: Column,
) -> DataFrame:
    """An ingestion run stopped after the fetches of runs starting before
    ``stop_before`` have landed, then restarted on the same inputs.

    The restart lands only the fetches not landed yet and commits each mark
    once, after its data. Returns the final landed rows.
    """
    feed = page_feed(pages, lookups, history)
    landed = feed.landed
    first_attempt = landed.join(feed.starts, "run_id").filter(F.col("run_start") < stop_before).drop("run_start")
    land_fetches_once(spark, first_attempt, out_root)
    land_fetches_once(spark, landed, out_root)
    commit_new_marks(spark, landed, os.path.join(out_root, "marks"))
    return read_landing(spark, os.path.join(out_root, "landing"))


def landing_page_documents(landed: DataFrame) -> DataFrame:
    """One JSON array document per landed fetch page, its events in position order.

    A page holds at most the page size of events, so gathering them per page
    stays small.
    """
    rows = F.struct(*LANDED_SCHEMA.fieldNames())
    per = landed.groupBy("run_id", F.col("target_media_id").alias("media_id"), "page").agg(
        F.first("load_date").alias("load_date"),
        F.count(F.lit(1)).alias("events"),
        F.to_json(F.sort_array(F.collect_list(rows)), JSON_OPTIONS).alias("body"),
    )
    return per.select("run_id", "media_id", "page", "load_date", "events", "body")


def write_page_documents(docs: DataFrame, root: str) -> None:
    """Write each page document as one line of text under its ``load_date=`` folder."""
    replace_partitions(docs.select("body", "load_date"), root, ["load_date"], fmt="text")


def replay_feed(pages: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed events and commits of replaying every run in start order."""
    validated = P.page_validation(pages)
    kept = P.pagination_cutoff(validated)
    timed = P.event_time_resolution(P.decode_pages(kept))
    starts = P.run_starts(pages)
    fetches = kept.select("run_id", "media_id", "ended_cleanly").distinct().join(starts, "run_id")
    initial = M.current_marks(pages, history)
    return M.replay_runs(timed, fetches, initial)


def run_summary(feed: PageFeed) -> DataFrame:
    """Per fetch run: its start, pages recorded and kept, fetches and those that
    ended cleanly, events decoded, new events landed and events with an
    unreadable time. Every count aggregates per run before the joins."""
    pages = feed.validated.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"), F.countDistinct("media_id").alias("fetches")
    )
    kept = feed.kept.groupBy("run_id").agg(F.count(F.lit(1)).alias("kept_pages"))
    clean = (
        feed.kept.filter(F.col("ended_cleanly"))
        .select("run_id", "media_id")
        .distinct()
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("clean_fetches"))
    )
    events = feed.timed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_time").isNull()).alias("bad_times")
    )
    new = feed.new_events.groupBy("run_id").agg(F.count(F.lit(1)).alias("new_events"))
    out = feed.starts.join(pages, "run_id", "left")
    for part in (kept, clean, events, new):
        out = out.join(part, "run_id", "left")
    counts = ["pages", "kept_pages", "fetches", "clean_fetches", "events", "new_events", "bad_times"]
    return out.select("run_id", "run_start", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
