"""Ingestion jobs over a folder of raw tables (recorded pages, lookups, marks)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.operators import marks as M
from engagelake.plans import ingest as I
from engagelake.plans.storage import append, read_parquet_or_empty
from engagelake.session import configure, run_folder
from engagelake.sources import api_pages as P
from engagelake.sources.tables import api_pages, ingest_marks, media_lookups


def _feed(spark: SparkSession, tables: str) -> I.PageFeed:
    configure(spark)
    return I.page_feed(api_pages(spark, tables), media_lookups(spark, tables), ingest_marks(spark, tables))


def page_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Classify every recorded response page as usable or rejected, with the first failing test."""
    configure(spark)
    return P.page_validation(api_pages(spark, tables)).select("response_id", "valid", "reason", "elements")


def pagination_cutoff(spark: SparkSession, tables: str) -> DataFrame:
    """The pages a sequential reader used per fetch, and whether each fetch ended cleanly."""
    return _feed(spark, tables).kept.select("response_id", "run_id", "media_id", "page", "ended_cleanly")


def decode_pages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per viewing event of the kept pages, with the event's own JSON."""
    return _feed(spark, tables).timed.select(*P.DECODED_COLUMNS)


def media_titles(spark: SparkSession, tables: str) -> DataFrame:
    """The title each media lookup resolves to, or the unknown-title placeholder."""
    configure(spark)
    return P.media_titles(media_lookups(spark, tables))


def event_time_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Each decoded event's time text (received, else created, else the epoch) read as an instant."""
    return _feed(spark, tables).timed.select("response_id", "position", "time_text", "event_time")


def current_marks(spark: SparkSession, tables: str) -> DataFrame:
    """The high-water mark each media id starts from, out of the checkpoint history."""
    return _feed(spark, tables).marks


def new_events_since_mark(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded events strictly newer than their media id's mark."""
    return _feed(spark, tables).new_events.select("response_id", "position", "media_id", "event_time")


def ingest_error_report(spark: SparkSession, tables: str) -> DataFrame:
    """What ingestion rejects: invalid stop pages and events whose time cannot be read."""
    feed = _feed(spark, tables)
    return I.ingest_errors(feed.validated, feed.timed)


def ingest_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Per media id: its mark, the newest event the API serves, and how many events are new."""
    feed = _feed(spark, tables)
    return M.ingest_freshness(api_pages(spark, tables), feed.marks, feed.timed, feed.new_events)


def incremental_ingest(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Land the new events of the recorded pages under ``root``, or in a new folder."""
    configure(spark)
    out = root or run_folder(spark, "incremental_ingest")
    return I.incremental_ingest(
        spark, api_pages(spark, tables), media_lookups(spark, tables), ingest_marks(spark, tables), out
    )


def commit_marks(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Land the new events under ``root``, then append their marks to the history there; returns these marks.

    A fetch commits its mark once, however often the job is called.
    """
    configure(spark)
    out = root or run_folder(spark, "commit_marks")
    I.incremental_ingest(spark, api_pages(spark, tables), media_lookups(spark, tables), ingest_marks(spark, tables), out)
    return read_parquet_or_empty(spark, os.path.join(out, "marks"), I.MARKS_SCHEMA)


def ingest_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Ingestion stopped once the runs started before the median run start have
    landed, then restarted; the final landing equals one uninterrupted run."""
    configure(spark)
    pages = api_pages(spark, tables)
    starts = P.run_starts(pages)
    stop = starts.agg(F.percentile_approx("run_start", 0.5)).scalar()
    out = run_folder(spark, "ingest_restart")
    return I.ingest_with_restart(spark, pages, media_lookups(spark, tables), ingest_marks(spark, tables), out, stop)


def landing_sink_files(spark: SparkSession, tables: str) -> DataFrame:
    """Page documents of the landed events, also written under load-date folders."""
    feed = _feed(spark, tables)
    docs = I.landing_page_documents(feed.landed).persist()
    I.write_page_documents(docs, os.path.join(run_folder(spark, "landing_sink_files"), "pages"))
    return docs


def run_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay every recorded run in start order and commit the final marks."""
    configure(spark)
    landed, commits = I.replay_feed(api_pages(spark, tables), ingest_marks(spark, tables))
    out = run_folder(spark, "run_replay")
    append(commits.select("run_id", "media_id", "mark", F.current_timestamp().alias("committed_at")), os.path.join(out, "marks"))
    return landed.select("response_id", "position", "run_id", "media_id", "event_time")


def ingest_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """What each recorded fetch run served, kept and would land."""
    return I.run_summary(_feed(spark, tables))
