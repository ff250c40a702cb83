"""The daily job: ingest what each fetch run brought, keep the marks, refresh the star.

All state lives under one output root that the caller names, so the next call goes
on where the last one ended. A run counts as done once ``runs`` lists it, which is
the last step of its ingestion: a job stopped earlier ingests the run again and
replaces what it had written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagelake.operators import marks as M
from engagelake.plans import ingest as I
from engagelake.plans.day_layers import add_batches, erase_visitors, finish_erasures, without_erased
from engagelake.plans.star import star_from_layers
from engagelake.plans.storage import append, path_exists, read_parquet_or_empty, replace_partitions
from engagelake.session import configure, run_folder
from engagelake.sources import api_pages as P
from engagelake.sources.tables import api_pages, title_lookups

RUNS_SCHEMA = T.StructType([T.StructField("run_id", T.LongType())])
LOOKBACK_DAYS = 3


def ingest_runs(spark: SparkSession, pages: DataFrame, lookups: DataFrame, root: str, lookback_days: int = LOOKBACK_DAYS) -> None:
    """Land the events of every run not done yet, in order of their start.

    Writes ``rejected`` (bad pages and unreadable times) and ``landing``, then the
    ``marks``, then the ``runs``. Marks count only for runs that are done.
    """
    place = lambda name: os.path.join(root, name)
    done = read_parquet_or_empty(spark, place("runs"), RUNS_SCHEMA).distinct()
    history = read_parquet_or_empty(spark, place("marks"), I.MARKS_SCHEMA).join(done, "run_id", "left_semi")
    todo = pages.join(done, "run_id", "left_anti")
    validated = P.page_validation(todo)
    kept = P.pagination_cutoff(validated)
    timed = P.event_time_resolution(P.decode_pages(kept))
    starts = P.run_starts(todo)
    fetches = kept.select("run_id", "media_id", "ended_cleanly").distinct().join(starts, "run_id")
    new, commits = M.replay_runs(timed, fetches, M.current_marks(todo, history), lookback_days)

    rejected = I.ingest_errors(validated, timed).join(todo.select("response_id", "run_id"), "response_id")
    replace_partitions(rejected, place("rejected"), ["run_id"])
    landed = without_erased(spark, root, M.landing_rows(new, P.run_titles(lookups), starts))
    I.land_events(landed, place("landing"), unit="run_id")
    append(commits.select("run_id", "media_id", "mark", F.current_timestamp().alias("committed_at")), place("marks"))
    append(todo.select("run_id").distinct(), place("runs"))


def refresh(spark: SparkSession, pages: DataFrame, lookups: DataFrame, root: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Ingest the runs that are new under ``root`` and refresh the days of the star they touch; returns the enriched rows."""
    place = lambda name: os.path.join(root, name)
    finish_erasures(spark, root)
    ingest_runs(spark, pages, lookups, root, lookback_days)
    waiting = spark.read.schema(RUNS_SCHEMA).parquet(place("runs")).join(read_parquet_or_empty(spark, place("refined"), RUNS_SCHEMA), "run_id", "left_anti")
    runs = [r.run_id for r in waiting.distinct().collect()]
    if runs or not path_exists(spark, place("bronze")):
        landed = I.read_landing(spark, place("landing")).where(F.col("run_id").isin(runs))
        add_batches(spark, root, landed, F.col("run_id"))
        append(spark.createDataFrame([(r,) for r in runs], RUNS_SCHEMA).coalesce(1), place("refined"))
    return star_from_layers(spark, root).enriched


def daily_refresh(spark: SparkSession, tables: str, root: str | None = None, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The daily job over all recorded fetch runs, in a new folder unless ``root`` names one."""
    configure(spark)
    return refresh(spark, api_pages(spark, tables), title_lookups(spark, tables), root or run_folder(spark, "daily_refresh"), lookback_days)


def refresh_with_erasures(
    spark: SparkSession, tables: str, visitor_keys: list[str] | None = None, after_run: int | None = None, root: str | None = None
) -> DataFrame:
    """Refresh up to a run, erase visitors, and go on: no later refresh brings them back.

    By default the visitor with most served events is erased after half of the runs.
    """
    configure(spark)
    root = root or run_folder(spark, "refresh_with_erasures")
    pages, lookups = api_pages(spark, tables), title_lookups(spark, tables)
    runs = [r.run_id for r in P.run_starts(pages).orderBy("run_start", "run_id").collect()]
    if visitor_keys is None:
        served = P.decode_pages(P.pagination_cutoff(P.page_validation(pages))).where("visitor_key is not null")
        visitor_keys = [r.visitor_key for r in served.groupBy("visitor_key").count().orderBy(F.desc("count"), "visitor_key").limit(1).collect()]
    last = runs.index(after_run) + 1 if after_run is not None else -(-len(runs) // 2)
    refresh(spark, pages.where(F.col("run_id").isin(runs[:last])), lookups, root)
    erase_visitors(spark, root, visitor_keys)
    return refresh(spark, pages, lookups, root)
