"""Incremental maintenance of silver and the visitor dimension by key.

Parquet has no MERGE, so a merge writes a new version of the table: rows whose
key the update does not touch pass through an anti join unchanged, and only
touched keys are re-ranked. The silver order is total, so the result of any
sequence of merges equals a full rebuild.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelake.operators.conform import (
    CONFORMED_COLUMNS,
    SILVER_COLUMNS,
    best_per_key,
    conform_events,
    merge_silver,
    public_silver,
    silver_events,
    silver_preference,
    with_event_ts,
)
from engagelake.operators.star import first_event_order
from engagelake.plans.storage import write_then_read
from engagelake.session import configure, run_folder
from engagelake.sources.tables import landed_events

DEFAULT_CUTOFF = "2025-04-01"

# Silver columns compared when deciding whether a merge changed a stored row.
COMPARED_COLUMNS = tuple(c for c in SILVER_COLUMNS if c != "surrogate_key")


def _before(landed: DataFrame, cutoff: str) -> DataFrame:
    return landed.filter(F.col("load_date") < F.lit(cutoff))


def _after(landed: DataFrame, cutoff: str) -> DataFrame:
    return landed.filter(F.col("load_date") >= F.lit(cutoff))


def silver_upsert(spark: SparkSession, tables: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Silver built from load dates before ``cutoff``, then the later ones merged in."""
    configure(spark)
    landed = landed_events(spark, tables)
    root = run_folder(spark, "silver_upsert")
    existing = write_then_read(spark, silver_events(conform_events(_before(landed, cutoff))), os.path.join(root, "v1"))
    merged = merge_silver(existing, conform_events(_after(landed, cutoff)))
    return public_silver(write_then_read(spark, merged, os.path.join(root, "v2")), with_processed_at=False)


def visitor_representatives(silver: DataFrame, newer: Column | None = None) -> DataFrame:
    """Visitor dimension that keeps the order key of each representative row
    (its ``event_ts`` and ``surrogate_key``), so later merges can compare
    against it. ``newer`` breaks ties between versions of the same row."""
    rank = newer if newer is not None else F.lit(0)
    order = F.struct(first_event_order(), rank)
    rep = silver.groupBy("visitor_id").agg(
        F.min_by(F.struct("ip_address", "country", "event_ts", "surrogate_key"), order).alias("_r")
    )
    return rep.select(
        "visitor_id",
        F.col("_r.ip_address").alias("ip_address"),
        F.col("_r.country").alias("country"),
        F.col("_r.event_ts").alias("event_ts"),
        F.col("_r.surrogate_key").alias("surrogate_key"),
    )


def merge_visitors(dim: DataFrame, old_silver: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge conformed ``updates`` into a visitor dimension by visitor id.

    The updated silver rows of touched keys are the candidates; an existing
    visitor keeps its row unless a candidate comes earlier in the dimension
    order. A candidate with the stored representative's own key is that row's
    newer version, so it wins the tie.
    """
    upd = best_per_key(updates.select(*CONFORMED_COLUMNS))
    touched_old = old_silver.select(*CONFORMED_COLUMNS).join(upd.select("surrogate_key"), "surrogate_key", "left_semi")
    candidates = with_event_ts(best_per_key(touched_old.unionByName(upd)))
    cand = candidates.select("visitor_id", "ip_address", "country", "event_ts", "surrogate_key", F.lit(0).alias("_older"))
    stored = dim.select("visitor_id", "ip_address", "country", "event_ts", "surrogate_key", F.lit(1).alias("_older"))
    return visitor_representatives(stored.unionByName(cand), newer=F.col("_older"))


def dim_visitor_upsert(spark: SparkSession, tables: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Visitor dimension built before ``cutoff``, then merged with later load dates."""
    configure(spark)
    landed = landed_events(spark, tables)
    root = run_folder(spark, "dim_visitor_upsert")
    old_silver = write_then_read(spark, silver_events(conform_events(_before(landed, cutoff))), os.path.join(root, "silver"))
    dim = write_then_read(spark, visitor_representatives(old_silver), os.path.join(root, "dim_v1"))
    merged = merge_visitors(dim, old_silver, conform_events(_after(landed, cutoff)))
    return write_then_read(spark, merged, os.path.join(root, "dim_v2")).select("visitor_id", "ip_address", "country")


def silver_replay_by_load_date(landed: DataFrame) -> DataFrame:
    """Apply load dates in ascending order and count, per date, the keys it
    inserted, the stored rows it replaced and the keys it left unchanged.

    The stored row of a key after a date is the preferred row among all its
    rows up to that date: a running ``min_by`` over the key's dates, so the
    whole replay is two windows over per-(key, date) rows, with no loop.
    """
    conformed = conform_events(landed, carry=("load_date",))
    per_date = best_per_key(conformed, extra_keys=("load_date",))
    value_cols = [c for c in CONFORMED_COLUMNS if c != "surrogate_key"]
    w_run = Window.partitionBy("surrogate_key").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    w_prev = Window.partitionBy("surrogate_key").orderBy("load_date")
    stored = per_date.withColumn("_stored", F.min_by(F.struct(*value_cols), silver_preference()).over(w_run))
    stored = stored.withColumn("_prev", F.lag("_stored").over(w_prev))
    compared = [c for c in COMPARED_COLUMNS if c != "event_ts"]
    changed = F.lit(False)
    for c in compared:
        changed = changed | ~F.col(f"_stored.{c}").eqNullSafe(F.col(f"_prev.{c}"))
    status = F.when(F.col("_prev").isNull(), F.lit("inserted")).when(changed, F.lit("replaced")).otherwise(F.lit("unchanged"))
    return (
        stored.select("load_date", status.alias("status"))
        .groupBy("load_date")
        .agg(
            F.count_if(F.col("status") == "inserted").cast("long").alias("inserted"),
            F.count_if(F.col("status") == "replaced").cast("long").alias("replaced"),
            F.count_if(F.col("status") == "unchanged").cast("long").alias("unchanged_keys"),
        )
    )


def silver_replay_job(spark: SparkSession, tables: str) -> DataFrame:
    """Apply each load date in turn to silver and count inserted, replaced and unchanged keys."""
    configure(spark)
    return silver_replay_by_load_date(landed_events(spark, tables))
