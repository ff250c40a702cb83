"""Bronze, silver and gold written layer by layer.

Each layer is written under its own path and read back before the next is
built: the write cuts lineage (a lost executor recomputes from the last layer,
not from the landing zone) and no table is overwritten while being read. Each
table is replaced as a whole. The fact is partitioned by event day so date
filters prune files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.operators.conform import CONFORM_FIELDS, conform_events, silver_events
from engagelake.operators.star import FACT_COLUMNS, dim_media, dim_visitor, fact_media_engagement
from engagelake.plans.storage import replace_table, write_then_read
from engagelake.sources.landing import field_presence, landing_quarantine, landing_scan


_write_and_read = write_then_read


@dataclass(frozen=True)
class LayerPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        return os.path.join(self.root, name)


def _stamp(run_ts: Column | None) -> Column:
    return run_ts if run_ts is not None else F.current_timestamp()


def refine(spark: SparkSession, bronze: DataFrame, paths: LayerPaths, present: dict[str, bool] | None, run_ts: Column | None) -> DataFrame:
    """Silver and gold from a written bronze table; returns the fact as written."""
    flags = {k: F.lit(v) for k, v in present.items()} if present is not None else None
    silver = _write_and_read(spark, silver_events(conform_events(bronze, flags), _stamp(run_ts)), paths.silver)
    replace_table(dim_media(silver), paths.dim_media)
    replace_table(dim_visitor(silver), paths.dim_visitor)
    fact = fact_media_engagement(silver).withColumn("event_day", F.to_date("date"))
    return _write_and_read(spark, fact, paths.fact_media_engagement, ["event_day"]).select(*FACT_COLUMNS)


def medallion_rebuild(spark: SparkSession, landed: DataFrame, root: str, run_ts: Column | None = None) -> DataFrame:
    """Bronze = landed rows plus ``bronze_ingested_at``; then silver, dimensions
    and the fact. An empty input yields empty tables with the same columns."""
    paths = LayerPaths(root)
    bronze = _write_and_read(spark, landed.withColumn("bronze_ingested_at", _stamp(run_ts)), paths.bronze)
    return refine(spark, bronze, paths, None, run_ts)


def medallion_from_files(spark: SparkSession, files: DataFrame, root: str, run_ts: Column | None = None) -> DataFrame:
    """As ``medallion_rebuild`` with bronze parsed from landing files.

    Unparseable text goes to ``quarantine`` and never reaches the fact. A silver
    field whose source key occurs in no event at all takes its default; one
    absent only from some events stays NULL.
    """
    paths = LayerPaths(root)
    replace_table(landing_quarantine(files), paths.quarantine)
    bronze = _write_and_read(spark, landing_scan(files).withColumn("bronze_ingested_at", _stamp(run_ts)), paths.bronze)
    present = field_presence(bronze, tuple(src for src, _ in CONFORM_FIELDS))
    return refine(spark, bronze, paths, present, run_ts)
