"""Jobs over the landing-zone files and the full medallion runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from engagelake.operators.conform import CONFORM_FIELDS
from engagelake.plans import medallion as MD
from engagelake.plans.storage import write_then_read
from engagelake.session import configure, run_folder
from engagelake.sources import landing as L
from engagelake.sources.tables import landed_events, landing_files


def _files(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return landing_files(spark, tables).select("file_path", "load_date", "content")


def landing_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every landing file read into one row per event, keeping file, position and load date."""
    return L.landing_scan(_files(spark, tables))


def landing_quarantine(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Write ``quarantine``: the landing text that cannot be parsed, apart from bronze."""
    out = os.path.join(root or run_folder(spark, "landing_quarantine"), "quarantine")
    return write_then_read(spark, L.landing_quarantine(_files(spark, tables)), out)


def bronze_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing file: its format, the events read and the units quarantined."""
    return L.bronze_file_audit(_files(spark, tables))


def unknown_field_report(spark: SparkSession, tables: str) -> DataFrame:
    """Top-level event fields that silver never reads, with how many events and files carry them."""
    read_fields = tuple(src for src, _ in CONFORM_FIELDS)
    return L.unknown_field_report(L.landing_scan(_files(spark, tables)), read_fields)


def medallion_rebuild(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Replace bronze, silver and the gold star under ``root`` by all landed events; returns the fact rows."""
    configure(spark)
    return MD.medallion_rebuild(spark, landed_events(spark, tables), root or run_folder(spark, "medallion_rebuild"))


def medallion_from_files(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The full refinement starting from the landing files themselves; returns the fact rows."""
    return MD.medallion_from_files(spark, _files(spark, tables), root or run_folder(spark, "medallion_from_files"))
