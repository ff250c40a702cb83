"""Readers for the raw input tables, each a Parquet dataset under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "landed_events",
    "api_pages",
    "media_lookups",
    "title_lookups",
    "ingest_marks",
    "landing_files",
    "report_selections",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def landed_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_events")


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def media_lookups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "media_lookups")


def title_lookups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_lookups")


def ingest_marks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_marks")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_files")


def report_selections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_selections")
