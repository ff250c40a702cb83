"""One saved selection's full dashboard: results written to files, KPIs returned."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from engagelake.operators import report as R
from engagelake.plans.report_jobs import chosen_selection
from engagelake.plans.star import star_from_tables
from engagelake.session import run_folder
from engagelake.sources.tables import report_selections

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV dialect of the export: quotes doubled inside quoted fields, spaces kept,
# empty strings and NULLs both written as nothing, ISO-8601 times.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": ISO_MICROS,
    "encoding": "UTF-8",
    "multiLine": "true",
}

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("media_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("play_count", T.LongType()),
        T.StructField("play_rate", T.DoubleType()),
        T.StructField("total_watch_time", T.LongType()),
        T.StructField("watched_percent", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)


def write_csv(rows: DataFrame, path: str) -> None:
    """Detail rows as UTF-8 CSV part files with a header line, in a folder."""
    R.detail_rows(rows).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The export read back with the same dialect; empty fields read as NULL."""
    return spark.read.schema(DETAIL_SCHEMA).options(**CSV_OPTIONS).csv(path)


def filtered_records_csv(spark: SparkSession, tables: str, selection_id: int | None = None) -> DataFrame:
    """Export one saved selection's detail rows as CSV with a header, and read the files back."""
    star = star_from_tables(spark, tables)
    sels = chosen_selection(report_selections(spark, tables), selection_id)
    path = os.path.join(run_folder(spark, "filtered_records_csv"), "records")
    write_csv(R.selection_rows(star.enriched, sels), path)
    return read_csv(spark, path)


def engagement_report(spark: SparkSession, tables: str, selection_id: int | None = None, root: str | None = None) -> DataFrame:
    """Every dashboard result for one saved selection (the lowest id by default).

    Writes daily trend, histogram, video performance, top countries, loyalty
    split and the CSV export under ``root``; returns the KPI row. The
    selection's rows are computed once and written to the shared folder, so the
    seven outputs read them back instead of recomputing the star, and a lost
    executor costs a re-read rather than the whole lineage.
    """
    star = star_from_tables(spark, tables)
    sels = chosen_selection(report_selections(spark, tables), selection_id)
    root = root or run_folder(spark, "engagement_report")
    selected = R.selection_rows(star.enriched, sels)
    selected.write.mode("overwrite").parquet(os.path.join(root, "rows"))
    rows = spark.read.schema(selected.schema).parquet(os.path.join(root, "rows"))
    keys = ["selection_id"]
    outputs = {
        "daily_trend": R.daily_trend(rows, keys),
        "watch_histogram": R.watch_histogram(rows, keys),
        "video_performance": R.video_performance(rows, keys),
        "top_countries": R.top_countries(rows, keys),
        "loyalty_split": R.selection_loyalty(rows, sels),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(os.path.join(root, name))
    write_csv(rows, os.path.join(root, "records_csv"))
    kpis = R.selection_kpis(rows, sels)
    kpis.write.mode("overwrite").parquet(os.path.join(root, "kpis"))
    return spark.read.schema(kpis.schema).parquet(os.path.join(root, "kpis"))
