"""Dashboard reports over the star built from a folder of raw tables.

Each job takes a session and the folder holding the raw tables and returns a
lazy DataFrame. "Default selection" means every dated enriched row (the
dashboard's default range is first to last event day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.operators import report as R
from engagelake.plans.star import star_from_tables
from engagelake.sources.tables import report_selections


def _default(spark: SparkSession, tables: str) -> DataFrame:
    return R.default_selection(star_from_tables(spark, tables).enriched)


def kpi_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Headline KPIs of the default selection: plays, unique visitors, mean watched percent, active videos."""
    return R.kpis(_default(spark, tables))


def date_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """First and last event day of all enriched rows: the dashboard's default range."""
    return R.date_bounds(star_from_tables(spark, tables).enriched)


def title_options(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct titles for the dashboard's video filter, in code-point order."""
    return R.title_options(star_from_tables(spark, tables).enriched)


def country_options(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct visitor countries for the dashboard's country filter, in code-point order."""
    return R.country_options(star_from_tables(spark, tables).enriched)


def daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Plays and unique visitors per day of the default selection, in day order."""
    return R.daily_trend(_default(spark, tables)).orderBy("day")


def watch_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Watched percent of the default selection in twenty equal bins."""
    return R.watch_histogram(_default(spark, tables))


def video_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Plays, unique visitors and mean watched percent per title, ranked by plays."""
    return R.video_performance(_default(spark, tables))


def media_performance(spark: SparkSession, tables: str) -> DataFrame:
    """As per-title performance but per media id, so videos sharing a title stay apart."""
    star = star_from_tables(spark, tables)
    return R.media_performance(R.default_selection(star.enriched), star.dim_media)


def visitors_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Unique visitors per visitor country of the default selection."""
    return R.visitors_by_country(_default(spark, tables))


def top_countries(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty countries with most unique visitors in the default selection."""
    return R.top_countries(_default(spark, tables))


def plays_per_visitor(spark: SparkSession, tables: str) -> DataFrame:
    """Total plays per visitor of the default selection."""
    return R.plays_per_visitor(_default(spark, tables))


def loyalty_split(spark: SparkSession, tables: str) -> DataFrame:
    """Returning (more than one play) and one-time viewers of the default selection."""
    return R.loyalty_split(_default(spark, tables))


def visitor_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """How many visitors played how many times in the default selection."""
    return R.visitor_frequency(_default(spark, tables))


def video_daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Plays and unique visitors per title and day of the default selection."""
    return R.video_daily_trend(_default(spark, tables))


def media_daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Plays and unique visitors per media id and day of the default selection."""
    return R.media_daily_trend(_default(spark, tables))


def media_completion(spark: SparkSession, tables: str) -> DataFrame:
    """Watch-depth milestones per media id of the default selection."""
    return R.media_completion(_default(spark, tables))


def approx_unique_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of the default selection's unique visitors."""
    return R.approx_unique_visitors(_default(spark, tables))


def approx_daily_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Exact daily plays with estimated daily unique visitors."""
    return R.approx_daily_visitors(_default(spark, tables))


def approx_visitors_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated unique visitors per visitor country."""
    return R.approx_visitors_by_country(_default(spark, tables))


def approx_watch_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of watched percent, with the exact count."""
    return R.approx_watch_quantiles(_default(spark, tables))


def _selections(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    star = star_from_tables(spark, tables)
    sels = report_selections(spark, tables)
    return R.selection_rows(star.enriched, sels), sels


def selection_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Headline KPIs of every saved selection, zeros for an empty one."""
    rows, sels = _selections(spark, tables)
    return R.selection_kpis(rows, sels)


def selection_daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Daily plays and unique visitors of every saved selection."""
    rows, _ = _selections(spark, tables)
    return R.daily_trend(rows, ["selection_id"])


def selection_video_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Per-title performance ranked within every saved selection."""
    rows, _ = _selections(spark, tables)
    return R.video_performance(rows, ["selection_id"])


def selection_top_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Top twenty countries by unique visitors within every saved selection."""
    rows, _ = _selections(spark, tables)
    return R.top_countries(rows, ["selection_id"])


def selection_loyalty(spark: SparkSession, tables: str) -> DataFrame:
    """Returning and one-time viewers of every saved selection."""
    rows, sels = _selections(spark, tables)
    return R.selection_loyalty(rows, sels)


def selection_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Watched-percent histogram of every saved selection."""
    rows, _ = _selections(spark, tables)
    return R.watch_histogram(rows, ["selection_id"])


def data_presence(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each saved selection has rows, dated rows and a viewer with a play."""
    rows, sels = _selections(spark, tables)
    return R.data_presence(rows, sels)


def chosen_selection(selections: DataFrame, selection_id: int | None) -> DataFrame:
    """The saved selection with ``selection_id``; the lowest id when none is given."""
    if selection_id is not None:
        return selections.filter(F.col("selection_id") == F.lit(selection_id))
    first = selections.agg(F.min("selection_id")).scalar()
    return selections.filter(F.col("selection_id") == first)


def filtered_records(spark: SparkSession, tables: str, selection_id: int | None = None) -> DataFrame:
    """Detail rows of one saved selection (the lowest id by default)."""
    star = star_from_tables(spark, tables)
    sels = chosen_selection(report_selections(spark, tables), selection_id)
    return R.detail_rows(R.selection_rows(star.enriched, sels))
