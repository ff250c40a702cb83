"""Dashboard metrics over enriched rows.

Every metric takes the rows to measure and optional leading grouping ``keys``.
With no keys it measures one selection; with ``keys=("selection_id",)`` it
measures every saved selection at once from ``selection_rows``, so all
selections share one scan, one join and one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagelake.functions.columns import utc_day

# Histogram: twenty equal bins over [0, 100]; 0 and 21 hold out-of-range values.
HISTOGRAM_BINS = 20
HISTOGRAM_LOW = 0.0
HISTOGRAM_HIGH = 100.0
TOP_COUNTRIES = 20

DETAIL_COLUMNS = (
    "media_id",
    "visitor_id",
    "date",
    "play_count",
    "play_rate",
    "total_watch_time",
    "watched_percent",
    "title",
    "channel",
    "created_at",
    "ip_address",
    "country",
)


def total(c: str) -> Column:
    """Sum that is 0 rather than NULL over no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def default_selection(enriched: DataFrame) -> DataFrame:
    """Rows whose day lies in the default range, first to last event day.

    That range covers every dated row by definition, so the filter is simply
    "date is known"; no bounds need computing first.
    """
    return enriched.filter(F.col("date").isNotNull())


def selection_rows(enriched: DataFrame, selections: DataFrame) -> DataFrame:
    """Rows of every saved selection, tagged with ``selection_id``.

    A selection fixes a title or lets any through, and likewise a country. Each
    row is offered under the four (title, country) match patterns, and an equi
    join on the pattern picks the selections it belongs to; no cartesian
    product is formed. Date rule: both bounds NULL means the default range (dated
    rows); both set means the inclusive range (empty when start is after end);
    exactly one set means no date condition.
    """
    sel = selections.select(
        "selection_id",
        F.col("title").isNull().alias("_t_any"),
        F.coalesce(F.col("title"), F.lit("")).alias("_t"),
        F.col("country").isNull().alias("_c_any"),
        F.coalesce(F.col("country"), F.lit("")).alias("_c"),
        F.col("start_day").alias("_start"),
        F.col("end_day").alias("_end"),
    )
    any_t, any_c = F.lit(""), F.lit("")

    def pattern(t_any: bool, c_any: bool) -> Column:
        return F.struct(
            F.lit(t_any).alias("_t_any"),
            (any_t if t_any else F.col("title")).alias("_t"),
            F.lit(c_any).alias("_c_any"),
            (any_c if c_any else F.col("country")).alias("_c"),
        )

    # Only the patterns some selection uses; the selections table is small, and
    # reading its (at most four) distinct patterns saves probing rows that no
    # selection could match, such as all four for a single saved selection.
    used = sorted({(r["_t_any"], r["_c_any"]) for r in sel.select("_t_any", "_c_any").distinct().collect()})
    if not used:
        return enriched.filter(F.lit(False)).withColumn("selection_id", F.lit(None).cast("long"))
    patterns = F.array(*[pattern(t, c) for t, c in used])
    offered = enriched.withColumn("_p", F.explode(patterns)).select("*", "_p.*").drop("_p")
    joined = offered.join(sel, ["_t_any", "_t", "_c_any", "_c"], "inner")
    day = utc_day("date")
    both_null = F.col("_start").isNull() & F.col("_end").isNull()
    both_set = F.col("_start").isNotNull() & F.col("_end").isNotNull()
    keep = (
        (both_null & F.col("date").isNotNull())
        | (both_set & (day >= F.col("_start")) & (day <= F.col("_end")))
        | (~both_null & ~both_set)
    )
    return joined.filter(keep).drop("_t_any", "_t", "_c_any", "_c", "_start", "_end")


def _ranked(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def kpis(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Total plays, distinct visitors, mean watched percent and distinct media."""
    return rows.groupBy(*keys).agg(
        total("play_count").alias("total_plays"),
        F.count_distinct("visitor_id").alias("unique_visitors"),
        F.avg("watched_percent").alias("avg_watched_pct"),
        F.count_distinct("media_id").alias("active_videos"),
    )


def daily_trend(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Plays and distinct visitors per UTC day; days without rows are absent."""
    dated = rows.filter(F.col("date").isNotNull()).withColumn("day", utc_day("date"))
    return dated.groupBy(*keys, "day").agg(
        total("play_count").alias("plays"),
        F.count_distinct("visitor_id").alias("unique_visitors"),
    )


def histogram_bin(v: str | Column) -> Column:
    """Bin 1..20 for [5(b-1), 5b), with 100 in bin 20; 0 below range, 21 above."""
    v = F.col(v) if isinstance(v, str) else v
    width = (HISTOGRAM_HIGH - HISTOGRAM_LOW) / HISTOGRAM_BINS
    inner = (F.floor((v - F.lit(HISTOGRAM_LOW)) / F.lit(width)) + 1).cast("int")
    return (
        F.when(v < HISTOGRAM_LOW, F.lit(0))
        .when(v > HISTOGRAM_HIGH, F.lit(HISTOGRAM_BINS + 1))
        .when(v == HISTOGRAM_HIGH, F.lit(HISTOGRAM_BINS))
        .otherwise(inner)
    )


def watch_histogram(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Event counts per non-empty watched-percent bin; NULL percents are skipped."""
    width = (HISTOGRAM_HIGH - HISTOGRAM_LOW) / HISTOGRAM_BINS
    binned = rows.filter(F.col("watched_percent").isNotNull()).withColumn("bin", histogram_bin("watched_percent"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("events"))
    start = F.when(
        (F.col("bin") >= 1) & (F.col("bin") <= HISTOGRAM_BINS),
        (F.lit(HISTOGRAM_LOW) + (F.col("bin") - 1) * F.lit(width)).cast("double"),
    )
    return counts.select(*keys, "bin", start.alias("bin_start"), "events")


def video_performance(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Plays, distinct visitors and mean percent per exact title, ranked by plays.

    Media sharing a title merge into one row, as on the dashboard.
    """
    per = rows.filter(F.col("title").isNotNull()).groupBy(*keys, "title").agg(
        total("play_count").alias("plays"),
        F.count_distinct("visitor_id").alias("unique_visitors"),
        F.avg("watched_percent").alias("avg_watched_pct"),
    )
    ranked = _ranked(per, keys, [F.desc("plays"), F.asc("title")])
    return ranked.select(*keys, "position", "title", "plays", "unique_visitors", "avg_watched_pct")


def media_performance(rows: DataFrame, media: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """As ``video_performance`` but per media id, so videos sharing a title stay apart."""
    per = rows.filter(F.col("media_id").isNotNull()).groupBy(*keys, "media_id").agg(
        total("play_count").alias("plays"),
        F.count_distinct("visitor_id").alias("unique_visitors"),
        F.avg("watched_percent").alias("avg_watched_pct"),
    )
    titled = per.join(media.select("media_id", "title"), "media_id", "left")
    ranked = _ranked(titled, keys, [F.desc("plays"), F.asc("media_id")])
    return ranked.select(*keys, "position", "media_id", "title", "plays", "unique_visitors", "avg_watched_pct")


def visitors_by_country(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct visitors per exact visitor-dimension country (0 if all are NULL)."""
    return rows.filter(F.col("country").isNotNull()).groupBy(*keys, "country").agg(
        F.count_distinct("visitor_id").alias("unique_visitors")
    )


def top_countries(rows: DataFrame, keys: Sequence[str] = (), k: int = TOP_COUNTRIES) -> DataFrame:
    """The ``k`` countries with most distinct visitors; ties by country code point.

    Without grouping keys this is a distributed top-k (each task keeps its best
    ``k``, then the survivors are merged), so positions are numbered over ``k``
    rows only. Per selection, the ranking window runs within each selection.
    """
    order = [F.desc("unique_visitors"), F.asc("country")]
    per_country = visitors_by_country(rows, keys)
    if not keys:
        per_country = per_country.orderBy(*order).limit(k)
    ranked = _ranked(per_country, keys, order)
    return ranked.filter(F.col("position") <= k).select(*keys, "position", "country", "unique_visitors")


def plays_per_visitor(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summed plays per exact non-null visitor id."""
    return rows.filter(F.col("visitor_id").isNotNull()).groupBy(*keys, "visitor_id").agg(
        total("play_count").alias("plays")
    )


def loyalty_split(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Visitors with more than one play, and with exactly one."""
    per = plays_per_visitor(rows, keys)
    return per.groupBy(*keys).agg(
        F.count_if(F.col("plays") > 1).cast("long").alias("returning"),
        F.count_if(F.col("plays") == 1).cast("long").alias("one_time"),
    )


def visitor_frequency(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Number of visitors per exact play total."""
    per = plays_per_visitor(rows, keys)
    return per.groupBy(*keys, "plays").agg(F.count(F.lit(1)).alias("visitors"))


def video_daily_trend(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Plays and distinct visitors per exact title and UTC day."""
    dated = rows.filter(F.col("title").isNotNull() & F.col("date").isNotNull()).withColumn("day", utc_day("date"))
    return dated.groupBy(*keys, "title", "day").agg(
        total("play_count").alias("plays"),
        F.count_distinct("visitor_id").alias("unique_visitors"),
    )


def media_daily_trend(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Plays and distinct visitors per media id and UTC day, so videos sharing a
    title can be followed apart over time."""
    dated = rows.filter(F.col("media_id").isNotNull() & F.col("date").isNotNull()).withColumn("day", utc_day("date"))
    return dated.groupBy(*keys, "media_id", "day").agg(
        total("play_count").alias("plays"),
        F.count_distinct("visitor_id").alias("unique_visitors"),
    )


# Watch-depth milestones, in percent watched.
DEPTH_MILESTONES = (25, 50, 75, 100)


def media_completion(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per media id: plays, plays with a known watched percent, plays reaching
    25, 50 and 75 percent, completed plays (100 percent or more), and the
    completion rate among plays with a known percent (NULL when there are none)."""
    wp = F.col("watched_percent")
    per = rows.filter(F.col("media_id").isNotNull()).groupBy(*keys, "media_id").agg(
        total("play_count").alias("plays"),
        F.count(wp).alias("with_percent"),
        *[F.count_if(wp >= m).cast("long").alias(f"reached_{m}") for m in DEPTH_MILESTONES[:-1]],
        F.count_if(wp >= DEPTH_MILESTONES[-1]).cast("long").alias("completed"),
    )
    rate = F.when(F.col("with_percent") > 0, F.col("completed") / F.col("with_percent"))
    return per.withColumn("completion_rate", rate.cast("double"))


def date_bounds(enriched: DataFrame) -> DataFrame:
    """First and last UTC day with a known date; both NULL when none has one."""
    return enriched.agg(utc_day(F.min("date")).alias("first_day"), utc_day(F.max("date")).alias("last_day"))


def title_options(enriched: DataFrame) -> DataFrame:
    """Distinct non-null titles in code-point order."""
    titles = enriched.select("title").filter(F.col("title").isNotNull()).distinct()
    return _ranked(titles, (), [F.asc("title")]).select("position", "title")


def country_options(enriched: DataFrame) -> DataFrame:
    """Distinct non-null visitor countries in code-point order."""
    countries = enriched.select("country").filter(F.col("country").isNotNull()).distinct()
    return _ranked(countries, (), [F.asc("country")]).select("position", "country")


def detail_rows(rows: DataFrame) -> DataFrame:
    return rows.select(*DETAIL_COLUMNS)


def per_selection(selections: DataFrame, result: DataFrame, zeros: dict[str, object]) -> DataFrame:
    """One row per saved selection, filling ``zeros`` where a selection had no rows."""
    ids = selections.select("selection_id")
    out = ids.join(result, "selection_id", "left")
    for c, v in zeros.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def selection_kpis(sel_rows: DataFrame, selections: DataFrame) -> DataFrame:
    res = kpis(sel_rows, ["selection_id"])
    out = per_selection(selections, res, {"total_plays": 0, "unique_visitors": 0, "active_videos": 0})
    return out.select(
        "selection_id",
        F.col("total_plays").cast("long").alias("total_plays"),
        F.col("unique_visitors").cast("long").alias("unique_visitors"),
        "avg_watched_pct",
        F.col("active_videos").cast("long").alias("active_videos"),
    )


def selection_loyalty(sel_rows: DataFrame, selections: DataFrame) -> DataFrame:
    res = loyalty_split(sel_rows, ["selection_id"])
    out = per_selection(selections, res, {"returning": 0, "one_time": 0})
    return out.select(
        "selection_id",
        F.col("returning").cast("long").alias("returning"),
        F.col("one_time").cast("long").alias("one_time"),
    )


def data_presence(sel_rows: DataFrame, selections: DataFrame) -> DataFrame:
    """Whether each selection has rows, dated rows, and a visitor with a play."""
    per_visitor = sel_rows.groupBy("selection_id", "visitor_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("date").alias("_dated"),
        F.sum("play_count").alias("_plays"),
    )
    res = per_visitor.groupBy("selection_id").agg(
        (F.sum("_rows") > 0).alias("has_rows"),
        (F.sum("_dated") > 0).alias("has_dated_rows"),
        F.max(F.col("visitor_id").isNotNull() & (F.col("_plays") >= 1)).alias("has_viewers"),
    )
    out = per_selection(selections, res, {"has_rows": False, "has_dated_rows": False, "has_viewers": False})
    return out.select("selection_id", "has_rows", "has_dated_rows", "has_viewers")


def estimated_visitors() -> Column:
    """Distinct visitors from a sketch of 2**14 registers: about 1% standard error, and near exact for small groups."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", 14)).cast("double")


def approx_unique_visitors(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """HyperLogLog estimate of distinct visitors."""
    return rows.groupBy(*keys).agg(estimated_visitors().alias("est_unique_visitors"))


def approx_daily_visitors(rows: DataFrame) -> DataFrame:
    dated = rows.filter(F.col("date").isNotNull()).withColumn("day", utc_day("date"))
    return dated.groupBy("day").agg(
        total("play_count").alias("plays"),
        estimated_visitors().alias("est_unique_visitors"),
    )


def approx_visitors_by_country(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("country").isNotNull()).groupBy("country").agg(
        estimated_visitors().alias("est_unique_visitors")
    )


def approx_watch_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of watched percent with a rank error of at
    most n/accuracy, and the exact count of values."""
    wp = F.col("watched_percent")
    q = F.percentile_approx(wp, [0.5, 0.9, 0.99], accuracy)
    return rows.agg(q.alias("_q"), F.count(wp).alias("n")).select(
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
        "n",
    )
