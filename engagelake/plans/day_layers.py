"""Layers kept by event day: a refresh replaces only the days that new events belong to.

The key of an event holds its time, so all deliveries of one event share a day, and a
day of silver and of the fact follows from that day of bronze alone. Dimensions are made
from the first event of each media id and visitor on each day, not from all of silver.

Every step can be stopped and called again: bronze only ever gains batches, the other
layers are made from it anew, and an erasure first writes what it keeps beside the
tables it changes.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagelake.functions.columns import iso_instant, utc_day
from engagelake.operators.conform import conform_events, silver_events
from engagelake.operators.star import dim_media, dim_visitor, fact_media_engagement, first_event_order
from engagelake.plans import ingest as I
from engagelake.plans.storage import append, path_exists, read_parquet_or_empty, replace_partitions, replace_table

HASHES = T.StructType([T.StructField("visitor_hash", T.StringType())])
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The folder name that Spark gives a partition without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: About how many rows of a day one task refines.
ROWS_TOGETHER = 1_000_000


def _in_days(days: Iterable[dt.date | None]) -> Column:
    """Rows of the given event days; None stands for events without a readable time."""
    dated = F.col("event_day").isin([d for d in days if d is not None])
    return F.coalesce(dated, F.lit(False)) | F.col("event_day").isNull() if None in days else dated


def _empty(spark: SparkSession, path: str, partitions: Iterable[dict[str, object]], schema: T.StructType, fmt: str = "parquet") -> None:
    """Leave no row in some partitions of a table. Few ever lose all their rows, so this goes one by one."""
    for values in partitions:
        folder = os.path.join(path, *[f"{name}={NO_VALUE if v is None else v}" for name, v in values.items()])
        if path_exists(spark, folder):
            replace_table(spark.createDataFrame([], T.StructType([f for f in schema if f.name not in values])), folder, fmt)


def _month(day: str = "event_day") -> Column:
    return F.date_format(day, "yyyy-MM")


def _bronze(spark: SparkSession, root: str, days: Iterable[dt.date | None] | None = None) -> DataFrame:
    """Stored bronze rows, of some event days or all. One folder holds a month of a batch: a day of a late batch may have one row."""
    stored = spark.read.parquet(os.path.join(root, "bronze"))
    stored = stored.withColumn("event_month", F.col("event_month").cast("string")).withColumn("batch", F.col("batch").cast("string"))
    if days is None:
        return stored
    months = sorted({f"{d:%Y-%m}" for d in days if d is not None})
    return stored.where((F.col("event_month").isin(months) | F.col("event_month").isNull()) & _in_days(days))


def refine_days(spark: SparkSession, root: str, days: set[dt.date | None]) -> None:
    """Make silver and gold of some event days from bronze again; files of other days stay as they are."""
    if not days:
        return
    place = lambda name: os.path.join(root, name)
    bronze = _bronze(spark, root, days)
    rows_of = {r.event_day: r.n for r in bronze.groupBy("event_day").agg(F.count("*").alias("n")).collect()}
    gone = [{"event_day": d} for d in days - rows_of.keys()]

    def replace_days(rows: DataFrame, name: str, move: bool = True) -> DataFrame:
        replace_partitions(rows, place(name), ["event_day"], move=move)
        _empty(spark, place(name), gone, rows.schema)
        return spark.read.schema(rows.schema).parquet(place(name))

    def by_day(rows: DataFrame, key: str) -> DataFrame:
        """Bring rows of one key to the task that writes their day, so that they move once."""
        parts = -(-max(rows_of.values(), default=1) // ROWS_TOGETHER)
        return rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts))).repartition("event_day", "part")

    conformed = by_day(conform_events(bronze, carry=("event_day",)), "surrogate_key")
    silver = silver_events(conformed, extra_keys=("event_day", "part")).drop("part")
    silver = replace_days(silver, "silver", move=False).where(_in_days(days))
    replace_days(fact_media_engagement(silver).withColumn("event_day", utc_day("date")), "fact_media_engagement", move=False)
    # A day has few media ids, whose events combine before they move, but nearly as many visitors as events.
    for name, key, values, dimension, many in (
        ("media_days", "media_id", ("title",), dim_media, False),
        ("visitor_days", "visitor_id", ("ip_address", "country"), dim_visitor, True),
    ):
        rows = silver.select("event_day", key, *values, "event_ts", "surrogate_key")
        rows, keys = (by_day(rows, key), ["event_day", "part", key]) if many else (rows, ["event_day", key])
        first = F.min_by(F.struct(*values, "event_ts", "surrogate_key"), first_event_order()).alias("first")
        daily = rows.groupBy(*keys).agg(first).select(key, "first.*", "event_day")
        replace_table(dimension(replace_days(daily, name, move=not many)), place(f"dim_{key.removesuffix('_id')}"))


def add_batches(spark: SparkSession, root: str, landed: DataFrame, batch: Column, move: bool = True) -> None:
    """Add landed rows to bronze under their batch, and refresh the days they belong to.

    A batch added again replaces itself, so a stopped call is simply made again. Rows
    of a single batch need not ``move``: each task then writes a file for each month.
    """
    rows = landed.withColumn("bronze_ingested_at", F.current_timestamp())
    rows = rows.withColumn("event_day", utc_day(iso_instant("received_at"))).withColumn("event_month", _month()).withColumn("batch", batch.cast("string"))
    path = os.path.join(root, "bronze")
    if not path_exists(spark, path):  # so that an empty first batch leaves readable tables
        replace_table(rows.drop("event_month", "batch").limit(0), os.path.join(path, f"event_month={NO_VALUE}", "batch=0"))
    replace_partitions(rows, path, ["event_month", "batch"], move=move)
    refine_days(spark, root, {r.event_day for r in rows.select("event_day").distinct().collect()} | {None})


def visitor_hash(column: str = "visitor_key") -> Column:
    """A digest that names a visitor without storing the key, whatever the case of A to Z."""
    return F.sha2(F.translate(column, _UPPER, _LOWER), 256)


def without_erased(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Rows of visitors who were not erased under ``root``; rows without a visitor key stay."""
    erased = read_parquet_or_empty(spark, os.path.join(root, "erased_visitors"), HASHES).distinct()
    return rows.join(erased, visitor_hash() == F.col("visitor_hash"), "left_anti")


def _once(df: DataFrame, path: str) -> DataFrame:
    """Write a table unless an earlier, stopped call finished it."""
    if not path_exists(df.sparkSession, os.path.join(path, "_SUCCESS")):
        replace_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def erase_visitors(spark: SparkSession, root: str, keys: Iterable[str]) -> None:
    """Remove visitors from every table under ``root``, and keep them out of later batches.

    Their digests are stored first, so a call that was stopped half-way is finished by
    the next erasure or refresh. Unknown keys change nothing else.
    """
    fold = str.maketrans(_UPPER, _LOWER)
    digests = sorted({hashlib.sha256(k.translate(fold).encode()).hexdigest() for k in keys})
    asked = spark.createDataFrame([(d,) for d in digests], HASHES)
    path = os.path.join(root, "erased_visitors")
    append(asked.join(read_parquet_or_empty(spark, path, HASHES), "visitor_hash", "left_anti").coalesce(1), path)
    finish_erasures(spark, root)


def finish_erasures(spark: SparkSession, root: str) -> None:
    """Erase the visitors that were asked for but are not known to be gone yet."""
    place = lambda *names: os.path.join(root, *names)
    known = [read_parquet_or_empty(spark, place(name), HASHES) for name in ("erased_visitors", "erasures_done")]
    open_ = known[0].join(known[1], "visitor_hash", "left_anti").distinct()
    digests = sorted(r.visitor_hash for r in open_.collect())
    if not digests:
        return
    work = place("erasures", hashlib.sha256("".join(digests).encode()).hexdigest()[:16])
    theirs = F.coalesce(visitor_hash().isin(digests), F.lit(False))
    if path_exists(spark, place("landing")):
        by = ["load_date", "run_id"]
        landing = I.read_landing(spark, place("landing"))
        hit = _once(landing.where(theirs).select(*by).distinct(), os.path.join(work, "landing_places"))
        kept = _once(landing.join(F.broadcast(hit), by, "left_semi").where(~theirs), os.path.join(work, "landing"))
        _replace_kept(kept, hit, place("landing"), by, "json", **I.JSON_OPTIONS)
    if path_exists(spark, place("bronze")):
        by = ["event_month", "batch"]
        bronze = _bronze(spark, root)
        found = _once(bronze.where(theirs).select(*by, "event_day").distinct(), os.path.join(work, "bronze_places"))
        days, hit = {r.event_day for r in found.select("event_day").distinct().collect()}, found.select(*by).distinct()
        same = bronze["event_month"].eqNullSafe(hit["event_month"]) & (bronze["batch"] == hit["batch"])
        kept = _once(bronze.where(~theirs).join(F.broadcast(hit), same, "left_semi"), os.path.join(work, "bronze"))
        _replace_kept(kept, hit, place("bronze"), by, move=False)  # rows are read as they lie, by month and batch
        refine_days(spark, root, days)
    append(open_.coalesce(1), place("erasures_done"))


def _replace_kept(kept: DataFrame, hit: DataFrame, path: str, by: list[str], fmt: str = "parquet", move: bool = True, **options: str) -> None:
    """Put the kept rows in place of the partitions they come from; those with none left become empty."""
    left = {tuple(r) for r in kept.select(*by).distinct().collect()}
    replace_partitions(kept, path, by, fmt, move, **options)
    _empty(kept.sparkSession, path, [r.asDict() for r in hit.collect() if tuple(r) not in left], kept.schema, fmt)
