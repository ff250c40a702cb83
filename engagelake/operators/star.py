"""Gold star schema: two dimensions, the event-grain fact and the enriched view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.functions.columns import CHANNEL, PLAY_COUNT, PLAY_RATE, TOTAL_WATCH_TIME, mask_ipv4

FACT_COLUMNS = (
    "surrogate_key",
    "media_id",
    "visitor_id",
    "date",
    "play_count",
    "play_rate",
    "total_watch_time",
    "watched_percent",
)

ENRICHED_COLUMNS = FACT_COLUMNS + ("title", "channel", "created_at", "ip_address", "country")

GOLD_TABLES = ("dim_media", "dim_visitor", "fact_media_engagement")


def first_event_order() -> Column:
    """Representative-row order of a dimension: earliest event, undated rows last,
    then the lowest surrogate key."""
    return F.struct(F.col("event_ts").isNull(), F.col("event_ts"), F.col("surrogate_key"))


MEDIA_KEY = "_media_key"
VISITOR_KEY = "_visitor_key"


def lookup_key(column: str, name: str) -> Column:
    """A never-NULL join key wrapping a nullable id: ``struct(NULL)`` equals
    ``struct(NULL)``, so the NULL id matches its dimension row with a plain
    equi-join, and Catalyst can drop the join when no dimension column is used."""
    return F.struct(F.col(column)).alias(name)


def media_lookup(silver: DataFrame) -> DataFrame:
    """``dim_media`` keyed by ``lookup_key``, for enrichment joins.

    One row per media id (NULL is one id) with its earliest event's title and
    time. ``min_by`` aggregates partially before the shuffle, so a media id
    holding a large share of events costs one partial row per map task.
    """
    rep = silver.groupBy(lookup_key("media_id", MEDIA_KEY)).agg(
        F.min_by(F.struct("title", "event_ts"), first_event_order()).alias("_rep")
    )
    return rep.select(
        MEDIA_KEY,
        F.col(f"{MEDIA_KEY}.media_id").alias("media_id"),
        F.col("_rep.title").alias("title"),
        F.lit(CHANNEL).alias("channel"),
        F.col("_rep.event_ts").alias("created_at"),
    )


def visitor_lookup(silver: DataFrame) -> DataFrame:
    """``dim_visitor`` keyed by ``lookup_key``: one row per exact visitor id (NULL
    is one id) with its earliest event's IP and country."""
    rep = silver.groupBy(lookup_key("visitor_id", VISITOR_KEY)).agg(
        F.min_by(F.struct("ip_address", "country"), first_event_order()).alias("_rep")
    )
    return rep.select(
        VISITOR_KEY,
        F.col(f"{VISITOR_KEY}.visitor_id").alias("visitor_id"),
        F.col("_rep.ip_address").alias("ip_address"),
        F.col("_rep.country").alias("country"),
    )


def dim_media(silver: DataFrame) -> DataFrame:
    """One row per media id with its title, channel and first-seen time."""
    return media_lookup(silver).drop(MEDIA_KEY)


def dim_visitor(silver: DataFrame) -> DataFrame:
    """One row per visitor id with the IP address and country of its earliest event."""
    return visitor_lookup(silver).drop(VISITOR_KEY)


def fact_media_engagement(silver: DataFrame) -> DataFrame:
    """One row per silver event with fixed placeholder measures."""
    return silver.select(
        "surrogate_key",
        "media_id",
        "visitor_id",
        F.col("event_ts").alias("date"),
        F.lit(PLAY_COUNT).cast("long").alias("play_count"),
        F.lit(PLAY_RATE).cast("double").alias("play_rate"),
        F.lit(TOTAL_WATCH_TIME).cast("long").alias("total_watch_time"),
        "watched_percent",
    )


def enriched_engagement(fact: DataFrame, media: DataFrame, visitors: DataFrame) -> DataFrame:
    """Fact rows with title, channel and created_at of the media and IP and country
    of the visitor; ``media`` and ``visitors`` are the keyed lookups.

    Row count equals the fact's, since each lookup has one row per key. No
    broadcast hint: the visitor dimension grows with the data, so Spark's size
    check and AQE choose the strategy from runtime sizes, and AQE splits a
    skewed key's partition (the NULL or a heavy visitor) on the fact side. A
    report that uses no column of a dimension never joins it.
    """
    keyed = fact.select("*", lookup_key("media_id", MEDIA_KEY), lookup_key("visitor_id", VISITOR_KEY))
    out = keyed.join(media.drop("media_id"), MEDIA_KEY, "left")
    out = out.join(visitors.drop("visitor_id"), VISITOR_KEY, "left")
    return out.select(*ENRICHED_COLUMNS)


def masked_visitors(visitors: DataFrame) -> DataFrame:
    """Visitor dimension with the last IPv4 octet zeroed; other addresses become NULL."""
    return visitors.select("visitor_id", mask_ipv4("ip_address").alias("ip_address"), "country")


def register_gold(spark: SparkSession, media: DataFrame, visitors: DataFrame, fact: DataFrame) -> DataFrame:
    """Make the gold tables queryable by name and report their row counts."""
    media.createOrReplaceTempView("dim_media")
    visitors.createOrReplaceTempView("dim_visitor")
    fact.createOrReplaceTempView("fact_media_engagement")
    return spark.sql(
        "SELECT 'dim_media' AS table_name, count(*) AS rows FROM dim_media "
        "UNION ALL SELECT 'dim_visitor', count(*) FROM dim_visitor "
        "UNION ALL SELECT 'fact_media_engagement', count(*) FROM fact_media_engagement"
    )


def star_integrity(media: DataFrame, visitors: DataFrame, fact: DataFrame) -> DataFrame:
    """Count violations of the star's key rules: duplicate and NULL dimension keys
    and fact rows whose key has no dimension row (NULL matching NULL)."""

    def dup_and_null(dim: DataFrame, key: str, name: str) -> DataFrame:
        per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return per_key.agg(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias(f"{name}_duplicate_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias(f"{name}_null_keys"),
        )

    def orphans(dim: DataFrame, key: str, name: str) -> DataFrame:
        keys = dim.select(F.col(key).alias("_k")).distinct()
        missing = fact.join(keys, fact[key].eqNullSafe(keys["_k"]), "left_anti")
        return missing.agg(F.count(F.lit(1)).cast("long").alias(f"fact_{name}_orphans"))

    m = dup_and_null(media, "media_id", "dim_media")
    v = dup_and_null(visitors, "visitor_id", "dim_visitor")
    om = orphans(media, "media_id", "media")
    ov = orphans(visitors, "visitor_id", "visitor")
    checks = [
        ("dim_media_duplicate_keys", m),
        ("dim_visitor_duplicate_keys", v),
        ("dim_media_null_keys", m),
        ("dim_visitor_null_keys", v),
        ("fact_media_orphans", om),
        ("fact_visitor_orphans", ov),
    ]
    parts = [df.select(F.lit(name).alias("check"), F.col(name).alias("violations")) for name, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
