"""Data-quality audits of the landed events and the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagelake.functions.columns import iso_instant, surrogate_key, utc_day

LATE_AFTER_DAYS = 2


def late_event_audit(landed: DataFrame) -> DataFrame:
    """Per load date: rows, rows landing two or more days after their event day,
    and the largest lag; rows with an unreadable time count in ``rows`` only."""
    lag = F.datediff(F.to_date("load_date"), utc_day(iso_instant("received_at")))
    return (
        landed.select("load_date", lag.alias("lag"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") >= LATE_AFTER_DAYS).cast("long").alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def redelivery_report(landed: DataFrame) -> DataFrame:
    """Per load date: rows, distinct keys, keys first seen on an earlier load date,
    and rows that exactly repeat another row of the table.

    Each key's load dates meet in one shuffle, as 16 bytes a key and a date. Repeats:
    see ``exact_repeats``.
    """
    key = F.unhex(surrogate_key("target_media_id", "visitor_key", "received_at"))
    dates = landed.select(key.alias("k"), "load_date").repartition("k").distinct()
    first = F.min("load_date").over(Window.partitionBy("k"))
    key_counts = dates.withColumn("first", first).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("load_date") > F.col("first")).cast("long").alias("redelivered_keys"),
    )
    row_counts = exact_repeats(landed)
    out = row_counts.join(key_counts, "load_date", "left")
    return out.select(
        "load_date",
        "rows",
        F.coalesce("keys", F.lit(0)).cast("long").alias("keys"),
        F.coalesce("redelivered_keys", F.lit(0)).cast("long").alias("redelivered_keys"),
        "repeated_rows",
    )


def exact_repeats(landed: DataFrame) -> DataFrame:
    """Per load date: rows, and rows minus distinct rows (every column equal,
    NULLs equal).

    Grouping whole rows would shuffle the raw table at full width, and so would a join
    that fetches the rows of repeated hashes. Instead rows are counted by the SHA-256
    digest of all their columns, which differs wherever a column does.
    """
    whole = F.to_json(F.struct(*landed.columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    per_row = landed.select("load_date", F.unhex(F.sha2(whole, 256)).alias("_h")).groupBy("load_date", "_h").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("load_date").agg(F.sum("n").cast("long").alias("rows"), F.sum(F.col("n") - 1).cast("long").alias("repeated_rows"))


def shared_titles(media: DataFrame) -> DataFrame:
    """Exact titles held by two or more media ids, with those ids in code-point order."""
    titled = media.filter(F.col("title").isNotNull() & F.col("media_id").isNotNull())
    per = titled.groupBy("title").agg(
        F.count(F.lit(1)).alias("media_count"), F.array_sort(F.collect_list("media_id")).alias("media_ids")
    )
    return per.filter(F.col("media_count") >= 2)


def visitor_country_conflicts(silver: DataFrame, visitors: DataFrame) -> DataFrame:
    """Visitors whose silver rows carry two or more exact countries, with the one
    the visitor dimension keeps. A visitor's countries are bounded by the set of
    country codes, so collecting them per visitor stays small."""
    rows = silver.filter(F.col("visitor_id").isNotNull() & F.col("country").isNotNull())
    per = rows.groupBy("visitor_id").agg(F.array_sort(F.collect_set("country")).alias("countries"))
    multi = per.filter(F.size("countries") >= 2)
    kept = visitors.select("visitor_id", F.col("country").alias("kept_country"))
    return multi.join(kept, "visitor_id", "left").select("visitor_id", "countries", "kept_country")


def media_title_changes(silver: DataFrame, media: DataFrame) -> DataFrame:
    """Media ids whose silver rows carry two or more exact titles (renamed media),
    with those titles in code-point order and the title the dimension keeps."""
    rows = silver.filter(F.col("media_id").isNotNull() & F.col("title").isNotNull())
    per = rows.groupBy("media_id").agg(F.array_sort(F.collect_set("title")).alias("titles"))
    multi = per.filter(F.size("titles") >= 2)
    kept = media.select("media_id", F.col("title").alias("kept_title"))
    return multi.join(kept, "media_id", "left").select("media_id", "titles", "kept_title")
