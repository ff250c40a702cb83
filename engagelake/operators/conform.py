"""Landed events to conformed rows and deduplicated silver rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagelake.functions.columns import (
    ABSENT_FIELD_DEFAULTS,
    finite,
    iso_instant,
    lenient_double,
    surrogate_key,
)

# Landed field -> silver column, in silver column order.
CONFORM_FIELDS = (
    ("target_media_id", "media_id"),
    ("media_name", "title"),
    ("visitor_key", "visitor_id"),
    ("ip", "ip_address"),
    ("country", "country"),
    ("received_at", "captured_timestamp"),
    ("percent_viewed", "watched_percent"),
)

CONFORMED_COLUMNS = (
    "media_id",
    "title",
    "visitor_id",
    "ip_address",
    "country",
    "captured_timestamp",
    "watched_percent",
    "surrogate_key",
    "extracted_at",
)

CONFORMED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c == "watched_percent" else T.StringType())
        for c in CONFORMED_COLUMNS
    ]
)

SILVER_COLUMNS = (
    "surrogate_key",
    "media_id",
    "title",
    "visitor_id",
    "ip_address",
    "country",
    "captured_timestamp",
    "watched_percent",
    "event_ts",
)


def _field(events: DataFrame, source: str, target: str, present: Mapping[str, Column] | None) -> Column:
    default = ABSENT_FIELD_DEFAULTS.get(target)
    if source not in events.columns:
        # A column missing from the whole input takes its default.
        return F.lit(default) if default is not None else F.lit(None).cast("string")
    value = F.col(source)
    if target == "watched_percent":
        numeric = dict(events.dtypes)[source] in ("double", "float", "int", "bigint", "decimal")
        value = finite(value.cast("double")) if numeric else lenient_double(value)
    else:
        value = value.cast("string")
    if present is not None and source in present and default is not None:
        value = F.when(present[source], value).otherwise(F.lit(default))
    return value


def conform_events(
    events: DataFrame, present: Mapping[str, Column] | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Rename and type the seven silver fields and add the surrogate key.

    Values are copied unchanged: no trimming or case folding, NULLs stay NULL.
    ``present`` optionally maps a source field to a boolean scalar column telling
    whether the field occurs anywhere in the input; when it is false the field's
    default is used instead. ``extracted_at`` is carried for deduplication, and
    so are the ``carry`` columns.
    """
    cols = [_field(events, src, tgt, present).alias(tgt) for src, tgt in CONFORM_FIELDS]
    extracted = F.col("extracted_at").cast("string") if "extracted_at" in events.columns else F.lit(None).cast("string")
    out = events.select(*cols, extracted.alias("extracted_at"), *carry)
    return out.select(
        *[c for c in CONFORMED_COLUMNS if c not in ("surrogate_key", "extracted_at")],
        surrogate_key("media_id", "visitor_id", "captured_timestamp").alias("surrogate_key"),
        "extracted_at",
        *carry,
    )


def silver_preference() -> Column:
    """Order among rows of one key, smallest first: latest extraction, then the
    highest watched percent, then title, IP and country ascending; NULLs last."""
    extracted = iso_instant("extracted_at")
    wp = F.col("watched_percent")
    return F.struct(
        extracted.isNull(),
        -F.unix_micros(extracted),
        wp.isNull(),
        -wp,
        F.col("title").isNull(),
        F.col("title"),
        F.col("ip_address").isNull(),
        F.col("ip_address"),
        F.col("country").isNull(),
        F.col("country"),
    )


def best_per_key(conformed: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per surrogate key, chosen by ``silver_preference``.

    A grouped ``min_by`` rather than a window: it aggregates partially before the
    shuffle, so repeated and redelivered rows of a hot key collapse map-side.
    The result keeps ``extracted_at`` so later merges can apply the same order.
    """
    value_cols = [c for c in CONFORMED_COLUMNS if c != "surrogate_key"]
    best = conformed.groupBy("surrogate_key", *extra_keys).agg(
        F.min_by(F.struct(*value_cols), silver_preference()).alias("_row")
    )
    return best.select("surrogate_key", *extra_keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def with_event_ts(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_ts", iso_instant("captured_timestamp"))


def silver_events(conformed: DataFrame, processed_at: Column | None = None, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated silver rows with ``event_ts`` and ``silver_processed_at``.

    ``extracted_at`` stays after the silver columns, then the ``extra_keys``; use
    ``public_silver`` for the published column set.
    """
    best = with_event_ts(best_per_key(conformed, extra_keys))
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return best.select(*SILVER_COLUMNS, stamp.alias("silver_processed_at"), "extracted_at", *extra_keys)


def public_silver(silver: DataFrame, with_processed_at: bool = True) -> DataFrame:
    cols = list(SILVER_COLUMNS) + (["silver_processed_at"] if with_processed_at else [])
    return silver.select(*cols)


def merge_silver(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert conformed ``updates`` into ``existing`` silver rows by surrogate key.

    Only keys present in the update are re-ranked: the rest of the table passes
    through an anti join untouched. A key's stored row is replaced only when an
    update row is preferred under the silver order. Both inputs carry
    ``extracted_at``; the result has the silver columns plus ``extracted_at``.
    """
    value_cols = [c for c in CONFORMED_COLUMNS]
    upd = best_per_key(updates.select(*value_cols))
    old = existing.select(*value_cols)
    keys = upd.select("surrogate_key")
    untouched = old.join(keys, "surrogate_key", "left_anti")
    touched = old.join(keys, "surrogate_key", "left_semi")
    merged = best_per_key(touched.unionByName(upd))
    return with_event_ts(untouched.unionByName(merged)).select(*SILVER_COLUMNS, "extracted_at")
