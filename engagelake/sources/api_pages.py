"""Recorded responses of the paged viewing-events API, decoded into events.

A fetch is the sequence of pages one run requested for one media id. These
functions reproduce what a sequential reader keeps: it stops at the first bad,
empty or short page, and only pages before that (plus a usable short last
page) carry events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelake.functions.columns import EPOCH_TEXT, STRICT_JSON, UNKNOWN_TITLE, iso_instant, json_array_text, json_elements, json_is_object

PAGE_SIZE = 100
JSON_CONTENT_TYPE = "application/json"

EVENT_TEXT_FIELDS = ("event_key", "visitor_key", "ip", "country", "received_at", "created_at")
EVENT_SCHEMA = ", ".join(f"{f} string" for f in EVENT_TEXT_FIELDS) + ", percent_viewed double"


def page_validation(pages: DataFrame) -> DataFrame:
    """Mark each response usable or not, with the first failing test as reason.

    Usable: status 200, a content type containing ``application/json`` (exact,
    case-sensitive) and a body that is one JSON array; ``elements`` is its length.
    """
    ctype_ok = F.coalesce(F.col("content_type").contains(JSON_CONTENT_TYPE), F.lit(False))
    length = F.size(json_array_text("body"))
    length = F.when(F.col("body").isNotNull(), length)
    length = F.when(length >= 0, length)
    status_ok = F.coalesce(F.col("status") == 200, F.lit(False))
    reason = (
        F.when(~status_ok, F.lit("status"))
        .when(~ctype_ok, F.lit("content_type"))
        .when(length.isNull(), F.lit("unparseable"))
    )
    out = pages.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return out.withColumn("valid", valid).withColumn("elements", F.when(valid, length).cast("int"))


def pagination_cutoff(validated: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Keep the pages a sequential reader used; add ``ended_cleanly`` per fetch.

    The stop page of a fetch is its first page that is invalid, empty or short.
    One small aggregate per fetch finds it; joining it back keeps page bodies
    from being shuffled (AQE broadcasts the per-fetch side when it is small).
    """
    terminal = ~F.col("valid") | (F.col("elements") < page_size)
    stops = validated.groupBy("run_id", "media_id").agg(
        F.min(F.when(terminal, F.struct(F.col("page"), F.col("valid")))).alias("_stop")
    ).select(
        "run_id",
        "media_id",
        F.col("_stop.page").alias("stop_page"),
        F.col("_stop.valid").alias("stop_valid"),
    )
    joined = validated.join(stops, ["run_id", "media_id"], "inner")
    stop_page, stop_valid = F.col("stop_page"), F.col("stop_valid")
    keep = (
        stop_page.isNull()
        | (F.col("page") < stop_page)
        | ((F.col("page") == stop_page) & stop_valid & (F.col("elements") > 0))
    )
    ended = F.coalesce(stop_page.isNotNull() & stop_valid, F.lit(False))
    return joined.filter(keep).withColumn("ended_cleanly", ended).drop("stop_page", "stop_valid")


def stop_pages(validated: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The stop page of each fetch, with its validation result."""
    terminal = ~F.col("valid") | (F.col("elements") < page_size)
    w_first = validated.filter(terminal).groupBy("run_id", "media_id").agg(F.min("page").alias("page"))
    return validated.join(w_first, ["run_id", "media_id", "page"], "left_semi")


def decode_pages(kept: DataFrame) -> DataFrame:
    """One row per element of each kept page, with its own JSON as ``raw_event``.

    Text fields are the element's JSON values (NULL when absent or JSON null);
    ``percent_viewed`` is the JSON number, NULL for anything else such as "n/a".
    """
    elems = kept.select(
        "response_id",
        "run_id",
        "media_id",
        "page",
        "ended_cleanly",
        "requested_at",
        F.posexplode(json_elements("body")).alias("_pos", "raw_event"),
    )
    parsed = elems.withColumn("_e", F.from_json("raw_event", EVENT_SCHEMA, STRICT_JSON))
    return parsed.select(
        "response_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "run_id",
        "media_id",
        "page",
        "ended_cleanly",
        "requested_at",
        *[F.col(f"_e.{f}").alias(f) for f in EVENT_TEXT_FIELDS],
        F.col("_e.percent_viewed").alias("percent_viewed"),
        "raw_event",
    )


DECODED_COLUMNS = (
    "response_id",
    "position",
    "media_id",
    *EVENT_TEXT_FIELDS,
    "percent_viewed",
    "raw_event",
)


def event_time_resolution(decoded: DataFrame) -> DataFrame:
    """``time_text``: received_at, else created_at, else the epoch; ``event_time``
    is that text read as an instant (NULL when unreadable)."""
    text = F.coalesce(F.col("received_at"), F.col("created_at"), F.lit(EPOCH_TEXT))
    return decoded.withColumn("time_text", text).withColumn("event_time", iso_instant("time_text"))


def lookup_title() -> Column:
    """The title a media lookup gives: the top-level string ``name`` of a good JSON response, else NULL."""
    doc = F.try_parse_json(F.col("body"))
    name = F.try_variant_get(doc, "$.name", "variant")
    is_text = F.schema_of_variant(name) == F.lit("STRING")
    ok = (
        (F.col("status") == 200)
        & F.coalesce(F.col("content_type").contains(JSON_CONTENT_TYPE), F.lit(False))
        & json_is_object(F.col("body"))
        & F.coalesce(is_text, F.lit(False))
    )
    return F.when(ok, F.try_variant_get(doc, "$.name", "string"))


def media_titles(lookups: DataFrame) -> DataFrame:
    """Title per looked-up media id, or the unknown-title placeholder."""
    return lookups.select("media_id", F.coalesce(lookup_title(), F.lit(UNKNOWN_TITLE)).alias("title"))


def run_titles(lookups: DataFrame) -> DataFrame:
    """Title per fetch run and media id: that of the run's last lookup to give one, or the placeholder."""
    title = lookup_title()
    last = F.max_by("title", F.when(F.col("title").isNotNull(), F.struct("looked_up_at", "lookup_id")))
    per = lookups.withColumn("title", title).groupBy("run_id", "media_id").agg(last.alias("title"))
    return per.select("run_id", "media_id", F.coalesce("title", F.lit(UNKNOWN_TITLE)).alias("title"))


def run_starts(pages: DataFrame) -> DataFrame:
    """Start of each fetch run: its earliest request time."""
    return pages.groupBy("run_id").agg(F.min("requested_at").alias("run_start"))
