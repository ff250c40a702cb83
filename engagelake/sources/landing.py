"""Landing-zone files to events, quarantine and a per-file audit.

Input rows are (file_path, load_date, content): one row per landing file, as the
``landing_files`` table holds them or as ``read_landing_folder`` reads a folder
of files whole. A '.jsonl' file holds one event per non-empty line; any other
file is one JSON document, either an array of events or an object whose
"events" member is that array. Text that does not parse is quarantined and
never becomes an event. All parsing is per-row Spark SQL, so files are
decoded in parallel on the executors without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.functions.columns import STRICT_JSON, is_json, json_array_text, json_elements, json_is_object
from engagelake.plans.storage import path_exists

LANDED_TEXT_FIELDS = (
    "target_media_id",
    "media_name",
    "event_key",
    "visitor_key",
    "ip",
    "country",
    "received_at",
    "created_at",
)

LANDING_SCAN_COLUMNS = (
    "file_path",
    "position",
    "load_date",
    *LANDED_TEXT_FIELDS,
    "percent_viewed",
    "extracted_at",
    "raw_event",
)

QUARANTINE_COLUMNS = ("file_path", "position", "load_date", "corrupt_record")

_EVENT_SCHEMA = ", ".join(f"{f} string" for f in LANDED_TEXT_FIELDS) + ", percent_viewed double, extracted_at string"

LOAD_DATE_PATTERN = r"(?:^|/)load_date=([^/]+)/"


def _is_lines() -> Column:
    return F.col("file_path").endswith(".jsonl")


def _blank(text: Column) -> Column:
    return F.trim(text) == F.lit("")


def _document_events(content: Column) -> Column:
    """Event texts of a document: the array's elements or the wrapper's events."""
    wrapped = F.when(F.from_json(content, "events array<string>").getField("events").isNotNull(), F.get_json_object(content, "$.events"))
    return F.coalesce(json_elements(content), F.when(json_is_object(content), json_elements(wrapped)))


def _lines(content: Column) -> Column:
    """Lines of a text with any trailing carriage return removed."""
    return F.transform(F.split(content, "\n"), lambda line: F.regexp_replace(line, "\r$", ""))


def _event_columns(raw: Column) -> list[Column]:
    parsed = F.from_json(raw, _EVENT_SCHEMA, STRICT_JSON)
    return [parsed.getField(f).alias(f) for f in LANDED_TEXT_FIELDS] + [
        parsed.getField("percent_viewed").alias("percent_viewed"),
        parsed.getField("extracted_at").alias("extracted_at"),
    ]


def landing_scan(files: DataFrame) -> DataFrame:
    """One row per event with its file, 1-based position and load date.

    Fields absent from an event are NULL, never defaulted; ``percent_viewed`` is
    the JSON number or NULL; ``raw_event`` is the event's own JSON text.
    """
    docs = files.filter(~_is_lines()).select(
        "file_path", "load_date", F.posexplode(_document_events(F.col("content"))).alias("_pos", "raw_event")
    )
    lines = (
        files.filter(_is_lines())
        .select("file_path", "load_date", F.posexplode(_lines(F.col("content"))).alias("_pos", "raw_event"))
        .filter(~_blank(F.col("raw_event")) & json_is_object(F.col("raw_event")))
    )
    units = docs.unionByName(lines)
    return units.select(
        "file_path",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "load_date",
        *_event_columns(F.col("raw_event")),
        "raw_event",
    ).select(*LANDING_SCAN_COLUMNS)


def landing_quarantine(files: DataFrame) -> DataFrame:
    """Unparseable units: a whole document (position NULL) or one '.jsonl' line."""
    content = F.col("content")
    bad_docs = files.filter(~_is_lines() & ~_blank(content) & ~is_json(content)).select(
        "file_path", F.lit(None).cast("int").alias("position"), "load_date", content.alias("corrupt_record")
    )
    bad_lines = (
        files.filter(_is_lines())
        .select("file_path", "load_date", F.posexplode(_lines(content)).alias("_pos", "corrupt_record"))
        .filter(~_blank(F.col("corrupt_record")) & ~json_is_object(F.col("corrupt_record")))
        .select("file_path", (F.col("_pos") + 1).cast("int").alias("position"), "load_date", "corrupt_record")
    )
    return bad_docs.unionByName(bad_lines)


def bronze_file_audit(files: DataFrame) -> DataFrame:
    """Per file: its format, events read and units quarantined, in one projection."""
    content = F.col("content")
    elems = _document_events(content)
    lines = F.filter(_lines(content), lambda line: ~_blank(line))
    line_events = F.size(F.filter(lines, lambda line: json_is_object(line)))
    line_bad = F.size(lines) - line_events
    doc_format = (
        F.when(_blank(content), F.lit("empty"))
        .when(json_array_text(content).isNotNull(), F.when(F.size(elems) == 0, F.lit("empty")).otherwise(F.lit("array")))
        .when(elems.isNotNull(), F.lit("wrapped"))
        .when(is_json(content), F.lit("other"))
        .otherwise(F.lit("corrupt"))
    )
    fmt = F.when(_is_lines(), F.lit("lines")).otherwise(doc_format)
    events = F.when(_is_lines(), line_events).otherwise(F.coalesce(F.size(elems), F.lit(0)))
    events = F.when(events < 0, F.lit(0)).otherwise(events)
    bad = F.when(_is_lines(), line_bad).otherwise(F.when(fmt == "corrupt", F.lit(1)).otherwise(F.lit(0)))
    return files.select(
        "file_path",
        fmt.alias("format"),
        events.cast("long").alias("events"),
        bad.cast("long").alias("quarantined"),
    )


def field_presence(events: DataFrame, fields: tuple[str, ...]) -> dict[str, bool]:
    """Whether each top-level field occurs in at least one event, in one pass."""
    keys = F.json_object_keys(F.col("raw_event"))
    row = events.agg(
        *[F.coalesce(F.max(F.array_contains(keys, f)), F.lit(False)).alias(f) for f in fields]
    ).first()
    return {f: bool(row[f]) for f in fields}


def unknown_field_report(events: DataFrame, read_fields: tuple[str, ...]) -> DataFrame:
    """Top-level event fields outside ``read_fields``, with event and file counts."""
    keys = F.array_distinct(F.json_object_keys(F.col("raw_event")))
    exploded = events.select("file_path", F.explode(keys).alias("field"))
    others = exploded.filter(~F.col("field").isin(*read_fields))
    return others.groupBy("field").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("file_path").alias("files"),
    )


FILES_SCHEMA = "file_path string, load_date string, content string"


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` whole, as (file_path, load_date, content).

    ``file_path`` is relative to ``root``; ``load_date`` comes from a
    ``load_date=`` folder in the path and is NULL outside one. Whole-file reads
    suit multi-line arrays, which cannot be split. A missing or empty folder
    gives an empty frame; any other read error is raised.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], FILES_SCHEMA)
    try:
        raw = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(root)
    except Exception as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], FILES_SCHEMA)
        raise
    return files_from_text(raw.select("value", "_metadata"), root)


URI_PREFIX = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def files_from_text(raw: DataFrame, root: str) -> DataFrame:
    """(file_path, load_date, content) from a whole-text read with file metadata.

    The metadata path is a URI: its scheme and authority are dropped and its
    percent-escapes decoded on both sides, so a root given as ``/data/x``,
    ``file:/data/x`` or ``hdfs://nn/data/x`` yields the same relative paths.
    """
    plain = F.regexp_replace(F.col("_metadata.file_path"), URI_PREFIX, "")
    full = F.url_decode(F.replace(plain, F.lit("+"), F.lit("%2B")))  # a plus in a path is no space
    prefix = re.sub(URI_PREFIX, "", root).rstrip("/") + "/"
    rel = F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 30)).otherwise(full)
    out = raw.select(rel.alias("file_path"), F.col("value").alias("content"))
    load_date = F.regexp_extract("file_path", LOAD_DATE_PATTERN, 1)
    return out.select("file_path", F.when(load_date != "", load_date).alias("load_date"), "content")
