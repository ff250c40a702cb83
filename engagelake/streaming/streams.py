"""Streaming jobs over arriving landing files, landed events and API pages.

Every job is ``readStream`` -> transformation -> ``writeStream`` with a
checkpoint folder, so a restart resumes where the last committed batch ended.
Sinks are idempotent per batch (see ``sinks``). ``trigger_once`` runs the
query over everything available and stops, which is how a scheduled job or a
test drives it; ``None`` keeps it running on the default trigger.

Lateness: landed events can arrive months after they happened (backfills), so a
watermark would drop some. The streams hold no operator state either, which would
grow with all keys ever seen: what is known lies in tables by event time, and a
batch reads only the parts that its own events belong to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from engagelake.functions.columns import iso_instant, utc_day
from engagelake.operators import marks as M
from engagelake.operators.conform import conform_events, public_silver
from engagelake.plans.day_layers import add_batches
from engagelake.plans.star import star_from_layers
from engagelake.sources import api_pages as P
from engagelake.sources.landing import files_from_text, landing_quarantine, landing_scan
from engagelake.streaming.sinks import read_batches, write_batch

# A file stream ignores files this much older than the newest it has seen. A
# century before any of them, no file is too old to arrive.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream reads from, writes to and keeps its checkpoint."""

    source: str
    output: str
    checkpoint: str


def _start(df: DataFrame, handler, paths: StreamPaths, trigger_once: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", paths.checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Bronze from landing files ------------------------------------------------------------


def bronze_stream_append(
    spark: SparkSession, paths: StreamPaths, max_bytes_per_trigger: int | None = None, trigger_once: bool = True
) -> StreamingQuery:
    """Append arriving landing files to bronze, quarantining unparseable text.

    Files are read whole (arrays cannot be split) in arrival order. Each batch
    writes its events to ``<output>/bronze`` and its unparseable units to
    ``<output>/quarantine``; ``file_path`` is the lineage. Landing files are small and
    many, so a batch is limited by their bytes: each batch has a cost of its own.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    raw = reader.load(paths.source).select("value", "_metadata")
    root = paths.source

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = files_from_text(batch, root).persist()
        stamp = F.current_timestamp()
        write_batch(landing_scan(files).withColumn("bronze_ingested_at", stamp), batch_id, f"{paths.output}/bronze")
        write_batch(landing_quarantine(files), batch_id, f"{paths.output}/quarantine")
        files.unpersist()

    return _start(raw, handle, paths, trigger_once)


def read_bronze(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    return read_batches(spark, f"{output}/bronze", schema).drop("batch_id")


# Silver from landed events ------------------------------------------------------------


def _arriving(spark: SparkSession, source: str, schema: StructType, max_bytes_per_trigger: int | None) -> DataFrame:
    """Arriving Parquet files. A batch is limited by their bytes: by their number, small files would make many batches."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True).option("maxFileAge", MAX_FILE_AGE)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source)


def silver_stream_upsert(
    spark: SparkSession,
    paths: StreamPaths,
    schema: StructType,
    max_bytes_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Maintain the star from arriving landed events, its silver rows updated by surrogate key.

    A batch replaces the event days that it brings events for. The silver order is
    total, so batch boundaries, redeliveries and replayed batches change nothing.
    """
    stream = _arriving(spark, paths.source, schema, max_bytes_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batches(batch.sparkSession, paths.output, batch, F.lit(batch_id), move=False)

    return _start(stream, handle, paths, trigger_once)


def read_silver(spark: SparkSession, output: str) -> DataFrame:
    """Current silver rows."""
    return public_silver(star_from_layers(spark, output).silver, with_processed_at=False)


SEEN_SCHEMA = StructType().add("surrogate_key", "binary").add("media_id", "string").add("event_ts", "timestamp").add("event_day", "date").add("event_month", "string")


def new_plays(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The dated plays of a batch whose key no earlier batch brought, also added to the table of ``seen`` keys.

    A key holds its event's time, so its earlier deliveries can only be among the
    keys of the same event day. These lie in one folder a month, which keeps files few.
    Keys are kept as bytes, half as long as their text.
    """
    spark = batch.sparkSession
    plays = conform_events(batch).select(F.unhex("surrogate_key").alias("surrogate_key"), "media_id", iso_instant("captured_timestamp").alias("event_ts"))
    plays = plays.where("event_ts is not null")
    days = [r.event_day for r in plays.select(utc_day("event_ts").alias("event_day")).distinct().collect()]
    here = F.col("event_month").isin(sorted({f"{d:%Y-%m}" for d in days})) & F.col("event_day").isin(days)
    known = read_batches(spark, seen, SEEN_SCHEMA, before=batch_id).where(here)
    # By the key alone, so that both steps share one shuffle of the batch.
    fresh = plays.dropDuplicates(["surrogate_key"]).join(known.select("surrogate_key"), "surrogate_key", "left_anti")
    fresh = fresh.withColumn("event_day", utc_day("event_ts")).withColumn("event_month", F.date_format("event_ts", "yyyy-MM"))
    write_batch(fresh.select(SEEN_SCHEMA.names), batch_id, seen, ["event_month"], move=False)
    return read_batches(spark, seen, SEEN_SCHEMA).where((F.col("batch_id") == batch_id) & here).drop("batch_id")


def _counting_stream(
    spark: SparkSession, paths: StreamPaths, schema: StructType, max_bytes: int | None, trigger_once: bool, name: str, by: list[Column]
) -> StreamingQuery:
    """Write how many new plays each batch adds to each group."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_plays(batch, batch_id, f"{paths.output}/seen")
        write_batch(fresh.groupBy(*by).agg(F.count(F.lit(1)).alias("plays")), batch_id, f"{paths.output}/{name}")

    return _start(_arriving(spark, paths.source, schema, max_bytes), handle, paths, trigger_once)


def daily_plays_stream(
    spark: SparkSession, paths: StreamPaths, schema: StructType, max_bytes_per_trigger: int | None = None, trigger_once: bool = True
) -> StreamingQuery:
    """Plays (distinct surrogate keys) per UTC event day, added to by each batch."""
    return _counting_stream(spark, paths, schema, max_bytes_per_trigger, trigger_once, "daily_plays", [F.col("event_day").alias("day")])


def hourly_media_plays_stream(
    spark: SparkSession, paths: StreamPaths, schema: StructType, max_bytes_per_trigger: int | None = None, trigger_once: bool = True
) -> StreamingQuery:
    """Plays per media id per UTC hour, added to by each batch."""
    by = [F.col("media_id"), F.date_trunc("hour", "event_ts").alias("window_start")]
    return _counting_stream(spark, paths, schema, max_bytes_per_trigger, trigger_once, "hourly_media_plays", by)


DAILY_PLAYS_SCHEMA = StructType().add("day", "date").add("plays", "long")
HOURLY_PLAYS_SCHEMA = StructType().add("media_id", "string").add("window_start", "timestamp").add("plays", "long")
LANDED_PAGE_SCHEMA = (
    StructType()
    .add("response_id", "long")
    .add("position", "integer")
    .add("run_id", "long")
    .add("media_id", "string")
    .add("media_name", "string")
    .add("event_key", "string")
    .add("visitor_key", "string")
    .add("ip", "string")
    .add("country", "string")
    .add("received_at", "string")
    .add("created_at", "string")
    .add("percent_viewed", "double")
    .add("event_time", "timestamp")
)


def read_daily_plays(spark: SparkSession, output: str) -> DataFrame:
    """Plays per day over all batches."""
    return read_batches(spark, f"{output}/daily_plays", DAILY_PLAYS_SCHEMA).groupBy("day").agg(F.sum("plays").alias("plays"))


def read_hourly_media_plays(spark: SparkSession, output: str) -> DataFrame:
    """Plays per media id and hour over all batches; events without a media id are left out."""
    added = read_batches(spark, f"{output}/hourly_media_plays", HOURLY_PLAYS_SCHEMA).where("media_id is not null")
    return added.groupBy("media_id", "window_start").agg(F.sum("plays").alias("plays"))


def read_page_landing(spark: SparkSession, output: str) -> DataFrame:
    """Rows landed by ``page_ingest_stream`` over all batches."""
    return read_batches(spark, f"{output}/landing", LANDED_PAGE_SCHEMA).drop("batch_id")


# Landing from API pages ---------------------------------------------------------------


def page_ingest_stream(
    spark: SparkSession,
    paths: StreamPaths,
    schema: StructType,
    lookups: DataFrame,
    history: DataFrame,
    max_bytes_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Ingest arriving API pages, carrying per-media marks across micro-batches.

    A batch starts from the stored history plus the marks committed by earlier
    batches, replays its runs in start order, writes landed events to
    ``<output>/landing`` and then its marks to ``<output>/marks``, both under its
    batch id. A replayed batch reads only earlier batches' marks, so it lands
    the same rows again and replaces them. The pages of a run must arrive in one file.
    """
    stream = _arriving(spark, paths.source, schema, max_bytes_per_trigger)
    titles = P.media_titles(lookups)
    marks_schema = StructType().add("run_id", "long").add("media_id", "string").add("mark", "timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, f"{paths.output}/marks", marks_schema, before=batch_id).select(
            "media_id", "mark"
        )
        state = history.select("media_id", "mark").unionByName(earlier)
        # Reading JSON costs most, so each page is checked once and decoded once.
        pages = P.page_validation(batch).persist()
        kept = P.pagination_cutoff(pages)
        starts = P.run_starts(pages)
        timed = P.event_time_resolution(P.decode_pages(kept)).drop("raw_event").persist()
        fetches = kept.select("run_id", "media_id", "ended_cleanly").distinct().join(starts, "run_id")
        landed, commits = M.replay_runs(timed, fetches, M.current_marks(pages, state))
        rows = M.attach_titles(landed, titles).select(
            "response_id", "position", "run_id", "media_id", "media_name", "event_key", "visitor_key", "ip",
            "country", F.col("time_text").alias("received_at"), "created_at", "percent_viewed", "event_time",
        )
        write_batch(rows, batch_id, f"{paths.output}/landing")
        write_batch(commits.select("run_id", "media_id", "mark"), batch_id, f"{paths.output}/marks")
        timed.unpersist()
        pages.unpersist()

    return _start(stream, handle, paths, trigger_once)
