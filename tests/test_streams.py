"""Streams fed in two arrivals with a restart in between."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagelake.operators.conform import conform_events, public_silver, silver_events
from engagelake.streaming import streams as S

LANDED = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in ("target_media_id", "media_name", "visitor_key", "ip", "country", "received_at", "percent_viewed",
                  "extracted_at", "load_date")
    ]
)

# Made-up events: e2 is redelivered with a higher percent in the second arrival,
# e4 arrives a year after it happened, e5 has no readable time.
FIRST = [
    ("m1", "A", "v1", "1.1.1.1", "US", "2024-01-01T10:00:00Z", "10", "2024-01-02T02:00:00Z", "2024-01-02"),
    ("m1", "A", "v2", "1.1.1.2", "DE", "2024-01-01T11:00:00Z", "20", "2024-01-02T02:00:00Z", "2024-01-02"),
    ("m2", "B", "v1", "1.1.1.1", "US", "2024-01-02T10:30:00Z", "30", "2024-01-03T02:00:00Z", "2024-01-03"),
]
SECOND = [
    ("m1", "A", "v2", "1.1.1.2", "DE", "2024-01-01T11:00:00Z", "60", "2024-01-05T02:00:00Z", "2024-01-05"),
    ("m2", "B", "v3", "1.1.1.3", "FR", "2023-01-01T10:00:00Z", "40", "2024-01-05T02:00:00Z", "2024-01-05"),
    ("m2", "B", "v4", "1.1.1.4", "FR", "not-a-date", "50", "2024-01-05T02:00:00Z", "2024-01-05"),
]


def _arrive(spark, rows, folder, name):
    spark.createDataFrame(rows, LANDED).coalesce(1).write.parquet(os.path.join(folder, name))


def _paths(root):
    return S.StreamPaths(os.path.join(root, "src"), os.path.join(root, "out"), os.path.join(root, "ck"))


def test_silver_stream_equals_batch_silver_after_restart(spark, scratch):
    paths = _paths(scratch)
    _arrive(spark, FIRST, paths.source, "a1")
    S.run_to_end(S.silver_stream_upsert(spark, paths, LANDED))
    _arrive(spark, SECOND, paths.source, "a2")
    S.run_to_end(S.silver_stream_upsert(spark, paths, LANDED))
    S.run_to_end(S.silver_stream_upsert(spark, paths, LANDED))
    got = sorted(tuple(r) for r in S.read_silver(spark, paths.output).collect())
    batch = public_silver(silver_events(conform_events(spark.createDataFrame(FIRST + SECOND, LANDED))), False)
    assert got == sorted(tuple(r) for r in batch.collect())
    assert [r.watched_percent for r in S.read_silver(spark, paths.output).filter("visitor_id = 'v2'").collect()] == [60.0]


def test_daily_plays_count_redeliveries_once_and_late_rows(spark, scratch):
    paths = _paths(scratch)
    _arrive(spark, FIRST, paths.source, "a1")
    S.run_to_end(S.daily_plays_stream(spark, paths, LANDED))
    _arrive(spark, SECOND, paths.source, "a2")
    S.run_to_end(S.daily_plays_stream(spark, paths, LANDED))
    got = {str(r.day): r.plays for r in S.read_daily_plays(spark, paths.output).collect()}
    assert got == {"2024-01-01": 2, "2024-01-02": 1, "2023-01-01": 1}
    assert not os.path.exists(os.path.join(paths.checkpoint, "state"))


def test_a_batch_run_again_adds_its_plays_once(spark, scratch):
    seen = os.path.join(scratch, "seen")
    first, second = (spark.createDataFrame(rows, LANDED) for rows in (FIRST, SECOND))
    assert S.new_plays(first, 0, seen).count() == 3
    for _ in range(2):
        assert [str(r.event_day) for r in S.new_plays(second, 1, seen).collect()] == ["2023-01-01"]
    assert spark.read.parquet(seen).count() == 4


def test_hourly_media_plays(spark, scratch):
    paths = _paths(scratch)
    _arrive(spark, FIRST + SECOND, paths.source, "a1")
    S.run_to_end(S.hourly_media_plays_stream(spark, paths, LANDED))
    got = {(r.media_id, str(r.window_start)): r.plays for r in S.read_hourly_media_plays(spark, paths.output).collect()}
    assert got == {
        ("m1", "2024-01-01 10:00:00"): 1,
        ("m1", "2024-01-01 11:00:00"): 1,
        ("m2", "2024-01-02 10:00:00"): 1,
        ("m2", "2023-01-01 10:00:00"): 1,
    }


def test_bronze_stream_restart_adds_no_duplicates(spark, scratch):
    paths = _paths(scratch)
    # Made-up landing files, one of them truncated.
    docs = {
        "load_date=2024-01-02/a.json": json.dumps([{"event_key": "e1"}, {"event_key": "e2"}]),
        "load_date=2024-01-02/b.jsonl": '{"event_key": "e3"}\nnot json\n',
    }
    later = {"load_date=2024-01-03/c.json": '[{"event_key": "e4"}, {"event_k'}
    for batch in (docs, later):
        for rel, text in batch.items():
            full = os.path.join(paths.source, rel)
            os.makedirs(os.path.dirname(full), exist_ok=True)
            with open(full, "w", encoding="utf-8") as f:
                f.write(text)
        S.run_to_end(S.bronze_stream_append(spark, paths))
    S.run_to_end(S.bronze_stream_append(spark, paths))
    bronze = spark.read.parquet(os.path.join(paths.output, "bronze"))
    got = sorted((r.file_path, r.position, r.load_date) for r in bronze.collect())
    assert got == [
        ("load_date=2024-01-02/a.json", 1, "2024-01-02"),
        ("load_date=2024-01-02/a.json", 2, "2024-01-02"),
        ("load_date=2024-01-02/b.jsonl", 1, "2024-01-02"),
    ]
    quarantine = spark.read.parquet(os.path.join(paths.output, "quarantine"))
    assert sorted((r.file_path, r.position) for r in quarantine.collect()) == [
        ("load_date=2024-01-02/b.jsonl", 2),
        ("load_date=2024-01-03/c.json", None),
    ]


def test_page_stream_carries_marks_across_batches(spark, scratch):
    paths = _paths(scratch)
    schema = "response_id long, run_id long, media_id string, page int, requested_at timestamp, status int, content_type string, body string"

    def page(rid, run, events, status=200):
        body = json.dumps([{"event_key": f"e{i}", "received_at": f"2024-01-0{d}T00:00:00Z"} for i, d in events])
        return (rid, run, "m", 1, None, status, "application/json", body)

    runs = [[page(1, 1, [(1, 2), (2, 3)])], [page(2, 2, [(2, 3), (3, 4)])]]
    lookups = spark.createDataFrame([("m", 200, "application/json", '{"name": "T"}')], "media_id string, status int, content_type string, body string")
    history = spark.createDataFrame([], "run_id long, media_id string, mark timestamp")
    for i, rows in enumerate(runs):
        df = spark.createDataFrame(rows, schema).withColumn("requested_at", F.lit(f"2024-01-1{i}").cast("timestamp"))
        df.coalesce(1).write.parquet(os.path.join(paths.source, f"run{i}"))
        S.run_to_end(S.page_ingest_stream(spark, paths, df.schema, lookups, history))
    S.run_to_end(S.page_ingest_stream(spark, paths, df.schema, lookups, history))
    landed = sorted((r.run_id, r.event_key) for r in S.read_page_landing(spark, paths.output).collect())
    # Run 2 starts from run 1's mark (day 3), so only its day-4 event lands.
    assert landed == [(1, "e1"), (1, "e2"), (2, "e3")]


def test_many_small_landing_files_share_a_batch(spark, scratch):
    paths = _paths(scratch)
    folder = os.path.join(paths.source, "load_date=2024-01-02")
    os.makedirs(folder)
    for i in range(60):  # made-up files of one event each
        with open(os.path.join(folder, f"f{i}.json"), "w") as f:
            f.write(json.dumps([{"event_key": f"e{i}"}]))
    batches = lambda output: {name for name in os.listdir(os.path.join(output, "bronze")) if name.startswith("batch_id=")}
    S.run_to_end(S.bronze_stream_append(spark, paths, 1 << 20))
    assert len(batches(paths.output)) == 1
    again = S.StreamPaths(paths.source, os.path.join(scratch, "out2"), os.path.join(scratch, "ck2"))
    S.run_to_end(S.bronze_stream_append(spark, again, 900))
    assert len(batches(again.output)) > 1
    for output in (paths.output, again.output):
        assert spark.read.parquet(os.path.join(output, "bronze")).select("file_path").distinct().count() == 60


def _batches(table):
    return {name for _, folders, _ in os.walk(table) for name in folders if name.startswith(("batch_id=", "batch="))}


def test_keys_of_seen_plays_are_kept_as_bytes(spark, scratch):
    """They are moved and stored for every event, and their text is twice as long."""
    seen = os.path.join(scratch, "seen")
    S.new_plays(spark.createDataFrame(FIRST, LANDED), 0, seen).count()
    assert {len(r.surrogate_key) for r in spark.read.parquet(seen).collect()} == {16}


def test_small_files_of_plays_share_a_batch(spark, scratch):
    paths = _paths(scratch)
    for i, row in enumerate(FIRST + SECOND):
        _arrive(spark, [row], paths.source, f"a{i}")
    S.run_to_end(S.hourly_media_plays_stream(spark, paths, LANDED, max_bytes_per_trigger=1 << 20))
    assert len(_batches(os.path.join(paths.output, "seen"))) == 1
    assert sum(r.plays for r in S.read_hourly_media_plays(spark, paths.output).collect()) == 4


def test_small_files_of_events_refresh_silver_once(spark, scratch):
    paths = _paths(scratch)
    for i, row in enumerate(FIRST + SECOND):
        _arrive(spark, [row], paths.source, f"a{i}")
    S.run_to_end(S.silver_stream_upsert(spark, paths, LANDED, max_bytes_per_trigger=1 << 20))
    assert len(_batches(os.path.join(paths.output, "bronze"))) == 1
    assert S.read_silver(spark, paths.output).count() == 5


def test_runs_that_share_a_batch_use_the_marks_of_earlier_ones(spark, scratch):
    paths = _paths(scratch)
    schema = "response_id long, run_id long, media_id string, page int, requested_at timestamp, status int, content_type string, body string"
    for run in range(1, 6):  # made-up pages: run n serves the events of days n and n + 1
        body = json.dumps([{"event_key": f"e{d}", "received_at": f"2024-01-0{d}T00:00:00Z"} for d in (run, run + 1)])
        page = spark.createDataFrame([(run, run, "m", 1, None, 200, "application/json", body)], schema)
        page.withColumn("requested_at", F.lit(f"2024-01-1{run}").cast("timestamp")).coalesce(1).write.parquet(os.path.join(paths.source, f"run{run}"))
    lookups = spark.createDataFrame([("m", 200, "application/json", '{"name": "T"}')], "media_id string, status int, content_type string, body string")
    history = spark.createDataFrame([], "run_id long, media_id string, mark timestamp")
    S.run_to_end(S.page_ingest_stream(spark, paths, page.schema, lookups, history, max_bytes_per_trigger=1 << 20))
    assert len(_batches(os.path.join(paths.output, "landing"))) == 1
    landed = sorted((r.run_id, r.event_key) for r in S.read_page_landing(spark, paths.output).collect())
    assert landed == [(1, "e1"), (1, "e2"), (2, "e3"), (3, "e4"), (4, "e5"), (5, "e6")]
