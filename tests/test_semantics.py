"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagelake.operators import marks as M
from engagelake.operators import report as R
from engagelake.operators.star import masked_visitors
from engagelake.plans.star import build_star
from engagelake.sources import api_pages as P
from engagelake.sources import landing as L

LANDED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in (
            "target_media_id",
            "media_name",
            "visitor_key",
            "ip",
            "country",
            "received_at",
            "percent_viewed",
            "extracted_at",
            "load_date",
        )
    ]
)

# Seven made-up events: a redelivery, a shared title, a NULL visitor, a NULL
# country, an unreadable percent and an unreadable time.
GOLDEN = [
    ("m1", "Intro", "v1", "10.0.0.1", "US", "2024-01-01T10:00:00Z", "50", "2024-01-02T02:00:00Z", "2024-01-02"),
    ("m1", "Intro", "v1", "10.0.0.1", "US", "2024-01-01T10:00:00Z", "80", "2024-01-03T02:00:00Z", "2024-01-03"),
    ("m2", "Demo", "v1", "10.0.0.9", "DE", "2024-01-02T09:00:00Z", "100", "2024-01-03T02:00:00Z", "2024-01-03"),
    ("m1", "Intro", "v2", "10.0.0.2", "DE", "2024-01-02T23:59:59Z", "0", "2024-01-03T02:00:00Z", "2024-01-03"),
    ("m3", "Demo", "v3", "10.0.0.3", None, "2024-01-03T00:00:00Z", "n/a", "2024-01-04T02:00:00Z", "2024-01-04"),
    ("m2", "Demo", None, "10.0.0.4", "FR", "2024-01-03T12:00:00Z", "20", "2024-01-04T02:00:00Z", "2024-01-04"),
    ("m1", "Intro", "v4", "10.0.0.5", "US", "not-a-date", "40", "2024-01-04T02:00:00Z", "2024-01-04"),
]


@pytest.fixture(scope="module")
def golden(spark):
    return build_star(spark.createDataFrame(GOLDEN, LANDED_SCHEMA))


def test_golden_table_counts(golden):
    assert golden.silver.count() == 6
    assert golden.dim_media.count() == 3
    assert golden.dim_visitor.count() == 5
    assert golden.fact.count() == 6


def test_latest_delivery_wins(golden):
    row = golden.silver.filter("visitor_id = 'v1' AND media_id = 'm1'").collect()
    assert [r.watched_percent for r in row] == [80.0]


def test_visitor_keeps_earliest_country(golden):
    row = golden.dim_visitor.filter("visitor_id = 'v1'").first()
    assert row.country == "US"


def test_golden_kpis(golden):
    everything = R.kpis(golden.enriched).first()
    assert tuple(everything) == (6, 4, 48.0, 3)
    default = R.kpis(R.default_selection(golden.enriched)).first()
    assert tuple(default) == (5, 3, 50.0, 3)


def test_golden_daily_videos_countries_loyalty_histogram(golden):
    rows = R.default_selection(golden.enriched)
    daily = [tuple(r) for r in R.daily_trend(rows).orderBy("day").collect()]
    assert daily == [(dt.date(2024, 1, 1), 1, 1), (dt.date(2024, 1, 2), 2, 2), (dt.date(2024, 1, 3), 2, 1)]
    videos = [tuple(r) for r in R.video_performance(rows).orderBy("position").collect()]
    assert videos == [(1, "Demo", 3, 2, 60.0), (2, "Intro", 2, 2, 40.0)]
    countries = {r.country: r.unique_visitors for r in R.visitors_by_country(rows).collect()}
    assert countries == {"DE": 1, "US": 1, "FR": 0}
    assert tuple(R.loyalty_split(rows).first()) == (1, 2)
    bins = {r.bin_start: r.events for r in R.watch_histogram(rows).collect()}
    assert bins == {0.0: 1, 20.0: 1, 80.0: 1, 95.0: 1}


def test_empty_selection_gives_zero_kpis(golden):
    empty = golden.enriched.filter(F.lit(False))
    assert tuple(R.kpis(empty).first()) == (0, 0, None, 0)
    assert tuple(R.loyalty_split(empty).first()) == (0, 0)


def test_histogram_edges(spark):
    values = [-1.0, 0.0, 4.999, 5.0, 99.99, 100.0, 100.5, None]
    df = spark.createDataFrame([(v,) for v in values], "watched_percent double")
    got = {r.bin: r.events for r in R.watch_histogram(df).collect()}
    assert got == {0: 1, 1: 2, 2: 1, 20: 2, 21: 1}
    assert sum(got.values()) == 7


def test_selection_date_rules(spark, golden):
    sels = spark.createDataFrame(
        [
            (1, None, None, None, None),
            (2, dt.date(2024, 1, 2), dt.date(2024, 1, 2), None, None),
            (3, dt.date(2024, 1, 3), dt.date(2024, 1, 1), None, None),
            (4, dt.date(2024, 1, 2), None, None, None),
            (5, None, None, "intro", None),
            (6, None, None, "Demo", "FR"),
        ],
        "selection_id long, start_day date, end_day date, title string, country string",
    )
    got = {r.selection_id: tuple(r)[1:] for r in R.selection_kpis(R.selection_rows(golden.enriched, sels), sels).collect()}
    assert got[1] == (5, 3, 50.0, 3)
    assert got[2][0] == 2
    assert got[3] == (0, 0, None, 0)
    assert got[4][0] == 6  # one bound only: no date condition, undated row included
    assert got[5] == (0, 0, None, 0)  # titles compare exactly
    assert got[6][0] == 1


def test_masked_ip(spark):
    # Made-up addresses for the test.
    ips = ["203.0.113.57", "10.0.0.1", "256.1.1.1", "2001:db8::1", "", None, "1.2.3.4\n", "1.2.3"]
    df = spark.createDataFrame([(str(i), ip, "US") for i, ip in enumerate(ips)], "visitor_id string, ip_address string, country string")
    got = {r.visitor_id: r.ip_address for r in masked_visitors(df).collect()}
    assert got == {"0": "203.0.113.0", "1": "10.0.0.0", "2": None, "3": None, "4": None, "5": None, "6": None, "7": None}


def _page(rid, run, media, page, status, ctype, events):
    body = events if isinstance(events, str) or events is None else json.dumps(events)
    return (rid, run, media, page, dt.datetime(2024, 1, 2, 0, 0, rid), status, ctype, body)


def _ev(i, t="2024-01-01T12:00:00Z"):
    return {"event_key": f"e{i}", "visitor_key": f"v{i}", "received_at": t, "percent_viewed": 10}


PAGE_SCHEMA = "response_id long, run_id long, media_id string, page int, requested_at timestamp, status int, content_type string, body string"


def test_pagination_branches(spark):
    js = "application/json; charset=utf-8"
    pages = spark.createDataFrame(
        [
            _page(1, 1, "short", 1, 200, js, [_ev(1), _ev(2)]),
            _page(2, 1, "short", 2, 200, js, [_ev(3)]),
            _page(3, 1, "short", 3, 200, js, [_ev(4), _ev(5)]),
            _page(4, 1, "exact", 1, 200, js, [_ev(6), _ev(7)]),
            _page(5, 1, "exact", 2, 200, js, []),
            _page(6, 1, "none", 1, 200, js, []),
            _page(7, 1, "error", 1, 200, js, [_ev(8), _ev(9)]),
            _page(8, 1, "error", 2, 500, js, None),
            _page(9, 1, "html", 1, 200, "text/html", "<html></html>"),
            _page(10, 1, "trunc", 1, 200, js, '[{"event_key": "x"'),
        ],
        PAGE_SCHEMA,
    )
    v = P.page_validation(pages)
    reasons = {r.response_id: r.reason for r in v.collect()}
    assert reasons[8] == "status" and reasons[9] == "content_type" and reasons[10] == "unparseable"
    kept = P.pagination_cutoff(v, page_size=2)
    by_media = {}
    for r in kept.collect():
        by_media.setdefault(r.media_id, []).append((r.page, r.ended_cleanly))
    assert sorted(by_media["short"]) == [(1, True), (2, True)]
    assert sorted(by_media["exact"]) == [(1, True)]
    assert sorted(by_media["error"]) == [(1, False)]
    assert "none" not in by_media and "html" not in by_media and "trunc" not in by_media
    events = P.decode_pages(kept)
    counts = {m: n for m, n in events.groupBy("media_id").count().collect()}
    assert counts == {"short": 3, "exact": 2, "error": 2}


def test_incremental_filter_against_mark(spark):
    mark = spark.createDataFrame([("m", dt.datetime(2024, 1, 1, 10, 0, 0))], "media_id string, mark timestamp")
    rows = [
        (1, "2024-01-01T10:00:00Z", None),
        (2, "2024-01-01T10:00:00.500Z", None),
        (3, "2024-01-01T09:00:00-05:00", None),
        (4, None, "2024-01-01T11:00:00Z"),
        (5, None, None),
        (6, "not-a-date", "2024-01-01T11:00:00Z"),
    ]
    df = spark.createDataFrame([("m", i, r, c) for i, r, c in rows], "media_id string, position int, received_at string, created_at string")
    timed = P.event_time_resolution(df)
    kept = sorted(r.position for r in M.new_events_since_mark(timed, mark).collect())
    assert kept == [2, 3, 4]


def test_current_marks_take_global_and_repeats(spark):
    hist = spark.createDataFrame(
        [
            (1, None, dt.datetime(2024, 1, 5)),
            (2, "a", dt.datetime(2024, 1, 3)),
            (3, "b", dt.datetime(2024, 1, 9)),
            (3, "b", dt.datetime(2024, 1, 9)),
        ],
        "run_id long, media_id string, mark timestamp",
    )
    ids = spark.createDataFrame([("a",), ("b",), ("c",)], "media_id string")
    got = {r.media_id: r.mark for r in M.current_marks(ids, hist).collect()}
    assert got == {"a": dt.datetime(2024, 1, 5), "b": dt.datetime(2024, 1, 9), "c": dt.datetime(2024, 1, 5)}


def test_media_titles(spark):
    js = "application/json"
    lookups = spark.createDataFrame(
        [
            ("a", 200, js, '{"name": "  Spaced  Title "}'),
            ("b", 200, js, '{"hashed_id": "b"}'),
            ("c", 404, js, '{"error": "not found"}'),
            ("d", 500, None, None),
            ("e", 200, js, '{"name": null}'),
            ("f", 200, js, '{"name": 7}'),
            ("g", 200, "text/html", '{"name": "x"}'),
        ],
        "media_id string, status int, content_type string, body string",
    )
    got = {r.media_id: r.title for r in P.media_titles(lookups).collect()}
    assert got["a"] == "  Spaced  Title "
    assert all(got[k] == "Unknown Title" for k in "bcdefg")


def test_replay_moves_marks_only_on_clean_fetches(spark):
    js = "application/json"
    full_page = [_ev(i, f"2024-01-02T{i // 60:02d}:{i % 60:02d}:00Z") for i in range(100)]
    pages = spark.createDataFrame(
        [
            _page(1, 1, "m", 1, 200, js, full_page),
            _page(2, 1, "m", 2, 500, js, None),
            _page(3, 2, "m", 1, 200, js, [full_page[0], _ev(200, "2024-01-04T00:00:00Z")]),
            _page(4, 2, "m", 2, 200, js, []),
            _page(5, 3, "m", 1, 200, js, [_ev(200, "2024-01-04T00:00:00Z"), _ev(300, "2024-01-05T00:00:00Z")]),
        ],
        PAGE_SCHEMA,
    )
    from engagelake.plans.ingest import replay_feed

    history = spark.createDataFrame([], "run_id long, media_id string, mark timestamp, committed_at timestamp")
    landed, commits = replay_feed(pages, history)
    got = sorted((r.run_id, r.response_id, r.position) for r in landed.collect())
    # Run 1 stopped at an error: it lands its full page but commits no mark, so
    # run 2 lands the repeated event again; run 3 lands only what is newer than run 2's mark.
    assert got == [(1, 1, p) for p in range(1, 101)] + [(2, 3, 1), (2, 3, 2), (3, 5, 2)]
    assert sorted((r.run_id, r.mark) for r in commits.collect()) == [
        (2, dt.datetime(2024, 1, 4)),
        (3, dt.datetime(2024, 1, 5)),
    ]


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_path string, load_date string, content string")


def test_landing_formats(spark):
    # Made-up landing files, including a truncated one and a bad JSON line.

    def e(i, **kw):
        return json.dumps({"event_key": f"e{i}", "target_media_id": "m", **kw})

    files = _files(
        spark,
        [
            ("load_date=2024-01-02/a.json", "2024-01-02", "[\n  " + e(1) + ",\n  " + e(2, chapter_marks=[1]) + "\n]"),
            ("load_date=2024-01-03/b.json", "2024-01-03", json.dumps({"page": 1, "events": [json.loads(e(3))]})),
            ("load_date=2024-01-03/c.json", "2024-01-03", "[" + e(4) + ", {\"event_key\": "),
            ("load_date=2024-01-03/d.jsonl", "2024-01-03", e(5) + "\n\nnot json\n" + e(6) + "\n"),
            ("manual_upload/e.json", None, ""),
            ("manual_upload/f.json", None, "[]"),
        ],
    )
    scan = L.landing_scan(files)
    got = sorted((r.file_path, r.position, r.event_key) for r in scan.collect())
    assert got == [
        ("load_date=2024-01-02/a.json", 1, "e1"),
        ("load_date=2024-01-02/a.json", 2, "e2"),
        ("load_date=2024-01-03/b.json", 1, "e3"),
        ("load_date=2024-01-03/d.jsonl", 1, "e5"),
        ("load_date=2024-01-03/d.jsonl", 4, "e6"),
    ]
    quarantine = sorted((r.file_path, r.position) for r in L.landing_quarantine(files).collect())
    assert quarantine == [("load_date=2024-01-03/c.json", None), ("load_date=2024-01-03/d.jsonl", 3)]
    audit = {r.file_path: (r.format, r.events, r.quarantined) for r in L.bronze_file_audit(files).collect()}
    assert audit == {
        "load_date=2024-01-02/a.json": ("array", 2, 0),
        "load_date=2024-01-03/b.json": ("wrapped", 1, 0),
        "load_date=2024-01-03/c.json": ("corrupt", 0, 1),
        "load_date=2024-01-03/d.jsonl": ("lines", 2, 1),
        "manual_upload/e.json": ("empty", 0, 0),
        "manual_upload/f.json": ("empty", 0, 0),
    }
    unknown = {r.field: (r.events, r.files) for r in L.unknown_field_report(scan, ("target_media_id",)).collect()}
    assert unknown == {"event_key": (5, 3), "chapter_marks": (1, 1)}


def test_medallion_from_files_defaults_absent_fields(spark, scratch):
    from engagelake.plans.medallion import medallion_from_files

    events = [
        {"target_media_id": "m", "visitor_key": "v1", "received_at": "2024-01-01T00:00:00Z", "percent_viewed": 10},
        {"target_media_id": "m", "visitor_key": "v2", "received_at": "2024-01-01T01:00:00Z"},
    ]
    files = _files(spark, [("load_date=2024-01-02/a.json", "2024-01-02", json.dumps(events)), ("x/bad.json", None, "[{")])
    fact = medallion_from_files(spark, files, scratch)
    assert fact.count() == 2
    silver = spark.read.parquet(f"{scratch}/silver")
    rows = {r.visitor_id: (r.country, r.title, r.watched_percent) for r in silver.collect()}
    # country and title occur in no event: defaults; percent is absent only from one event: NULL there.
    assert rows == {"v1": ("US", "Untitled Video", 10.0), "v2": ("US", "Untitled Video", None)}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_medallion_rebuild_empty_input(spark, scratch):
    from engagelake.plans.medallion import medallion_rebuild

    empty = spark.createDataFrame([], LANDED_SCHEMA)
    fact = medallion_rebuild(spark, empty, scratch)
    assert fact.count() == 0
    assert fact.columns == ["surrogate_key", "media_id", "visitor_id", "date", "play_count", "play_rate",
                            "total_watch_time", "watched_percent"]
    assert spark.read.parquet(f"{scratch}/dim_visitor").columns == ["visitor_id", "ip_address", "country"]


def test_landing_folder_reads_like_the_table(spark, scratch):
    # Made-up landing files written to a folder, one of them truncated.
    files = {
        "landing/load_date=2024-01-02/a.json": json.dumps([{"event_key": "e1", "percent_viewed": 5}]),
        "landing/manual_upload/b.jsonl": '{"event_key": "e2"}\n{"event_key": \n',
        "landing/load_date=2024-01-03/c.json": '[{"event_key": "e3"',
    }
    for rel, text in files.items():
        full = f"{scratch}/{rel}"
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as f:
            f.write(text)
    read = L.read_landing_folder(spark, f"{scratch}/landing")
    table = _files(spark, [(k.removeprefix("landing/"), None, v) for k, v in files.items()])
    table = table.withColumn("load_date", F.regexp_extract("file_path", r"load_date=([^/]+)/", 1))
    table = table.withColumn("load_date", F.when(F.col("load_date") != "", F.col("load_date")))
    assert sorted(tuple(r) for r in L.landing_scan(read).collect()) == sorted(tuple(r) for r in L.landing_scan(table).collect())
    assert L.landing_quarantine(read).count() == 2
    as_uri = L.read_landing_folder(spark, f"file://{scratch}/landing")
    assert sorted(r.file_path for r in as_uri.collect()) == sorted(r.file_path for r in read.collect())
    empty = L.read_landing_folder(spark, f"{scratch}/nothing-here")
    assert L.landing_scan(empty).count() == 0
    assert L.landing_scan(empty).columns == list(L.LANDING_SCAN_COLUMNS)


def test_exact_repeats_count_only_identical_rows(spark):
    from engagelake.operators.audits import exact_repeats

    # Made-up rows: two exact copies, a near copy with a NULL, a NULL-only twin pair.
    base = ("m1", "A", "v1", "1.1.1.1", "US", "2024-01-01T10:00:00Z", "10", "2024-01-02T02:00:00Z", "2024-01-02")
    near = ("m1", "A", "v1", None, "US", "2024-01-01T10:00:00Z", "10", "2024-01-02T02:00:00Z", "2024-01-02")
    nulls = (None, None, None, None, None, None, None, "2024-01-03T02:00:00Z", "2024-01-03")
    df = spark.createDataFrame([base, base, near, nulls, nulls, nulls], LANDED_SCHEMA)
    got = {r.load_date: (r.rows, r.repeated_rows) for r in exact_repeats(df).collect()}
    assert got == {"2024-01-02": (3, 1), "2024-01-03": (3, 2)}


def test_engagement_report_unknown_selection_gives_no_row(spark, data_root):
    from engagelake.plans.report_export import engagement_report

    out = engagement_report(spark, os.path.join(data_root, "sf0.001"), selection_id=-1)
    assert out.count() == 0
    assert out.columns == ["selection_id", "total_plays", "unique_visitors", "avg_watched_pct", "active_videos"]


def test_csv_export_round_trip(spark, scratch):
    from engagelake.plans.report_export import DETAIL_SCHEMA, read_csv, write_csv

    # Made-up detail rows with quotes, spaces, an empty string, a newline and NULLs.
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [
        ("m1", "v1", ts, 1, 1.0, 45, 12.5, 'Say "hi"', "On-Site Embedded Channel", ts, "1.2.3.4", " US "),
        ("m2", None, None, 1, 1.0, 45, None, "", "On-Site Embedded Channel", None, None, ""),
        ("m3", "v3", ts, 1, 1.0, 45, 0.0, "two\nlines, and a comma", "On-Site Embedded Channel", ts, "::1", "DE"),
    ]
    df = spark.createDataFrame(rows, DETAIL_SCHEMA)
    write_csv(df, f"{scratch}/csv")
    header = [open(os.path.join(f"{scratch}/csv", f), encoding="utf-8").readline().strip()
              for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]
    assert set(header) <= {",".join(DETAIL_SCHEMA.fieldNames())}
    got = sorted(tuple(r) for r in read_csv(spark, f"{scratch}/csv").collect())
    want = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert got == want


def test_json_checks_are_strict(spark):
    from engagelake.functions.columns import json_array_text, json_is_object

    # Made-up texts: trailing content, single quotes, NaN and a truncated array are not JSON arrays.
    texts = ["[1, 2]", ' [ {"a": 1} ] ', "[1,2] junk", "[1,2] [3]", "['a']", "[NaN]", "[1,", "", None, "{}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.t, r.n, r.o) for r in df.select("t", F.size(json_array_text("t")).alias("n"), json_is_object("t").alias("o")).collect()]
    arrays = {t: n for t, n, _ in got}
    assert arrays["[1, 2]"] == 2 and arrays[' [ {"a": 1} ] '] == 1
    assert all(arrays[t] in (None, -1) for t in ["[1,2] junk", "[1,2] [3]", "['a']", "[NaN]", "[1,", "", None, "{}"])
    objects = {t: o for t, _, o in got}
    assert objects["{}"] is True and objects["[1, 2]"] is False and objects[None] is False


def test_restart_after_crash_between_landing_and_log_lands_once(spark, scratch):
    from engagelake.plans import ingest as I

    js = "application/json"
    pages = spark.createDataFrame(
        [
            _page(1, 1, "a", 1, 200, js, [_ev(1), _ev(2)]),
            _page(2, 1, "b", 1, 200, js, [_ev(3)]),
        ],
        PAGE_SCHEMA,
    )
    lookups = spark.createDataFrame([], "media_id string, status int, content_type string, body string")
    history = spark.createDataFrame([], "run_id long, media_id string, mark timestamp, committed_at timestamp")
    landed = I.page_feed(pages, lookups, history).landed
    # Simulated crash: fetch "a" reached the landing zone but never the fetch log.
    I.land_events(landed.filter("target_media_id = 'a'"), f"{scratch}/landing")
    I.land_fetches_once(spark, landed, scratch)
    I.land_fetches_once(spark, landed, scratch)
    got = sorted((r.response_id, r.position) for r in I.read_landing(spark, f"{scratch}/landing").collect())
    assert got == [(1, 1), (1, 2), (2, 1)]
    marks = I.commit_new_marks(spark, landed, f"{scratch}/marks")
    marks = I.commit_new_marks(spark, landed, f"{scratch}/marks")
    assert sorted((r.run_id, r.media_id) for r in marks.collect()) == [(1, "a"), (1, "b")]


def test_error_report_lists_stop_pages_and_bad_times_only(spark):
    from engagelake.plans import ingest as I

    js = "application/json"
    full = [_ev(i) for i in range(100)]
    full[5] = {"event_key": "bad", "received_at": "not-a-date"}
    pages = spark.createDataFrame(
        [
            _page(1, 1, "m", 1, 200, js, full),
            _page(2, 1, "m", 2, 503, js, None),
            _page(3, 1, "m", 3, 200, "text/html", "<html></html>"),
            _page(4, 1, "n", 1, 200, js, "[{"),
        ],
        PAGE_SCHEMA,
    )
    lookups = spark.createDataFrame([], "media_id string, status int, content_type string, body string")
    history = spark.createDataFrame([], "run_id long, media_id string, mark timestamp, committed_at timestamp")
    feed = I.page_feed(pages, lookups, history)
    got = sorted((r.response_id, r.position, r.reason) for r in I.ingest_errors(feed.validated, feed.timed).collect())
    # Page 3 comes after the stop page 2, so it is not reported.
    assert got == [(1, 6, "bad_time"), (2, None, "status"), (4, None, "unparseable")]


def test_late_event_audit_uses_utc_days(spark):
    from engagelake.operators.audits import late_event_audit

    def row(received, load):
        return ("m", "A", "v", "1.1.1.1", "US", received, "1", f"{load}T02:00:00Z", load)

    df = spark.createDataFrame(
        [
            row("2024-01-01T22:00:00-05:00", "2024-01-04"),  # UTC day 01-02: lag 2, late
            row("2024-01-01T22:00:00Z", "2024-01-02"),  # lag 1
            row("not-a-date", "2024-01-02"),  # counted in rows only
        ],
        LANDED_SCHEMA,
    )
    got = {r.load_date: (r.rows, r.late_rows, r.max_lag_days) for r in late_event_audit(df).collect()}
    assert got == {"2024-01-04": (1, 1, 2), "2024-01-02": (2, 0, 1)}


def test_visitor_merge_takes_a_newer_version_of_the_representative_row(spark):
    from engagelake.operators.conform import conform_events, silver_events
    from engagelake.operators.star import dim_visitor
    from engagelake.plans.upserts import merge_visitors, visitor_representatives

    def row(country, percent, load, time="2024-01-01T10:00:00Z"):
        return ("m1", "A", "v1", "1.1.1.1", country, time, percent, f"{load}T02:00:00Z", load)

    # Made-up deliveries: the earliest event of v1 is redelivered later with a
    # higher percent and another country; a later event of v1 arrives too.
    before = [row("US", "10", "2024-01-02"), row("DE", "50", "2024-01-02", "2024-01-05T00:00:00Z")]
    after = [row("FR", "90", "2024-01-06"), row("GB", "20", "2024-01-06", "2024-01-07T00:00:00Z")]
    old_silver = silver_events(conform_events(spark.createDataFrame(before, LANDED_SCHEMA)))
    dim = visitor_representatives(old_silver)
    merged = merge_visitors(dim, old_silver, conform_events(spark.createDataFrame(after, LANDED_SCHEMA)))
    full = dim_visitor(silver_events(conform_events(spark.createDataFrame(before + after, LANDED_SCHEMA))))
    assert [tuple(r) for r in merged.select("visitor_id", "ip_address", "country").collect()] == [
        tuple(r) for r in full.collect()
    ] == [("v1", "1.1.1.1", "FR")]


def test_shared_titles_compare_exactly(spark):
    from engagelake.operators.audits import shared_titles

    media = spark.createDataFrame(
        [("b", "Recap", "c", None), ("a", "Recap", "c", None), ("c", "recap", "c", None), (None, "Recap", "c", None),
         ("d", "Solo", "c", None), ("e", None, "c", None), ("f", None, "c", None)],
        "media_id string, title string, channel string, created_at timestamp",
    )
    got = [(r.title, r.media_count, r.media_ids) for r in shared_titles(media).collect()]
    assert got == [("Recap", 2, ["a", "b"])]


def test_data_presence_on_golden_rows(spark, golden):
    sels = spark.createDataFrame(
        [
            (1, None, None, None, None),
            (2, dt.date(2024, 1, 1), None, "Intro", "US"),  # one bound: no date rule
            (3, None, None, "Nothing", None),
            (4, None, None, "Demo", "FR"),  # only the NULL visitor's row
        ],
        "selection_id long, start_day date, end_day date, title string, country string",
    )
    rows = R.selection_rows(golden.enriched, sels)
    got = {r.selection_id: (r.has_rows, r.has_dated_rows, r.has_viewers) for r in R.data_presence(rows, sels).collect()}
    assert got == {1: (True, True, True), 2: (True, True, True), 3: (False, False, False), 4: (True, True, False)}


def test_top_countries_cut_at_twenty_with_ties_by_code(spark):
    codes = [f"C{i:02d}" for i in range(25)]
    rows = [(f"v{i}", c, dt.datetime(2024, 1, 1)) for i, c in enumerate(codes)] + [("w", "C24", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "visitor_id string, country string, date timestamp")
    got = [tuple(r) for r in R.top_countries(df).orderBy("position").collect()]
    assert got[0] == (1, "C24", 2)
    assert [c for _, c, _ in got] == ["C24"] + codes[:19]
    assert len(got) == 20


def test_watched_percent_is_read_leniently_without_clamping(spark):
    from engagelake.operators.conform import conform_events

    texts = ["23.21", "n/a", "", "-1", "110.5", "NaN", "Infinity", None, "100"]
    rows = [("m", "A", f"v{i}", "ip", "US", "2024-01-01T00:00:00Z", t, "2024-01-02T00:00:00Z", "2024-01-02") for i, t in enumerate(texts)]
    got = [r.watched_percent for r in conform_events(spark.createDataFrame(rows, LANDED_SCHEMA)).orderBy("visitor_id").collect()]
    assert got == [23.21, None, None, -1.0, 110.5, None, None, None, 100.0]


def test_date_bounds_null_without_dated_rows_and_frequency_law(golden):
    undated = golden.enriched.filter(F.col("date").isNull())
    assert tuple(R.date_bounds(undated).first()) == (None, None)
    assert tuple(R.date_bounds(golden.enriched).first()) == (dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    rows = R.default_selection(golden.enriched)
    freq = {r.plays: r.visitors for r in R.visitor_frequency(rows).collect()}
    assert freq == {2: 1, 1: 2}
    assert sum(freq.values()) == R.kpis(rows).first().unique_visitors
