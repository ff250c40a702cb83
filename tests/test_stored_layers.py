"""Jobs that keep state under an output root: a second call, a stop half-way, an erasure."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from engagelake.plans import day_layers, ingest_jobs, insight_jobs, landing_jobs, refresh, report_export, star_jobs
from engagelake.plans.day_layers import add_batches, erase_visitors
from engagelake.plans.ingest import read_landing
from engagelake.plans.star import build_star, fact_in_days, star_from_layers
from engagelake.sources.tables import api_pages, title_lookups


def _rows(df):
    return sorted(map(str, df.collect()))


def test_refresh_in_two_steps_and_again_equals_one(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    pages, lookups = api_pages(spark, sf), title_lookups(spark, sf)
    whole = _rows(refresh.daily_refresh(spark, sf, os.path.join(scratch, "once")))
    starts = {r.run_id: r.s for r in pages.groupBy("run_id").agg(F.min("requested_at").alias("s")).collect()}
    assert _rows(build_star(read_landing(spark, os.path.join(scratch, "once", "landing"))).enriched) == whole
    early = sorted(starts, key=lambda r: (starts[r], r))[: len(starts) // 2]
    root = os.path.join(scratch, "steps")
    refresh.refresh(spark, pages.where(F.col("run_id").isin(early)), lookups, root)
    assert _rows(refresh.refresh(spark, pages, lookups, root)) == whole
    landed = spark.read.json(os.path.join(root, "landing")).count()
    assert _rows(refresh.refresh(spark, pages, lookups, root)) == whole
    assert spark.read.json(os.path.join(root, "landing")).count() == landed


def test_erased_visitors_are_in_no_layer_and_erasing_again_changes_nothing(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    key = spark.read.parquet(os.path.join(sf, "landed_events.parquet")).agg(F.min("visitor_key")).first()[0]
    before = _rows(insight_jobs.visitor_erasure(spark, sf, [key.upper()], scratch))
    for layer, column in (("bronze", "visitor_key"), ("silver", "visitor_id"), ("dim_visitor", "visitor_id"), ("fact_media_engagement", "visitor_id")):
        stored = spark.read.parquet(os.path.join(scratch, layer))
        assert stored.where(F.lower(column) == key.lower()).count() == 0
    erase_visitors(spark, scratch, [key, "no such visitor"])
    assert _rows(star_from_layers(spark, scratch).enriched) == before


def test_day_range_report_reads_only_its_days(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    empty = insight_jobs.report_day_range(spark, sf, "2025-04-02", "2025-04-01", scratch).first()
    assert (empty.total_plays, empty.unique_visitors, empty.avg_watched_pct, empty.active_videos) == (0, 0, None, 0)
    plan = fact_in_days(star_from_layers(spark, scratch), "2025-04-01", "2025-04-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan


def _files(root, *tables):
    """Data files under the tables of a root, with the time each was written."""
    found = [os.path.join(folder, f) for t in tables for folder, _, files in os.walk(os.path.join(root, t)) for f in files if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def _event(media, visitor, time, percent="10", load="2025-03-05"):
    return (media, f"title of {media} in {load}", visitor, "10.0.0.1", "US", time, percent, f"{load}T06:00:00.000Z", load)


EVENT = "target_media_id string, media_name string, visitor_key string, ip string, country string, received_at string, percent_viewed string, extracted_at string, load_date string"


def test_a_batch_replaces_only_the_days_of_its_events(spark, scratch):
    first = [_event("a", "v1", "2025-03-01T10:00:00Z"), _event("a", "v2", "2025-03-02T10:00:00Z"), _event(None, None, "unreadable"), _event("b", "v1", "2025-03-04T10:00:00Z")]
    later = [_event("a", "v2", "2025-03-02T10:00:00Z", "55", "2026-03-06"), _event("c", "v3", "2025-03-02T11:00:00Z", load="2026-03-06")]
    add_batches(spark, scratch, spark.createDataFrame(first, EVENT), F.col("load_date"))
    before = _files(scratch, "silver", "fact_media_engagement", "media_days", "visitor_days")
    add_batches(spark, scratch, spark.createDataFrame(later, EVENT), F.col("load_date"))
    after = _files(scratch, "silver", "fact_media_engagement", "media_days", "visitor_days")
    kept = {f for f in before if "2025-03-01" in f or "2025-03-04" in f}
    assert len(kept) == 8 and all(after.get(f) == before[f] for f in kept)
    assert not any(f in after for f in before if "2025-03-02" in f)
    assert _rows(star_from_layers(spark, scratch).enriched) == _rows(build_star(spark.createDataFrame(first + later, EVENT)).enriched)
    add_batches(spark, scratch, spark.createDataFrame(later, EVENT), F.col("load_date"))
    assert star_from_layers(spark, scratch).fact.count() == 5


def test_no_events_at_all_give_empty_tables(spark, scratch):
    add_batches(spark, scratch, spark.createDataFrame([], EVENT), F.col("load_date"))
    star = star_from_layers(spark, scratch)
    assert star.enriched.count() == star.silver.count() == star.dim_media.count() == 0


def test_an_erasure_stopped_half_way_is_finished_by_the_next_refresh(spark, data_root, scratch, monkeypatch):
    sf = os.path.join(data_root, "sf0.001")
    pages, lookups = api_pages(spark, sf), title_lookups(spark, sf)
    refresh.refresh(spark, pages, lookups, scratch)
    landed = read_landing(spark, os.path.join(scratch, "landing"))
    rare, common = (landed.where("visitor_key is not null").groupBy("visitor_key").count().orderBy(o, "visitor_key").first()[0] for o in ("count", F.desc("count")))
    stays = landed.where(F.coalesce(~F.lower("visitor_key").isin(rare.lower(), common.lower()), F.lit(True)))
    expected, n = _rows(build_star(stays).enriched), stays.count()

    def stop(*_):
        raise RuntimeError("the job was stopped")

    with monkeypatch.context() as broken:
        broken.setattr(day_layers, "refine_days", stop)
        try:
            erase_visitors(spark, scratch, [rare.upper(), common, "no such visitor"])
        except RuntimeError:
            pass
    assert _rows(refresh.refresh(spark, pages, lookups, scratch)) == expected
    assert read_landing(spark, os.path.join(scratch, "landing")).count() == n
    for layer, column in (("bronze", "visitor_key"), ("silver", "visitor_id"), ("dim_visitor", "visitor_id"), ("fact_media_engagement", "visitor_id"), ("visitor_days", "visitor_id")):
        assert spark.read.parquet(os.path.join(scratch, layer)).where(F.lower(column).isin(rare.lower(), common.lower())).count() == 0


def test_erased_visitors_stay_out_whichever_run_the_erasure_follows(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    runs = [r.run_id for r in api_pages(spark, sf).groupBy("run_id").agg(F.min("requested_at").alias("s")).orderBy("s", "run_id").collect()]
    halfway = _rows(refresh.refresh_with_erasures(spark, sf, root=os.path.join(scratch, "half")))
    assert _rows(refresh.refresh_with_erasures(spark, sf, after_run=runs[0], root=os.path.join(scratch, "first"))) == halfway
    assert _rows(refresh.refresh_with_erasures(spark, sf, root=os.path.join(scratch, "half"))) == halfway
    assert len(halfway) < refresh.daily_refresh(spark, sf, os.path.join(scratch, "all")).count()


def test_jobs_replace_their_tables_under_the_root_they_are_given(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    jobs = {
        "silver": star_jobs.silver_events,
        "dim_media": star_jobs.dim_media,
        "dim_visitor": star_jobs.dim_visitor,
        "fact_media_engagement": star_jobs.fact_media_engagement,
        "quarantine": landing_jobs.landing_quarantine,
        "marks": ingest_jobs.commit_marks,
    }
    for table, job in jobs.items():
        rows = job(spark, sf, root=scratch).count()
        again = job(spark, sf, root=scratch)
        assert rows == again.count() == spark.read.parquet(os.path.join(scratch, table)).count() >= (table != "quarantine"), table
    assert star_from_layers(spark, scratch).enriched.count() == spark.read.parquet(os.path.join(scratch, "silver")).count()
    report_export.engagement_report(spark, sf, root=scratch)
    assert {"daily_trend", "watch_histogram", "video_performance", "top_countries", "loyalty_split", "records_csv", "kpis"} <= set(os.listdir(scratch))


def test_late_events_of_a_batch_share_a_folder_a_month(spark, scratch):
    """A folder for each day would leave an erasure many with the visitor's events alone."""
    columns = "target_media_id string, media_name string, visitor_key string, ip string, country string, received_at string, percent_viewed string, extracted_at string, load_date string"
    event = lambda day, visitor: ("m1", "A", visitor, "1.1.1.1", "US", f"2024-01-{day:02}T10:00:00Z", "10", "2024-03-01T02:00:00Z", "2024-03-01")
    landed = spark.createDataFrame([event(day, "late") for day in range(1, 25)] + [event(25, "stays")], columns)  # made-up events
    add_batches(spark, scratch, landed, F.col("load_date"))
    folders = {name for name in os.listdir(os.path.join(scratch, "bronze")) if name.startswith("event_")}
    assert len(folders - {f"event_month={day_layers.NO_VALUE}"}) == 1
    erase_visitors(spark, scratch, ["LATE"])
    assert [r.visitor_id for r in star_from_layers(spark, scratch).enriched.collect()] == ["stays"]
    assert spark.read.parquet(os.path.join(scratch, "bronze")).count() == 1
