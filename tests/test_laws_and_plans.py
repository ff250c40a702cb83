"""Laws the results must obey, and properties of the physical plans."""

from __future__ import annotations

import os

import pytest
from compare import diff, rows_of_spark
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from engagelake.operators import report as R
from engagelake.operators.audits import exact_repeats
from engagelake.operators.conform import conform_events, merge_silver, public_silver, silver_events
from engagelake.plans import report_jobs
from engagelake.plans.star import build_star
from engagelake.plans.upserts import silver_replay_by_load_date
from engagelake.sources.tables import landed_events


@pytest.fixture(scope="module")
def small(spark, data_root):
    return landed_events(spark, os.path.join(data_root, "sf0.001"))


def _silver(landed):
    return public_silver(build_star(landed).silver, with_processed_at=False)


def test_redelivery_and_repartitioning_change_nothing(small):
    base = rows_of_spark(_silver(small))
    redelivered = small.unionByName(small.sample(fraction=0.3, seed=7)).repartition(13)
    assert diff(rows_of_spark(_silver(redelivered)), base) == ([], [])


@pytest.mark.parametrize("cutoff", ["2025-03-15", "2025-04-01", "2025-05-01"])
def test_merging_later_load_dates_equals_rebuild(small, cutoff):
    before = small.filter(F.col("load_date") < cutoff)
    after = small.filter(F.col("load_date") >= cutoff)
    merged = merge_silver(silver_events(conform_events(before)), conform_events(after)).drop("extracted_at")
    assert diff(rows_of_spark(merged), rows_of_spark(_silver(small))) == ([], [])


def test_replay_inserts_sum_to_silver(small):
    inserted = silver_replay_by_load_date(small).agg(F.sum("inserted")).first()[0]
    assert inserted == _silver(small).count()


def test_loyalty_law_and_histogram_sum(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    loyalty = report_jobs.loyalty_split(spark, sf).first()
    kpis = report_jobs.kpi_summary(spark, sf).first()
    assert loyalty.returning + loyalty.one_time == kpis.unique_visitors
    events = report_jobs.watch_histogram(spark, sf).agg(F.sum("events")).first()[0]
    star = build_star(landed_events(spark, sf))
    assert events == R.default_selection(star.enriched).filter(F.col("watched_percent").isNotNull()).count()
    freq = report_jobs.visitor_frequency(spark, sf).agg(F.sum("visitors")).first()[0]
    assert freq == kpis.unique_visitors


def test_enriched_keeps_fact_row_count(spark, data_root):
    star = build_star(landed_events(spark, os.path.join(data_root, "sf0.001")))
    assert star.enriched.count() == star.fact.count()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-50, max_value=150, allow_nan=False)), max_size=40))
def test_histogram_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "watched_percent double")
    got = {r.bin: r.events for r in R.watch_histogram(df).collect()}
    want = {}
    for v in values:
        if v is None:
            continue
        b = 0 if v < 0 else 21 if v > 100 else 20 if v == 100 else int(v // 5) + 1
        want[b] = want.get(b, 0) + 1
    assert got == want


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    for job in (report_jobs.kpi_summary, report_jobs.selection_kpis, report_jobs.top_countries):
        plan = _plan(job(spark, sf))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(report_jobs.watch_histogram(spark, os.path.join(data_root, "sf0.001")))
    assert "embed_url" not in plan and "user_agent_details" not in plan


def test_date_filter_reaches_the_fact_scan(spark, scratch, data_root):
    from engagelake.plans.medallion import medallion_rebuild

    fact = medallion_rebuild(spark, landed_events(spark, os.path.join(data_root, "sf0.001")), scratch)
    table = spark.read.parquet(f"{scratch}/fact_media_engagement")
    plan = _plan(table.filter(F.col("event_day") == "2025-03-10").select("surrogate_key"))
    assert "PartitionFilters: [isnotnull(event_day" in plan
    assert fact.count() > 0


def test_reports_over_written_layers_equal_reports_over_raw(spark, scratch, data_root):
    from engagelake.plans.medallion import medallion_rebuild
    from engagelake.plans.star import day_range, star_from_layers

    landed = landed_events(spark, os.path.join(data_root, "sf0.001"))
    medallion_rebuild(spark, landed, scratch)
    layers = star_from_layers(spark, scratch)
    raw = build_star(landed)
    for metric in (R.kpis, R.video_performance, R.top_countries, R.daily_trend):
        got = rows_of_spark(metric(R.default_selection(layers.enriched)))
        assert diff(got, rows_of_spark(metric(R.default_selection(raw.enriched)))) == ([], [])
    ranged = day_range(layers, "2025-03-10", "2025-03-16")
    assert "PartitionFilters: [isnotnull(event_day" in _plan(ranged)
    want = R.default_selection(raw.enriched).filter(F.to_date("date").between("2025-03-10", "2025-03-16"))
    assert diff(rows_of_spark(R.kpis(ranged)), rows_of_spark(R.kpis(want))) == ([], [])


def test_masked_addresses_never_keep_a_last_octet(spark, data_root):
    from engagelake.plans import star_jobs

    sf = os.path.join(data_root, "sf0.001")
    masked = star_jobs.masked_visitors(spark, sf)
    plain = star_jobs.dim_visitor(spark, sf)
    assert masked.count() == plain.count()
    values = [r.ip_address for r in masked.collect()]
    assert all(v is None or (v.endswith(".0") and v.count(".") == 3) for v in values)


def test_exact_repeats_count_every_column_without_moving_whole_rows(spark):
    rows = [("2024-01-01", None, "b"), ("2024-01-01", None, "b"), ("2024-01-01", "", "b"), ("2024-01-01", "b", None), ("2024-01-02", None, "b")]
    found = exact_repeats(spark.createDataFrame(rows, "load_date string, ip string, country string"))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in found.collect()) == [("2024-01-01", 4, 1), ("2024-01-02", 1, 0)]
