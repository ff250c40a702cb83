"""Values that look almost right: JSON with trailing text, numbers in other notations, times without a date."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from engagelake.functions.columns import iso_instant, json_array_text, json_elements, json_is_object, lenient_double
from engagelake.operators import report
from engagelake.sources.api_pages import page_validation


def _one(spark, column, text):
    return spark.createDataFrame([(text,)], "text string").select(column("text")).first()[0]


@pytest.mark.parametrize("text", ['[1],"y":2', "[1]}", "[1] [2]", "[1],[2]", "['a']", "[NaN]", '{"a":1}', "", None])
def test_only_one_whole_array_is_an_array(spark, text):
    assert _one(spark, json_array_text, text) is None


def test_arrays_and_objects_still_parse(spark):
    assert _one(spark, json_array_text, ' [{"a":1}, 2]\n') == ['{"a":1}', "2"]
    assert _one(spark, json_is_object, '{"a":[1]}')
    assert not _one(spark, json_is_object, '{"a":1},"b":{}')
    assert not _one(spark, json_is_object, '{"a":1}}')


@pytest.mark.parametrize(("text", "number"), [("12d", None), ("0x1p3", None), ("NaN", None), ("", None), (" 12.5 ", 12.5), ("-1", -1.0), ("1e2", 100.0), (".5", 0.5)])
def test_numbers_are_decimal_text(spark, text, number):
    assert _one(spark, lenient_double, text) == number


@pytest.mark.parametrize("text", ["12:30", "T12:30", "2025", "2025-03", "not-a-date"])
def test_a_time_needs_a_full_date(spark, text):
    assert _one(spark, iso_instant, text) is None


@pytest.mark.parametrize("value", [0.0000004, 1e40])
def test_means_are_neither_rounded_nor_limited(spark, value):
    rows = spark.createDataFrame([("v", "t", 1, value)] * 3, "visitor_id string, title string, play_count long, watched_percent double")
    rows = rows.withColumn("media_id", F.lit("m")).withColumn("date", F.lit("2025-03-03").cast("timestamp"))
    assert report.kpis(rows).first()["avg_watched_pct"] == pytest.approx(value)


def test_estimates_hold_in_small_groups(spark):
    rows = spark.range(20_000).select((F.col("id") % 2000).cast("string").alias("country"), F.md5(F.col("id").cast("string")).alias("visitor_id"))
    worst = report.approx_visitors_by_country(rows).agg(F.max(F.abs(F.col("est_unique_visitors") - 10))).first()[0]
    assert worst < 0.5


@pytest.mark.parametrize("text", ["2025-4-1", "2025-04-01 10", "2025-04-01T10:00:00 America/New_York", "2025-04-01T10:00:00Z\n", " 2025-04-01T10:00:00Z"])
def test_shortened_times_and_zone_names_are_unreadable(spark, text):
    assert _one(spark, iso_instant, text) is None


@pytest.mark.parametrize("text", ["2025-04-01T10:00:00.123456Z", "2025-04-01T05:00:00.123456-05:00", "2025-04-01 10:00:00.123456", "2025-04-01T10:00:00.123456+0000"])
def test_offsets_and_fractions_are_read(spark, text):
    assert _one(spark, lambda t: F.unix_micros(iso_instant(t)), text) == 1743501600123456


@pytest.mark.parametrize("text", ['["s", null, 1, {"a": 1}]', '["{\\"a\\":1}", [2], true]', '[{"a": "[x"}]', "[]"])
def test_elements_keep_their_own_json(spark, text):
    assert [json.loads(x) for x in _one(spark, json_elements, text)] == json.loads(text)


def test_a_response_without_a_status_is_not_valid(spark):
    page = spark.createDataFrame([(None, "application/json", "[]")], "status int, content_type string, body string")
    assert [(r.valid, r.reason) for r in page_validation(page).collect()] == [(False, "status")]
