"""The integrity check must report the faults of a star that has some."""

from __future__ import annotations

from engagelake.operators.star import star_integrity


def test_every_fault_is_counted(spark):
    media = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,)], "media_id string")
    visitors = spark.createDataFrame([("v",), (None,), (None,)], "visitor_id string")
    fact = spark.createDataFrame([("a", "v"), ("z", "v"), ("z", "q"), (None, None), ("b", "q"), ("A", "w")], "media_id string, visitor_id string")
    assert {r.check: r.violations for r in star_integrity(media, visitors, fact).collect()} == {
        "dim_media_duplicate_keys": 2,
        "dim_visitor_duplicate_keys": 1,
        "dim_media_null_keys": 1,
        "dim_visitor_null_keys": 2,
        "fact_media_orphans": 3,
        "fact_visitor_orphans": 3,
    }


def test_a_missing_null_row_leaves_null_facts_orphaned(spark):
    media = spark.createDataFrame([("a",)], "media_id string")
    visitors = spark.createDataFrame([], "visitor_id string")
    fact = spark.createDataFrame([("a", None), (None, "v")], "media_id string, visitor_id string")
    found = {r.check: r.violations for r in star_integrity(media, visitors, fact).collect()}
    assert (found["fact_media_orphans"], found["fact_visitor_orphans"]) == (1, 2)
    assert sum(found.values()) == 3
