"""Queries without independent SQL, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from engagelake.operators.conform import conform_events
from engagelake.plans import report_jobs, upserts
from engagelake.sources.tables import landed_events


def _instant(text):
    if text is None:
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def _preference(row):
    """Sort key of the silver order: smaller is preferred."""
    ext = _instant(row["extracted_at"])
    wp = row["watched_percent"]

    def text(v):
        return (v is None, v or "")

    return (
        ext is None,
        -(ext.timestamp()) if ext else 0,
        wp is None,
        -(wp or 0.0),
        text(row["title"]),
        text(row["ip_address"]),
        text(row["country"]),
    )


SILVER_FIELDS = ("media_id", "title", "visitor_id", "ip_address", "country", "captured_timestamp", "watched_percent")


def test_silver_replay_by_load_date_matches_a_python_replay(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    rows = [r.asDict() for r in conform_events(landed_events(spark, sf), carry=("load_date",)).collect()]
    stored: dict[str, dict] = {}
    want = {}
    for day in sorted({r["load_date"] for r in rows}):
        todays = [r for r in rows if r["load_date"] == day]
        best: dict[str, dict] = {}
        for r in todays:
            k = r["surrogate_key"]
            if k not in best or _preference(r) < _preference(best[k]):
                best[k] = r
        inserted = replaced = unchanged = 0
        for k, r in best.items():
            if k not in stored:
                stored[k] = r
                inserted += 1
            elif _preference(r) < _preference(stored[k]) and any(r[f] != stored[k][f] for f in SILVER_FIELDS):
                stored[k] = r
                replaced += 1
            else:
                if _preference(r) < _preference(stored[k]):
                    stored[k] = r
                unchanged += 1
        want[day] = (inserted, replaced, unchanged)
    got = {r.load_date: (r.inserted, r.replaced, r.unchanged_keys) for r in upserts.silver_replay_job(spark, sf).collect()}
    assert got == want


@pytest.fixture(scope="module")
def exact(spark, sf):
    kpis = report_jobs.kpi_summary(spark, sf).first()
    daily = {r.day: r.unique_visitors for r in report_jobs.daily_trend(spark, sf).collect()}
    countries = {r.country: r.unique_visitors for r in report_jobs.visitors_by_country(spark, sf).collect()}
    return kpis, daily, countries


def _close(est, true):
    return est == 0 if true == 0 else abs(est - true) <= 0.05 * true


def test_approx_unique_visitors_within_five_percent(spark, sf, exact):
    est = report_jobs.approx_unique_visitors(spark, sf).first().est_unique_visitors
    assert _close(est, exact[0].unique_visitors)


def test_approx_daily_and_country_visitors_within_five_percent(spark, sf, exact):
    _, daily, countries = exact
    days = {r.day: (r.plays, r.est_unique_visitors) for r in report_jobs.approx_daily_visitors(spark, sf).collect()}
    assert set(days) == set(daily)
    assert all(_close(est, daily[d]) for d, (_, est) in days.items())
    plays = {r.day: r.plays for r in report_jobs.daily_trend(spark, sf).collect()}
    assert {d: p for d, (p, _) in days.items()} == plays
    per = {r.country: r.est_unique_visitors for r in report_jobs.approx_visitors_by_country(spark, sf).collect()}
    assert set(per) == set(countries)
    assert all(_close(est, countries[c]) for c, est in per.items())


def test_approx_quantiles_rank_error(spark, sf):
    from engagelake.operators import report as R
    from engagelake.plans.star import star_from_tables

    values = sorted(
        r.watched_percent
        for r in R.default_selection(star_from_tables(spark, sf).enriched).select("watched_percent").collect()
        if r.watched_percent is not None
    )
    q = report_jobs.approx_watch_quantiles(spark, sf).first()
    n = len(values)
    assert q.n == n
    for p, est in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        target = math.ceil(p * n)
        lo = sum(v < est for v in values) + 1
        hi = sum(v <= est for v in values)
        slack = 0.005 * n
        assert lo - slack <= target <= hi + slack
