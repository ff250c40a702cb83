"""Fetch runs against the paged API, materialised once in the shared folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.plans.storage import write_then_read
from engagelake.sources import rest
from engagelake.sources.api_pages import media_titles


def live_api_fetch(
    spark: SparkSession,
    media_ids: DataFrame,
    transport: Callable[[], object],
    out_root: str,
    run_id: int,
    concurrency: int = 8,
    limit: rest.RateLimit = rest.RateLimit(),
) -> DataFrame:
    """Fetch every page and the title of each media id, in parallel.

    Responses are written to ``<out_root>/pages`` and ``<out_root>/lookups`` and
    read back, so the remote service is called once even if later stages are
    recomputed. Returns the fetched pages in the recorded-page shape (with
    ``response_id`` and ``run_id``) plus the resolved ``title``; feed them to
    ``plans.ingest.page_feed`` with the lookups to land their events.
    """
    pages = rest.fetch_pages(media_ids, transport, concurrency, limit=limit)
    key = F.xxhash64(F.lit(run_id), F.col("media_id"), F.col("page"))
    pages = pages.select(key.alias("response_id"), F.lit(run_id).cast("long").alias("run_id"), "*")
    fetched = write_then_read(spark, pages, os.path.join(out_root, "pages"))
    lookups = rest.fetch_titles(media_ids, transport, concurrency, limit=limit)
    titles = media_titles(write_then_read(spark, lookups, os.path.join(out_root, "lookups")))
    return fetched.join(titles, "media_id", "left")
