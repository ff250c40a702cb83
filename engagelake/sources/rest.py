"""Parallel fetch of event pages and titles from a paged REST API.

Media ids are spread over a bounded number of tasks (the concurrency limit);
each task reads its media ids' pages in order with ``mapInPandas`` and stops a
media id at its first bad, empty or short page, as a sequential reader would.
Within a task requests are spaced by a minimum interval, and rate-limit or
unavailable answers (429, 503) are retried with exponential backoff, honouring
``Retry-After``. So are timeouts and broken connections; a media id whose last row
has status 0 got no answer in the end, and its later pages are missing. Responses are returned as rows, so validation, cutoff and
decoding are the same Spark plans as for recorded pages.

The transport is pluggable: ``HttpTransport`` talks to the API with a bearer
token read from an environment variable on the executor, and
``ReplayTransport`` serves recorded responses from a folder, for tests and
backfills. Fetching is an action with side effects on the remote service, so
callers should write the result once and read it back rather than recompute.
"""

from __future__ import annotations

import http.client
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

from engagelake.sources.api_pages import JSON_CONTENT_TYPE, PAGE_SIZE

PAGE_SCHEMA = "media_id string, page int, status int, content_type string, body string, requested_at timestamp"
LOOKUP_SCHEMA = "media_id string, status int, content_type string, body string, looked_up_at timestamp"

#: The status of a request that timed out or lost its connection.
NO_ANSWER = 0
RETRY_STATUSES = (NO_ANSWER, 429, 503)


@dataclass(frozen=True)
class Response:
    status: int
    content_type: str | None
    body: str | None
    retry_after: float | None = None


class HttpTransport:
    """HTTPS client for the events and media endpoints, with timeouts.

    ``media_path`` holds ``{media_id}``. ``api_version`` is sent in ``version_header``.
    """

    def __init__(
        self,
        base_url: str,
        token_env: str,
        api_version: str | None = None,
        timeout: float = 30.0,
        version_header: str = "X-Api-Version",
        events_path: str = "/stats/events",
        media_path: str = "/medias/{media_id}.json",
    ):
        self.base_url = base_url.rstrip("/")
        self.token_env = token_env
        self.api_version = api_version
        self.timeout = timeout
        self.version_header = version_header
        self.events_path = events_path
        self.media_path = media_path

    def _get(self, url: str) -> Response:
        try:
            return self._answer(url)
        except (urllib.error.URLError, TimeoutError, ConnectionError, http.client.HTTPException):
            return Response(NO_ANSWER, None, None)

    def _answer(self, url: str) -> Response:
        headers = {"Authorization": f"Bearer {os.environ.get(self.token_env, '')}"}
        if self.api_version:
            headers[self.version_header] = self.api_version
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return Response(resp.status, resp.headers.get("Content-Type"), resp.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as err:
            retry = err.headers.get("Retry-After") if err.headers else None
            body = err.read().decode("utf-8", "replace") if err.fp else None
            ctype = err.headers.get("Content-Type") if err.headers else None
            return Response(err.code, ctype, body, float(retry) if retry and retry.isdigit() else None)

    def events_page(self, media_id: str, page: int, per_page: int) -> Response:
        q = urllib.parse.urlencode({"media_id": media_id, "page": page, "per_page": per_page})
        return self._get(f"{self.base_url}{self.events_path}?{q}")

    def media(self, media_id: str) -> Response:
        return self._get(self.base_url + self.media_path.format(media_id=urllib.parse.quote(media_id)))


class ReplayTransport:
    """Recorded responses under a folder: ``events/<media_id>/<page>.json`` and
    ``medias/<media_id>.json``, each an object with status, content_type, body.
    A page past the recording is an empty array; an unknown media id is a 404."""

    def __init__(self, root: str):
        self.root = root

    def _read(self, path: str) -> Response | None:
        if not os.path.exists(path):
            return None
        with open(path, encoding="utf-8") as f:
            rec = json.load(f)
        return Response(rec["status"], rec.get("content_type"), rec.get("body"))

    def events_page(self, media_id: str, page: int, per_page: int) -> Response:
        rec = self._read(os.path.join(self.root, "events", media_id, f"{page}.json"))
        return rec if rec is not None else Response(200, JSON_CONTENT_TYPE, "[]")

    def media(self, media_id: str) -> Response:
        rec = self._read(os.path.join(self.root, "medias", f"{media_id}.json"))
        return rec if rec is not None else Response(404, JSON_CONTENT_TYPE, '{"error": "not found"}')


@dataclass(frozen=True)
class RateLimit:
    min_interval: float = 0.1
    max_retries: int = 4
    backoff: float = 0.5
    max_backoff: float = 30.0


class _Paced:
    """Spaces requests and retries rate-limited answers."""

    def __init__(self, limit: RateLimit):
        self.limit = limit
        self.last = 0.0

    def call(self, fn: Callable[[], Response]) -> Response:
        attempt = 0
        while True:
            wait = self.last + self.limit.min_interval - time.monotonic()
            if wait > 0:
                time.sleep(wait)
            self.last = time.monotonic()
            resp = fn()
            if resp.status not in RETRY_STATUSES or attempt >= self.limit.max_retries:
                return resp
            delay = resp.retry_after if resp.retry_after is not None else min(self.limit.backoff * 2**attempt, self.limit.max_backoff)
            time.sleep(delay)
            attempt += 1


def _page_stops(resp: Response, page_size: int) -> bool:
    """True when a sequential reader stops after this page."""
    if resp.status != 200 or JSON_CONTENT_TYPE not in (resp.content_type or ""):
        return True
    try:
        events = json.loads(resp.body) if resp.body is not None else None
    except ValueError:
        return True
    return not isinstance(events, list) or len(events) < page_size


def fetch_pages(
    media_ids: DataFrame,
    transport: Callable[[], object],
    concurrency: int,
    page_size: int = PAGE_SIZE,
    limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Fetch every page of each media id, ``concurrency`` tasks at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = transport()
        paced = _Paced(limit)
        for pdf in batches:
            for media_id in pdf["media_id"]:
                page = 1
                while True:
                    at = pd.Timestamp.now(tz="UTC")
                    resp = paced.call(lambda: client.events_page(media_id, page, page_size))
                    yield pd.DataFrame(
                        {
                            "media_id": [media_id],
                            "page": [page],
                            "status": [resp.status],
                            "content_type": [resp.content_type],
                            "body": [resp.body],
                            "requested_at": [at],
                        }
                    )
                    if _page_stops(resp, page_size):
                        break
                    page += 1

    ids = media_ids.select("media_id").filter("media_id IS NOT NULL").distinct()
    return ids.repartition(concurrency).mapInPandas(run, PAGE_SCHEMA)


def fetch_titles(media_ids: DataFrame, transport: Callable[[], object], concurrency: int, limit: RateLimit = RateLimit()) -> DataFrame:
    """One media lookup per media id, in the shape of the lookup table."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = transport()
        paced = _Paced(limit)
        for pdf in batches:
            rows = []
            for media_id in pdf["media_id"]:
                at = pd.Timestamp.now(tz="UTC")
                resp = paced.call(lambda: client.media(media_id))
                rows.append((media_id, resp.status, resp.content_type, resp.body, at))
            yield pd.DataFrame(rows, columns=["media_id", "status", "content_type", "body", "looked_up_at"])

    ids = media_ids.select("media_id").filter("media_id IS NOT NULL").distinct()
    return ids.repartition(concurrency).mapInPandas(run, LOOKUP_SCHEMA)
