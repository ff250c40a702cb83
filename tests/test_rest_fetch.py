"""The parallel paged fetch against a made-up in-memory API."""

from __future__ import annotations

import io
import json
import urllib.request

from engagelake.sources.rest import NO_ANSWER, HttpTransport, RateLimit, Response, _Paced, fetch_pages, fetch_titles


def test_fetch_follows_pages_and_retries(spark):
    class FakeApi:
        """Made-up responses: 'full' has one full page then a short one; 'busy'
        answers 429 once before its page; 'broken' answers HTML."""

        calls: dict = {}

        def events_page(self, media_id, page, per_page):
            key = (media_id, page)
            FakeApi.calls[key] = FakeApi.calls.get(key, 0) + 1
            if media_id == "full":
                n = per_page if page == 1 else 1
                return Response(200, "application/json", json.dumps([{"event_key": f"{page}-{i}"} for i in range(n)]))
            if media_id == "busy":
                if FakeApi.calls[key] == 1:
                    return Response(429, "application/json", '{"error": "slow down"}', retry_after=0.0)
                return Response(200, "application/json", "[]")
            return Response(200, "text/html", "<html></html>")

        def media(self, media_id):
            return Response(200, "application/json", json.dumps({"name": media_id.upper()}))

    ids = spark.createDataFrame([("full",), ("busy",), ("broken",), (None,)], "media_id string")
    fast = RateLimit(min_interval=0.0, max_retries=2, backoff=0.0)
    pages = fetch_pages(ids, FakeApi, concurrency=2, page_size=3, limit=fast).collect()
    got = sorted((r.media_id, r.page, r.status) for r in pages)
    assert got == [("broken", 1, 200), ("busy", 1, 200), ("full", 1, 200), ("full", 2, 200)]
    titles = {r.media_id: r.body for r in fetch_titles(ids, FakeApi, concurrency=2, limit=fast).collect()}
    assert json.loads(titles["busy"]) == {"name": "BUSY"}


def test_timeouts_are_retried_and_then_reported(monkeypatch):
    asked = []

    class Answer(io.BytesIO):
        status, headers = 200, {"Content-Type": "application/json"}

    def urlopen(request, timeout):
        asked.append(request)
        if "slow" in request.full_url or len(asked) == 1:
            raise TimeoutError
        return Answer(b"[]")

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    api = HttpTransport("https://api.example.com", "NO_TOKEN", "v2", version_header="X-Version", events_path="/events", media_path="/m/{media_id}")
    paced = _Paced(RateLimit(min_interval=0.0, max_retries=2, backoff=0.0))
    assert paced.call(lambda: api.events_page("a", 1, 100)) == Response(200, "application/json", "[]")
    assert asked[-1].full_url == "https://api.example.com/events?media_id=a&page=1&per_page=100"
    assert asked[-1].get_header("X-version") == "v2"
    assert paced.call(lambda: api.media("slow one")).status == NO_ANSWER
    assert [x.full_url for x in asked[2:]] == ["https://api.example.com/m/slow%20one"] * 3
