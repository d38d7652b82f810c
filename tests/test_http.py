"""The standard-library HTTP helpers, with urlopen replaced in-process (no network)."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request

from pacekeeper.sources import api


class FakeResponse(io.BytesIO):
    def __init__(self, status, body):
        super().__init__(body.encode("utf-8"))
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_get_returns_status_and_body_and_sends_header(monkeypatch):
    seen = {}

    def urlopen(req, timeout):
        seen["auth"] = req.get_header("Authorization")
        seen["method"] = req.get_method()
        return FakeResponse(200, '[{"id":1}]')

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    # a made-up token for the test
    assert api.http_get("https://api.example.test/x", {"Authorization": "Bearer made-up"}) == (200, '[{"id":1}]')
    assert seen == {"auth": "Bearer made-up", "method": "GET"}


def test_http_errors_and_network_failures_become_statuses(monkeypatch):
    def throttled(req, timeout):
        raise urllib.error.HTTPError(req.full_url, 429, "Too Many", {}, io.BytesIO(b'{"message":"Rate Limit"}'))

    monkeypatch.setattr(urllib.request, "urlopen", throttled)
    assert api.http_get("https://api.example.test/x", {}) == (429, '{"message":"Rate Limit"}')

    def unreachable(req, timeout):
        raise urllib.error.URLError("no route")

    monkeypatch.setattr(urllib.request, "urlopen", unreachable)
    status, body = api.http_get("https://api.example.test/x", {})
    assert (status, body) == (api.NETWORK_ERROR, "") and api.RetryPolicy.retryable(status)


def test_post_sends_json(monkeypatch):
    seen = {}

    def urlopen(req, timeout):
        seen["body"] = json.loads(req.data.decode("utf-8"))
        seen["type"] = req.get_header("Content-type")
        return FakeResponse(200, '{"access_token":"made-up"}')

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert api.http_post_json("https://auth.example.test/token", {"grant_type": "refresh_token"})[0] == 200
    assert seen == {"body": {"grant_type": "refresh_token"}, "type": "application/json"}


def test_backoff_grows_and_is_capped():
    p = api.RetryPolicy(base_delay_s=1, max_delay_s=10)
    assert [p.delay(i) for i in range(6)] == [1, 2, 4, 8, 10, 10]
    assert not p.retryable(401) and not p.retryable(404) and p.retryable(429) and p.retryable(503)
