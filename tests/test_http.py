"""The HTTP transport against a made-up opener (no network, no server)."""

from __future__ import annotations

import io
import json

import pytest

from hazeline.sources import paged
from hazeline.sources.http import HttpTransport


class FakeResponse(io.BytesIO):
    def __init__(self, status, payload):
        super().__init__(json.dumps(payload).encode())
        self.status = status


class FakeOpener:
    """Made up for the test: answers two full pages, then a short one."""

    def __init__(self):
        self.calls = []

    def __call__(self, request, timeout):
        self.calls.append((request.full_url, dict(request.header_items())))
        page = len(self.calls)
        if "sensors/bad" in request.full_url:
            return FakeResponse(500, {})
        n = 2 if page < 3 else 1
        return FakeResponse(200, {"meta": {"limit": 2}, "results": [{"value": 1.0}] * n})


def test_url_headers_and_paging(spark):
    opener = FakeOpener()
    transport = HttpTransport("https://api.example.test/v3", api_key="made-up-key", pause_seconds=0, opener=opener)
    page = transport("42", "hourly", 1, {"parameter": "pm25", "datetime_from": "2024-01-01T00:00:00Z",
                                         "datetime_to": None, "limit": 2})
    url, headers = opener.calls[0]
    assert url.startswith("https://api.example.test/v3/sensors/42/measurements/hourly?")
    assert "datetime_from=2024-01-01T00%3A00%3A00Z" in url and "datetime_to" not in url and "page=1" in url
    assert headers.get("X-api-key") == "made-up-key"
    assert len(page["results"]) == 2
    with pytest.raises(RuntimeError):
        transport("bad", "hourly", 1, {"limit": 2})


def test_transport_inside_a_fetch(spark):
    req = spark.createDataFrame([(1, "42", "hourly", None, None, None)],
                                "request_id long, sensor_id string, interval string, parameter string, "
                                "datetime_from timestamp, datetime_to timestamp")
    fetched = paged.fetch_with_transport(req, HttpTransport("https://api.example.test/v3", pause_seconds=0,
                                                            opener=FakeOpener()), page_size=2)
    row = fetched.status.first()
    assert (row.pages, row.records, row.status) == (3, 5, "ok")
