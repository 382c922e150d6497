"""A transport for a live measurement API, for ``fetch_with_transport``.

One call fetches one page of ``/sensors/<id>/measurements/<interval>`` with
the request's parameter, bounds (whole-second UTC text), page number and
limit, and returns the decoded JSON page.  A non-200 answer raises, which
marks that request failed without stopping the others.  Each task pauses
between calls to respect the service's rate limit.  Only the standard
library is used; the API key travels inside the pickled transport, never in
a column or a query plan.
"""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request

#: Seconds to wait between two calls of one task.
PAUSE_SECONDS = 0.3
TIMEOUT_SECONDS = 60


class HttpTransport:
    def __init__(self, base_url: str, api_key: str | None = None, timeout: float = TIMEOUT_SECONDS,
                 pause_seconds: float = PAUSE_SECONDS, opener=None):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.timeout = timeout
        self.pause_seconds = pause_seconds
        self.opener = opener
        self._last = 0.0

    def url(self, sensor_id: str, interval: str, page: int, params: dict) -> str:
        query = {k: v for k, v in {"parameter": params.get("parameter"),
                                   "datetime_from": params.get("datetime_from"),
                                   "datetime_to": params.get("datetime_to"),
                                   "limit": params.get("limit"), "page": page}.items() if v is not None}
        path = f"{self.base_url}/sensors/{urllib.parse.quote(str(sensor_id))}/measurements/{interval}"
        return f"{path}?{urllib.parse.urlencode(query)}"

    def __call__(self, sensor_id: str, interval: str, page: int, params: dict) -> dict:
        wait = self._last + self.pause_seconds - time.monotonic()
        if wait > 0:
            time.sleep(wait)
        headers = {"accept": "application/json"}
        if self.api_key:
            headers["X-API-Key"] = self.api_key
        request = urllib.request.Request(self.url(sensor_id, interval, page, params), headers=headers)
        opener = self.opener or urllib.request.urlopen
        try:
            with opener(request, timeout=self.timeout) as response:
                status = getattr(response, "status", 200)
                body = response.read()
        finally:
            self._last = time.monotonic()
        if status != 200:
            raise RuntimeError(f"measurement service answered {status}")
        return json.loads(body)
