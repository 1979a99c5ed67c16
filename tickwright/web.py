"""HTTP requests with a timeout and retries, shared by the price service and the search index."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

_TRANSIENT_STATUSES = frozenset({None, 408, 429, 500, 502, 503, 504})


class HttpResponse(NamedTuple):
    """An HTTP status code and body; both are None if no response was received."""

    status: int | None
    body: str | None


Transport = Callable[[urllib.request.Request, float], HttpResponse]


def network_transport(request: urllib.request.Request, timeout: float) -> HttpResponse:
    """Send one request over the network."""
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return HttpResponse(
                response.status, response.read().decode(errors="replace")
            )
    except urllib.error.HTTPError as error:
        with error:
            return HttpResponse(error.code, error.read().decode(errors="replace"))


@dataclass(frozen=True)
class HttpClient:
    """A serializable HTTP client that can be sent to executors. Pass credentials in `headers`."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0
    attempts: int = 3
    first_pause_seconds: float = 1.0
    transport: Transport = network_transport

    def send(
        self,
        method: str,
        url: str,
        body: bytes | None = None,
        content_type: str = "application/json",
    ) -> HttpResponse:
        """Send a request, retrying on transient failures, and return the last response."""
        headers = (
            {**self.headers, "Content-Type": content_type}
            if body
            else dict(self.headers)
        )
        request = urllib.request.Request(url, body, headers, method=method)
        response = HttpResponse(None, None)
        for attempt in range(self.attempts):
            self.pause_before(attempt)
            try:
                response = self.transport(request, self.timeout_seconds)
            except (OSError, http.client.HTTPException):
                response = HttpResponse(None, None)
            if response.status not in _TRANSIENT_STATUSES:
                break
        return response

    def pause_before(self, attempt: int) -> None:
        """Sleep before a retry using exponential backoff; attempt 0 has no delay."""
        if attempt:
            time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
