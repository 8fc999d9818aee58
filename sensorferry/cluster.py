"""HTTP client for a search cluster. It holds no socket, so it can be serialized to executors."""

import base64
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException

from sensorferry.errors import ClusterError

# HTTP statuses that indicate a transient failure in the cluster or a proxy in front of it.
RETRYABLE_STATUSES = {429, 502, 503, 504}

Transport = Callable[[urllib.request.Request, float], tuple[int, str]]


def over_http(request: urllib.request.Request, timeout: float) -> tuple[int, str]:
    """Send a request and return the response status and body."""
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class Cluster:
    """A cluster's URL, credentials, timeout and retry settings. Durations are in seconds.

    At most ``connections`` tasks send requests concurrently, regardless of Spark's core count.
    """

    url: str
    username: str | None = None
    password: str = field(default="", repr=False)
    connections: int = 256
    timeout: float = 120.0
    retries: int = 5
    first_pause: float = 0.5
    transport: Transport = over_http

    def attempts(self) -> Iterator[int]:
        """Yield attempt numbers, applying exponential backoff with jitter before each retry."""
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(
                    self.first_pause * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
                )
            yield attempt

    def call(
        self,
        method: str,
        path: str,
        body: str = "",
        content_type: str = "application/json",
    ) -> str:
        """Return the body of a successful response, retrying on overload and connection errors."""
        url = self.url.rstrip("/") + path
        headers = {"Content-Type": content_type}
        request = urllib.request.Request(
            url, body.encode() or None, headers, method=method
        )
        if self.username is not None:
            credentials = base64.b64encode(
                f"{self.username}:{self.password}".encode()
            ).decode()
            request.add_unredirected_header("Authorization", f"Basic {credentials}")
        for _ in self.attempts():
            try:
                status, response_body = self.transport(request, self.timeout)
            except (OSError, HTTPException) as error:
                last_error = repr(error)
                continue
            if status < 300:
                return response_body
            last_error = f"{status} {response_body}"
            if status not in RETRYABLE_STATUSES:
                break
        raise ClusterError(f"{method} {path} failed: {last_error}")
