"""HTTP calls made from executors, one client per task.

A transport is any callable ``url -> (status_code | None, error | None)``; jobs
take one as a parameter so tests and replays can inject their own. A failed
call says nothing about the next: every URL is called. Calls may repeat when a
task is retried; the results are keyed by message so a retried batch overwrites
its earlier output.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable

Transport = Callable[[str], tuple]


class HttpClient:
    def __init__(self, timeout: float = 5.0, method: str = "GET", body: bytes | None = None,
                 headers: dict | None = None):
        self.timeout, self.method, self.body, self.headers = timeout, method, body, headers or {}

    def __call__(self, url: str) -> tuple:
        if not url:
            return None, "no url"
        req = urllib.request.Request(url, data=self.body, method=self.method, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return int(resp.status), None
        except urllib.error.HTTPError as e:
            return int(e.code), None
        except (urllib.error.URLError, OSError, ValueError) as e:
            return None, f"{type(e).__name__}: {e}"

    def fetch(self, url: str, body: bytes | None = None) -> tuple[int | None, str]:
        """Send the request, with ``body`` if given, and return ``(status, reply text)``; an error status keeps its body,
        a connection failure gives ``(None, error text)``."""
        req = urllib.request.Request(url, data=self.body if body is None else body, method=self.method, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return int(resp.status), resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return int(e.code), e.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError, ValueError) as e:
            return None, json.dumps({"error": f"{type(e).__name__}: {e}"})


def default_transport_factory(timeout: float = 5.0) -> Callable[[], Transport]:
    return lambda: HttpClient(timeout=timeout)
