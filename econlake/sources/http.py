"""HTTP client for all network access. Jobs accept a `Transport` so that they can run offline."""

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping

TIMEOUT_SECONDS = 30
TOO_MANY_REQUESTS = 429

Response = tuple[int | None, str | None]
Transport = Callable[..., Response]


def send(
    url: str, data: bytes | None = None, headers: Mapping[str, str] | None = None
) -> Response:
    """GET the URL, or POST `data` to it. Return the status and body, both None if there is no response.

    URLs may come from upstream data, so only the HTTP and HTTPS schemes are allowed. Headers
    may contain an API key, so they are not forwarded on redirects.
    """
    try:
        if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
            return None, None
        request = urllib.request.Request(url, data)
        for name, value in (headers or {}).items():
            request.add_unredirected_header(name, value)
        try:
            response = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
    except (OSError, ValueError, LookupError, http.client.HTTPException):
        return None, None


def is_transient_error(status: int | None) -> bool:
    """Return whether the failure is retryable: no response, rate limiting (429) or a server error (5xx)."""
    return status is None or status == TOO_MANY_REQUESTS or status >= 500
