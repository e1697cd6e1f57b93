"""Send HTTP GET requests with time and size limits, so that a response cannot stall a task or exhaust its memory."""

from __future__ import annotations

import gzip
import io
import sys
import time
import urllib.request
import zlib
from email.message import Message
from http.client import HTTPResponse
from urllib.error import HTTPError

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BODY_BYTES = 512 * 2**20
TRANSFER_TIMEOUT_SECONDS = 600.0

_CHUNK_BYTES = 2**16


class UnreadableBodyError(Exception):
    """Raised when the service responds with ``status`` but the body is corrupt or too large."""

    def __init__(self, status: int, reason: str):
        super().__init__(reason)
        self.status = status


def _read_body(response: HTTPResponse, max_bytes: int, deadline: float) -> bytes:
    """Read the raw body by ``deadline``. The socket timeout resets on every byte, so it cannot stop a slow transfer."""
    body = io.BytesIO()
    while chunk := response.read1(_CHUNK_BYTES):
        body.write(chunk)
        if body.tell() > max_bytes:
            raise ValueError(f"over {max_bytes} bytes")
        if time.monotonic() > deadline:
            raise TimeoutError("the body took too long to arrive")
    if missing_bytes := getattr(response, "length", None):
        raise ConnectionError(f"the last {missing_bytes} bytes did not arrive")
    return body.getvalue()


def _decompress_body(body: bytes, max_bytes: int) -> bytes:
    try:
        decompressed = gzip.GzipFile(fileobj=io.BytesIO(body)).read(max_bytes + 1)
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        raise ValueError("damaged gzip") from error
    if len(decompressed) > max_bytes:
        raise ValueError(f"over {max_bytes} bytes")
    return decompressed


def _text(body: bytes, headers: Message) -> str:
    """Decode the body with its declared charset, falling back to UTF-8, and strip any byte order mark."""
    try:
        text = body.decode(headers.get_content_charset("utf-8"), "replace")
    except LookupError:
        text = body.decode(errors="replace")
    return text.removeprefix("\ufeff")


def http_get(
    url: str,
    timeout: float,
    max_bytes: int = MAX_BODY_BYTES,
    transfer_seconds: float = TRANSFER_TIMEOUT_SECONDS,
) -> tuple[int, str]:
    """Fetch a URL's status and body. ``timeout`` limits each socket wait, and ``transfer_seconds`` the whole transfer.

    Raises :class:`UnreadableBodyError` if the body is corrupt or exceeds ``max_bytes`` before or after decompression.
    Raises ``OSError`` if the transfer times out or is truncated, because a retry may succeed.
    """
    deadline = time.monotonic() + transfer_seconds
    request = urllib.request.Request(url, headers={"Accept-Encoding": "gzip"})
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except HTTPError as http_error:
        response = http_error
    with response:
        status = response.status or 200
        try:
            body = _read_body(response, max_bytes, deadline)
            if response.headers.get("Content-Encoding", "").lower() == "gzip":
                body = _decompress_body(body, max_bytes)
        except ValueError as error:
            raise UnreadableBodyError(status, str(error)) from error
        return status, _text(body, response.headers)
