"""Tests for HTTP response handling, using a fake socket instead of a network connection."""

import gzip
import io
import time
import urllib.request
from http.client import HTTPResponse
from itertools import chain, repeat
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from cohortlens.plans.service.queries import api_box_score_job
from cohortlens.sources.release import get_latest_release
from cohortlens.sources.service import HttpService

GZIP_HEADER = "Content-Encoding: gzip"


class FakeSocketStream(io.RawIOBase):
    def __init__(self, packets):
        self._packets = packets

    def readable(self):
        return True

    def readinto(self, buffer):
        packet = next(self._packets, b"")
        buffer[: len(packet)] = packet
        return len(packet)


@pytest.fixture
def reply_to(monkeypatch):
    def fetch_response(packets, *headers, status=200, **service_options):
        def fake_urlopen(request, timeout):
            header_bytes = "\r\n".join(
                [f"HTTP/1.1 {status} Any", *headers, "", ""]
            ).encode()
            socket_file = io.BufferedReader(
                FakeSocketStream(chain([header_bytes], packets))
            )
            response = HTTPResponse(SimpleNamespace(makefile=lambda mode: socket_file))
            response.begin()
            if status >= 400:
                raise HTTPError(
                    request.full_url, status, "Any", response.headers, response
                )
            return response

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return HttpService("https://host.invalid/{endpoint}", **service_options).reply(
            "north", "teams"
        )

    return fetch_response


@pytest.mark.parametrize(
    ("packets", "headers"),
    [
        ([b"Z\xc3", b"\xbcrich"], ["Content-Length: 7"]),
        ([b"2\r\nZ\xc3\r\n5\r\n\xbcrich\r\n0\r\n\r\n"], ["Transfer-Encoding: chunked"]),
        (["Zürich".encode("utf-8-sig")], []),
        (
            ["Zürich".encode("latin-1")],
            ["Content-Type: application/json; charset=ISO-8859-1"],
        ),
        (["Zürich".encode()], ["Content-Type: application/json; charset=unheard-of"]),
        (
            [gzip.compress("Zürich".encode("utf-16"))],
            [GZIP_HEADER, "Content-Type: text/plain; charset=utf-16"],
        ),
    ],
)
def test_body_decodes_consistently_across_encodings(reply_to, packets, headers):
    assert reply_to(packets, *headers) == (200, "Zürich", None)
    assert reply_to(packets, *headers, status=500) == (500, "Zürich", None)


def test_oversized_or_corrupt_body_returns_status_and_error(reply_to):
    oversized_response = (200, None, "unreadable body: over 1000 bytes")
    assert reply_to([b"x" * 1000], max_bytes=1000) == (200, "x" * 1000, None)
    assert reply_to(repeat(b"x" * 100), max_bytes=1000) == oversized_response
    assert (
        reply_to([gzip.compress(b"x" * 1001)], GZIP_HEADER, max_bytes=1000)
        == oversized_response
    )
    for corrupt_body in (b"{}", gzip.compress(b"{}")[:-9]):
        assert reply_to([corrupt_body], GZIP_HEADER, status=404) == (
            404,
            None,
            "unreadable body: damaged gzip",
        )


def test_timed_out_or_truncated_body_returns_no_status(reply_to):
    timeout_response = reply_to(repeat(b" "), transfer_seconds=0.05)
    assert timeout_response == (
        None,
        None,
        "TimeoutError: the body took too long to arrive",
    )
    assert reply_to([b"{}"], "Content-Length: 9") == (
        None,
        None,
        "ConnectionError: the last 7 bytes did not arrive",
    )
    assert reply_to([b"9\r\n{}"], "Transfer-Encoding: chunked")[:2] == (None, None)


@pytest.mark.parametrize(
    ("retries", "statuses", "final", "waits"),
    [
        (0, [503], 503, []),
        (5, [429, None, 503, 200], 200, [3, 6, 12]),
        (2, [503] * 3, 503, [3, 6]),
        (5, [404], 404, []),
    ],
)
def test_retries_only_transient_failures_with_exponential_backoff(
    monkeypatch, retries, statuses, final, waits
):
    sleep_calls, status_iter = [], iter(statuses)
    monkeypatch.setattr(time, "sleep", sleep_calls.append)
    service = HttpService(
        "{endpoint}",
        get=lambda *_: (next(status_iter), ""),
        retries=retries,
        backoff_seconds=3,
    )
    assert (service.reply("north", "teams")[0], sleep_calls, list(status_iter)) == (
        final,
        waits,
        [],
    )


def test_job_reports_oversized_response_and_continues(spark, tmp_path):
    (tmp_path / "games.csv").write_text("match_id\n1\n2\n")
    (tmp_path / "summary?event=1").write_text(
        '{"teams": [{"name": "Otters", "players": [{"id": "7"}]}]}'
    )
    (tmp_path / "summary?event=2").write_text('{"teams": []}' + " " * 100)
    config = {
        "url": f"{tmp_path.as_uri()}/{{endpoint}}",
        "pause_seconds": 0,
        "max_bytes": 100,
        "connections": 1,
    }
    box_scores_df = api_box_score_job(
        spark, {"games": tmp_path / "games.csv"}, f"{tmp_path}/out", service=config
    )
    assert [row.player_id for row in box_scores_df.collect()] == ["7"]
    failures = (
        get_latest_release(spark, f"{tmp_path}/out").read("failed_requests").collect()
    )
    assert [(row.match_id, row.status, row.error) for row in failures] == [
        ("2", 200, "unreadable body: over 100 bytes")
    ]
