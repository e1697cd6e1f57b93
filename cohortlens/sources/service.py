"""Fetch one document per key from a web service and log the raw responses before parsing."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol
from urllib.parse import quote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, desc, expr

from cohortlens.execution import checkpoint
from cohortlens.operators.ranking import first_per_group, number_rows
from cohortlens.sources.commits import CommitLog
from cohortlens.sources.transport import (
    MAX_BODY_BYTES,
    TRANSFER_TIMEOUT_SECONDS,
    UnreadableBodyError,
    http_get,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``parameters`` is the URL query string, or an empty string if the request has none.
REQUEST_KEY = ["league", "endpoint", "parameters"]
RESPONSE_SCHEMA = """response_id bigint, league string, endpoint string, parameters string,
    status int, body string, error string"""
LOG_SCHEMA = """response_id bigint, league string, endpoint string, fetched_at timestamp, status int, body string,
    parameters string, error string"""

_ERROR_EXPR = "coalesce(error, CASE WHEN status IS NULL THEN 'no reply' WHEN status >= 400 THEN 'HTTP ' || status END)"

# Transient failures: no response, or a status indicating that the service is busy or temporarily unavailable.
_RETRYABLE_STATUSES = (None, 408, 429, 502, 503, 504)


class Service(Protocol):
    """Returns one ``RESPONSE_SCHEMA`` row for each distinct request, identified by its ``response_id``.

    The status is null if no response was received. Requests come in batches of ``wave_size``, or all at once if None.
    """

    wave_size: int | None

    def answer(self, requests: DataFrame) -> DataFrame: ...


def _sanitise_utf8(text: str | bytes | None) -> str | None:
    """Replace invalid UTF-8 sequences. A lone surrogate in one response would otherwise fail the whole task."""
    encoded = text.encode(errors="surrogatepass") if isinstance(text, str) else text
    return None if text is None else encoded.decode(errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Client for a live service. ``url`` is a template with ``{league}`` and ``{endpoint}`` placeholders.

    At most ``connections`` tasks run concurrently, each pausing after every request. If ``get`` raises or returns an
    invalid value, an error is recorded for that request only. Without ``get``, requests use HTTP, and each response
    body is limited by ``transfer_seconds`` and ``max_bytes``.

    A request with no response or a retryable status is retried up to ``retries`` times. The backoff starts at
    ``backoff_seconds`` and doubles on each retry. Only the final response is logged.
    """

    url: str
    timeout_seconds: float = 10.0
    pause_seconds: float = 0.2
    connections: int = 8
    wave_size: int | None = 5000
    get: Callable[[str, float], tuple[int, str]] | None = None
    retries: int = 0
    backoff_seconds: float = 1.0
    transfer_seconds: float = TRANSFER_TIMEOUT_SECONDS
    max_bytes: int = MAX_BODY_BYTES

    def answer(self, requests: DataFrame) -> DataFrame:
        partitioned = requests.select("response_id", *REQUEST_KEY).repartition(
            self.connections, "response_id"
        )
        return partitioned.mapInPandas(self._answer_batches, RESPONSE_SCHEMA)

    def _address(self, league: str, endpoint: str, parameters: str) -> str:
        url = self.url.format(league=quote(league, safe=""), endpoint=quote(endpoint))
        return f"{url}{'&' if '?' in url else '?'}{parameters}" if parameters else url

    def _attempt(self, *request: str) -> tuple[int | None, str | None, str | None]:
        get = self.get or partial(
            http_get, max_bytes=self.max_bytes, transfer_seconds=self.transfer_seconds
        )
        try:
            status, body = get(self._address(*request), self.timeout_seconds)
            if status not in range(100, 1000):
                raise ValueError(f"{status!r} is no HTTP status")
            return int(status), _sanitise_utf8(body), None
        except UnreadableBodyError as error:
            return error.status, None, f"unreadable body: {error}"
        except Exception as error:
            return None, None, _sanitise_utf8(f"{type(error).__name__}: {error}")

    def reply(
        self, league: str, endpoint: str, parameters: str = ""
    ) -> tuple[int | None, str | None, str | None]:
        """Send one request with retries and return the final status, body and error."""
        response = self._attempt(league, endpoint, parameters)
        for retry in range(self.retries):
            if response[0] not in _RETRYABLE_STATUSES:
                break
            time.sleep(self.backoff_seconds * 2**retry)
            response = self._attempt(league, endpoint, parameters)
        return response

    def _answer_batches(
        self, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for response_id, *request in batch.itertuples(index=False):
                yield pd.DataFrame([(response_id, *request, *self.reply(*request))])
                time.sleep(self.pause_seconds)


def join_responses(
    requests: DataFrame, responses: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``responses`` to ``requests`` using a shuffle hash join, with the requests as the build side.

    Spark estimates strings at 20 bytes and files at their compressed size. Without the hint, it can mistake gigabytes
    of response bodies for a small table and collect them on the driver for a broadcast join.
    """
    return requests.hint("shuffle_hash").join(responses, join_keys, how)


@dataclass(frozen=True)
class ReplayService:
    """Replays the latest logged response per league and endpoint, ignoring parameters. Unmatched requests get 404."""

    log: DataFrame
    wave_size: int | None = None

    def answer(self, requests: DataFrame) -> DataFrame:
        join_keys = ["league", "endpoint"]
        matched = self.log.join(requests, join_keys, "left_semi")
        latest = first_per_group(
            matched, join_keys, [desc("fetched_at"), desc("response_id")]
        )
        responses = latest.selectExpr(*join_keys, "status", "body", "true AS is_logged")
        return join_responses(requests, responses, join_keys, "left").selectExpr(
            "response_id",
            *REQUEST_KEY,
            "IF(is_logged, status, 404) AS status",
            "body",
            "string(NULL) AS error",
        )


def as_service(service: Service | str | Mapping[str, object] | None) -> Service:
    """Build an :class:`HttpService` from a URL template or settings mapping, or return an existing service as is."""
    if service is None:
        raise ValueError(
            "This job needs a service, such as the URL template https://host/{league}/{endpoint}."
        )
    settings = {"url": service} if isinstance(service, str) else service
    return HttpService(**settings) if isinstance(settings, Mapping) else service


def read_response_log(spark: SparkSession, store: str) -> DataFrame:
    """Read every attempt logged in ``store``. The result can be used as the ``api_responses`` table."""
    return spark.read.schema(LOG_SCHEMA).parquet(*CommitLog(spark, store).folders())


def fetch_documents(requests: DataFrame, service: Service, store: str) -> DataFrame:
    """Join ``requests`` to their latest responses, calling ``service`` only for those with no response in ``store``.

    Timeouts are logged but do not count as responses, so the next run retries them. Responses are committed per batch,
    so an interruption loses at most ``service.wave_size`` requests.
    """
    spark = requests.sparkSession
    requests = checkpoint(requests)
    commits = CommitLog(spark, store)
    existing_log = read_response_log(spark, store)
    first_id = (
        (existing_log.agg(F.max("response_id")).first()[0] or 0) + 1
        if commits.latest()
        else 1
    )
    pending = (
        requests.select(*REQUEST_KEY)
        .distinct()
        .join(existing_log.dropna(subset="status"), REQUEST_KEY, "left_anti")
    )
    pending = number_rows(pending, REQUEST_KEY, name="response_id", start=first_id)
    pending_count = pending.count()
    batch_size = service.wave_size or max(pending_count, 1)
    for start in range(first_id, first_id + pending_count, batch_size):
        responses = service.answer(
            pending.where(col("response_id").between(start, start + batch_size - 1))
        )
        log_entries = responses.withColumns(
            {"fetched_at": current_timestamp(), "error": expr(_ERROR_EXPR)}
        )
        with commits.commit() as commit:
            log_entries.select(*existing_log.columns).write.parquet(commit.folder)
    matched = read_response_log(spark, store).join(requests, REQUEST_KEY, "left_semi")
    return join_responses(
        requests,
        first_per_group(matched, REQUEST_KEY, [desc("response_id")]),
        REQUEST_KEY,
    )
