"""Fetch DataFrames of URLs from the live web or from recorded responses.

A fetcher takes a DataFrame of requests with a `url` column and preserves every row. On success it
adds the body as `content`, with its `md5` and `size_bytes`; otherwise it sets a `failure` type and
an `error` message. Bodies are decompressed and returned as bytes, never decoded as text.
"""

from __future__ import annotations

import gzip
import threading
import time
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions import responses
from serieslake.functions.content import digest_columns
from serieslake.operators.calls import call_per_row
from serieslake.operators.ranking import get_latest_per_group
from serieslake.operators.staging import CheckpointFn
from serieslake.operators.tasks import (
    repartition_evenly,
    repartition_by_row_count,
    task_count,
)
from serieslake.sources.files import read_uri

# Failure types: error status or connection failure, no recorded response, and unusable body.
HTTP_ERROR = "http_error"
NO_RESPONSE = "no_response"
BAD_BODY = "bad_body"

_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_DECODERS = {
    "identity": bytes,
    "gzip": gzip.decompress,
    "x-gzip": gzip.decompress,
    "deflate": zlib.decompress,
}
_RESPONSE_SCHEMA = "content binary, error string, encoding string, wire_bytes bigint"


class Fetcher(Protocol):
    """Interface for fetching responses for a DataFrame of requests."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add `content`, `md5`, `size_bytes`, `failure` and `error` to every request."""

    def fetch_in_order(
        self,
        requests: DataFrame,
        group_col: str,
        pos_col: str,
        checkpoint: CheckpointFn,
    ) -> DataFrame:
        """Like `fetch`, for fail-fast groups of requests ordered by the zero-based `pos_col`.

        Rows after a group's first failure may be fetched, marked as failed or omitted.
        """


class _Response(NamedTuple):
    content: bytes | None = None
    error: str | None = None
    encoding: str | None = None
    wire_bytes: int | None = None


@dataclass(frozen=True)
class LiveFetcher:
    """Sends GET requests from the executors and retries transient failures.

    Requests compression and decodes each body according to its Content-Encoding header. The added
    `encoding` and `wire_bytes` columns describe the body as received. A corrupt body is a failure.

    Each task sends about `requests_per_task` requests, unless `tasks` sets a fixed task count.
    Requests are partitioned by URL rather than host to avoid skew, since a few hosts serve most of
    them. `host_rate` limits the requests per second to each host across all tasks. Non-HTTP
    schemes, such as `file` or `s3`, are read as static sites: a directory resolves to its
    `index.html`. Requests are counted eagerly and every action on the result fetches again, so
    stage both the input and the output.
    """

    user_agent: str = "serieslake/0.1"
    timeout_seconds: float = 60
    attempts: int = 3
    first_pause_seconds: float = 1
    tasks: int | None = None
    requests_per_task: int = 2000
    threads_per_task: int = 4
    host_rate: float | None = None
    opener: Callable = urlopen

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add `content`, `md5`, `size_bytes`, `failure` and `error` to every request."""
        rate_limiter = self._pacer(requests)
        partitioned = self._deal(requests, requests.columns)
        responses_df = call_per_row(
            partitioned,
            lambda url: self._answer(url, rate_limiter),
            ["url"],
            _RESPONSE_SCHEMA,
            self.threads_per_task,
        )
        return _with_outcome(responses_df)

    def fetch_in_order(
        self,
        requests: DataFrame,
        group_col: str,
        pos_col: str,
        checkpoint: CheckpointFn,
    ) -> DataFrame:
        """Send a group's requests one after another, and no more of them after a failure.

        A large group is cut into stretches of `requests_per_task`. These go out in waves of 1, 2,
        4 and so on, so many tasks serve a group that has proved healthy and none one that failed.
        """
        rate_limiter = self._pacer(requests)
        failed_chunks = set()

        def fetch_unless_failed(url: str | None, *chunk_key: object) -> _Response:
            if chunk_key in failed_chunks:
                return _Response(error="Not requested after an earlier failure")
            response = self._answer(url, rate_limiter)
            if response.error:
                failed_chunks.add(chunk_key)
            return response

        round_results = []
        pending = requests.withColumn(
            "_stretch", F.floor(F.col(pos_col) / self.requests_per_task)
        )
        num_chunks = (pending.agg(F.max("_stretch")).first()[0] or 0) + 1
        for round_size in (
            1 << round_index for round_index in range(num_chunks.bit_length())
        ):
            round_df = pending.filter(
                F.col("_stretch").between(round_size - 1, 2 * round_size - 2)
            )
            round_df = self._deal(
                round_df, [group_col, "_stretch"]
            ).sortWithinPartitions(group_col, pos_col)
            input_cols = ["url", group_col, "_stretch"]
            round_results.append(
                checkpoint(
                    call_per_row(
                        round_df,
                        fetch_unless_failed,
                        input_cols,
                        _RESPONSE_SCHEMA,
                        threads=1,
                    )
                )
            )
            pending = pending.join(
                round_results[-1].filter(F.isnotnull("error")), group_col, "left_anti"
            )
        return _with_outcome(
            reduce(DataFrame.unionByName, round_results).drop("_stretch")
        )

    def _deal(self, requests: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        if self.tasks:
            return repartition_evenly(requests, partition_cols, self.tasks)
        return repartition_by_row_count(
            requests, partition_cols, self.requests_per_task, requests.count()
        )

    def _pacer(self, requests: DataFrame) -> _RateLimiter:
        concurrent_tasks = min(
            filter(None, [self.tasks, task_count(requests.sparkSession)])
        )
        return _RateLimiter(concurrent_tasks / self.host_rate if self.host_rate else 0)

    def _answer(self, url: str | None, rate_limiter: _RateLimiter) -> _Response:
        encoded_url = quote(url or "", safe=_URL_SAFE_CHARS)
        try:
            if encoded_url.lower().startswith(("http:", "https:")):
                return self._get_with_retries(encoded_url, rate_limiter)
            body = read_uri(
                f"{encoded_url}index.html" if encoded_url.endswith("/") else encoded_url
            )
            return _decode_body(body, "identity")
        except (OSError, HTTPException, ValueError) as error:
            return _Response(error=f"{type(error).__name__}: {error}")

    def _get_with_retries(self, url: str, rate_limiter: _RateLimiter) -> _Response:
        for attempt in range(self.attempts - 1):
            try:
                if not (response := self._get(url, rate_limiter)).error:
                    return response
            except (OSError, HTTPException) as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code not in _RETRYABLE_STATUSES
                ):
                    raise
            time.sleep(self.first_pause_seconds * 2**attempt)
        return self._get(url, rate_limiter)

    def _get(self, url: str, rate_limiter: _RateLimiter) -> _Response:
        headers = {"User-Agent": self.user_agent, "Accept-Encoding": "gzip, deflate"}
        request = Request(url, headers=headers)
        rate_limiter.wait(request.host)
        with self.opener(request, timeout=self.timeout_seconds) as response:
            encoding = response.headers.get("Content-Encoding") or "identity"
            return _decode_body(response.read(), encoding.strip().lower())


class _RateLimiter:
    """Enforces a minimum interval between a task's requests to the same host."""

    def __init__(self, interval_seconds: float):
        self._seconds = interval_seconds
        self._turns: dict[str, float] = {}
        self._lock = threading.Lock()

    def __reduce__(self) -> tuple:
        return _RateLimiter, (self._seconds,)

    def wait(self, host: str) -> None:
        with self._lock:
            now = time.monotonic()
            scheduled_at = max(now, self._turns.get(host, now))
            self._turns[host] = scheduled_at + self._seconds
        time.sleep(scheduled_at - now)


def _decode_body(body: bytes, encoding: str) -> _Response:
    content = body
    try:
        for codec in map(str.strip, reversed(encoding.split(","))):
            if codec not in _DECODERS or not (content or codec == "identity"):
                raise ValueError("it is empty or its encoding is unknown")
            content = _DECODERS[codec](content)
    except (OSError, EOFError, ValueError, zlib.error) as error:
        return _Response(
            None, f"The {encoding} body cannot be decoded: {error}", encoding, len(body)
        )
    return _Response(content, None, encoding, len(body))


def _with_outcome(responses_df: DataFrame) -> DataFrame:
    failure = F.when(F.col("error").isNotNull(), HTTP_ERROR)
    return responses_df.select("*", *digest_columns(), failure.alias("failure"))


@dataclass(frozen=True)
class RecordedFetcher:
    """Joins each request to its latest recorded response on the `match_on` columns."""

    recordings: DataFrame
    payload: str
    match_on: Sequence[str] = ("site_id", "url")

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add `content`, `md5`, `size_bytes`, `failure` and `error` to every request."""
        content = F.when(responses.is_successful(), F.col(self.payload).cast("binary"))
        # Compute digests before the shuffle, so bodies are pruned if the caller only needs digests.
        recorded = self.recordings.select(
            *self.match_on, *responses.FETCH_ORDER, "status", content.alias("content")
        ).select("*", *digest_columns())
        latest = get_latest_per_group(recorded, self.match_on, responses.FETCH_ORDER)
        failure = (
            F.when(F.col("fetch_id").isNull(), NO_RESPONSE)
            .when(~responses.is_successful(), HTTP_ERROR)
            .when(F.col("size_bytes").isNull(), BAD_BODY)
        )
        status_suffix = F.coalesce(
            F.concat(F.lit(", status "), F.col("status").cast("string")), F.lit("")
        )
        return (
            requests.join(latest, list(self.match_on), "left")
            .withColumns(
                {"failure": failure, "error": F.concat(failure, status_suffix)}
            )
            .drop("status", *responses.FETCH_ORDER)
        )

    def fetch_in_order(
        self,
        requests: DataFrame,
        group_col: str,
        pos_col: str,
        checkpoint: CheckpointFn,
    ) -> DataFrame:
        """Delegate to `fetch`, since looking up recorded responses puts no load on a server."""
        return self.fetch(requests)


class WebSources(NamedTuple):
    """The fetchers that ingestion jobs use for directory listings, files and API responses."""

    listings: Fetcher
    files: Fetcher
    api: Fetcher

    @classmethod
    def live(cls, fetcher: LiveFetcher) -> WebSources:
        """Create sources that fetch from the live web."""
        return cls(fetcher, fetcher, fetcher)

    @classmethod
    def recorded(
        cls,
        listing_pages: DataFrame,
        file_downloads: DataFrame,
        api_responses: DataFrame,
        by_day: bool = False,
    ) -> WebSources:
        """Create sources that replay recorded responses. `by_day` adds `run_date` to the join key."""

        def build_fetcher(
            recordings: DataFrame, payload_col: str, *join_keys: str
        ) -> RecordedFetcher:
            if not by_day:
                return RecordedFetcher(recordings, payload_col, join_keys)
            with_run_date = recordings.withColumn("run_date", F.to_date("fetched_at"))
            return RecordedFetcher(with_run_date, payload_col, (*join_keys, "run_date"))

        return cls(
            build_fetcher(listing_pages, "html", "site_id", "url"),
            build_fetcher(file_downloads, "content", "site_id", "url"),
            build_fetcher(api_responses, "body", "site_id"),
        )
