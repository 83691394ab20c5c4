"""Tests that fetchers return a body or an error for every request. No network access is used."""

import gzip
import io
import time
import zlib
from collections import Counter
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

from pyspark.sql import functions as F

from serieslake.operators.staging import staging_area
from serieslake.sources.web import LiveFetcher, RecordedFetcher
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_input_df, march_timestamp


def fetch(spark, fetcher, urls):
    requests_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return {row.url: row for row in fetcher.fetch(requests_df).collect()}


def make_fake_urlopen():
    """Return a fake `urlopen` that takes each attempt's status from the URL's last segment."""
    attempts = Counter()

    def fake_urlopen(request, timeout):
        url = request.full_url
        status = url.rpartition("/")[2].split(",")[attempts[url]]
        attempts[url] += 1
        if status == "down":
            raise URLError("no route")
        if status != "200":
            raise HTTPError(url, int(status), "refused", None, None)
        body = f"{url} {request.get_header('User-agent')} {timeout}".encode()
        return addinfourl(io.BytesIO(body), {}, url)

    return fake_urlopen


def test_requests_send_user_agent_and_do_not_double_encode_urls(spark):
    fetcher = LiveFetcher(
        "team/1.0", timeout_seconds=7, tasks=1, opener=make_fake_urlopen()
    )
    (response,) = fetch(spark, fetcher, ["https://files.example/é 50%25/200"]).values()
    assert response.content == b"https://files.example/%C3%A9%2050%25/200 team/1.0 7"
    assert (response.size_bytes, response.failure, response.error) == (
        len(response.content),
        None,
        None,
    )


def test_retries_only_transient_errors_and_isolates_failures(spark):
    expected_errors = {
        "http://a.example/200": None,
        "http://a.example/503,down,200": None,
        "http://a.example/404,200": "HTTPError: HTTP Error 404: refused",
        "http://a.example/500,429,502,200": "HTTPError: HTTP Error 502: refused",
    }
    fetcher = LiveFetcher(first_pause_seconds=0, tasks=1, opener=make_fake_urlopen())
    responses = fetch(spark, fetcher, expected_errors)
    assert {
        url: response.error for url, response in responses.items()
    } == expected_errors
    assert all(
        (response.content is None) == bool(response.error)
        for response in responses.values()
    )


def test_decodes_body_by_content_encoding_or_reports_error(spark):
    compressed = gzip.compress(b"\xff padded    ")
    cases = {
        "gzip": ("GZIP", compressed, b"\xff padded    "),
        "deflate": ("deflate", zlib.compress(b""), b""),
        "twice": ("gzip, deflate", zlib.compress(compressed), b"\xff padded    "),
        "archive.gz": (None, compressed, compressed),
        "cut": ("gzip", compressed[:-9], None),
        "hollow": ("gzip", b"", None),
        "unknown": ("br", b"?", None),
    }

    def fake_urlopen(request, timeout):
        assert request.get_header("Accept-encoding") == "gzip, deflate"
        encoding, body, _ = cases[request.selector[1:]]
        return addinfourl(
            io.BytesIO(body), {"Content-Encoding": encoding}, request.full_url
        )

    fetcher = LiveFetcher(first_pause_seconds=0, tasks=1, opener=fake_urlopen)
    responses = fetch(spark, fetcher, [f"http://a.example/{name}" for name in cases])
    for name, (_, body, expected_content) in cases.items():
        response = responses[f"http://a.example/{name}"]
        assert (response.content, response.wire_bytes) == (expected_content, len(body))
        assert (response.error is None) == (expected_content is not None)


def test_partition_count_scales_with_request_count(spark):
    requests_df = spark.range(1000).select(F.col("id").cast("string").alias("url"))
    assert (
        LiveFetcher(requests_per_task=2).fetch(requests_df).rdd.getNumPartitions()
        == 500
    )


def test_requests_respect_per_host_rate_limit(spark):
    def respond_with_timestamp(request, timeout):
        return addinfourl(io.BytesIO(str(time.time()).encode()), {}, request.full_url)

    fetcher = LiveFetcher(tasks=1, host_rate=20, opener=respond_with_timestamp)
    responses = fetch(spark, fetcher, [f"http://a.example/{i}" for i in range(11)])
    timestamps = [float(response.content) for response in responses.values()]
    assert max(timestamps) - min(timestamps) > 0.4


def test_skips_remaining_requests_in_group_after_failure(spark, tmp_path):
    def fake_urlopen(request, timeout):
        (tmp_path / request.selector[1:]).touch()
        if request.selector == "/0-1":
            raise HTTPError(request.full_url, 404, "refused", None, None)
        return addinfourl(io.BytesIO(b"x"), {}, request.full_url)

    rows = [
        (site, pos, f"http://a.example/{site}-{pos}")
        for site in (0, 1)
        for pos in range(10)
    ]
    requests_df = spark.createDataFrame(rows, "site int, pos int, url string")
    fetcher = LiveFetcher(tasks=2, requests_per_task=3, opener=fake_urlopen)
    with staging_area(spark, "waves") as materialize:
        successful_df = fetcher.fetch_in_order(
            requests_df, "site", "pos", materialize
        ).filter("error is null")
        assert_rows_equal(
            successful_df.select("site", "pos"),
            [(0, 0), *((1, pos) for pos in range(10))],
        )
    assert sorted(path.name for path in tmp_path.glob("0-*")) == ["0-0", "0-1"]


def test_reads_local_directory_as_static_site(spark, tmp_path):
    (tmp_path / "site").mkdir()
    for name, content in {
        "site/index.html": b"page",
        "site/empty": b"",
        "outside": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    base_url = f"{tmp_path.as_uri()}/site/"
    expected = {
        base_url: b"page",
        f"{base_url}empty": b"",
        f"{base_url}absent": None,
        "no address": None,
    }
    expected |= {f"{base_url}..%2Foutside": None, None: None}
    responses = fetch(spark, LiveFetcher(tasks=1), expected)
    assert {url: response.content for url, response in responses.items()} == expected


def test_replays_latest_recorded_response_even_if_it_failed(spark):
    recordings = [
        (9, 1, "late", march_timestamp(3), 200, b"older, though it arrived last"),
        (1, 1, "late", march_timestamp(4), 200, b"newer"),
        (2, 1, "tie", march_timestamp(4), 200, b"good"),
        (3, 1, "tie", march_timestamp(4), 503, b"error page"),
        (4, 1, "hollow", march_timestamp(4), 200, None),
        (5, 2, "other site", march_timestamp(4), 200, b"x"),
    ]
    urls = ["late", "tie", "hollow", "other site"]
    requests_df = spark.createDataFrame(
        [(1, url) for url in urls], "site_id bigint, url string"
    )
    fetcher = RecordedFetcher(
        create_input_df(spark, "file_downloads", recordings), "content"
    )
    failures = [None, "http_error", "bad_body", "no_response"]
    expected = zip(urls, [b"newer", None, None, None], failures)
    assert_rows_equal(
        fetcher.fetch(requests_df).select("url", "content", "failure"), expected
    )
