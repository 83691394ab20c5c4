"""Tests for URL resolution and for extracting path segments and hosts."""

from pyspark.sql import functions as F

from serieslake.functions import urls
from tests.support.compare import assert_column_mapping

# Examples from RFC 3986, section 5.4.
BASE = "http://a/b/c/d;p?q"
RESOLVED = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../../": "http://a/",
    "../../../../g": "http://a/g",
    "/../g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def test_resolve_url_follows_rfc_3986(spark):
    assert_column_mapping(
        spark, lambda link: urls.resolve_url(F.lit(BASE), link), RESOLVED
    )


def test_last_segment_preserves_query_and_fragment(spark):
    assert_column_mapping(
        spark, urls.last_segment, {"/a/b?c#d": "b?c#d", "/a/": "", "a": "a"}
    )


def test_host_includes_port_and_excludes_userinfo(spark):
    expected = {
        "https://Files.Example/a b": "files.example",
        "http://user@files.example:8080?q=@": "files.example:8080",
        "file:///a": None,
        "a/b": None,
    }
    assert_column_mapping(spark, urls.host, expected)
