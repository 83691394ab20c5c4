"""Tests for link extraction across HTML syntax variants. All pages are synthetic."""

import html
import html.entities

from pyspark.sql import functions as F

from serieslake.functions import markup
from tests.support.compare import assert_column_mapping


def test_hrefs_handles_anchor_syntax_variants(spark):
    expected = {
        '<a href="/pub/x/a.txt">': ["/pub/x/a.txt"],
        "<A HREF='b.txt'>": ["b.txt"],
        "<a class=f href=c.txt>": ["c.txt"],
        '<a title="a > b"\nhref = " d ">': [" d "],
        '<a href="first" href="second">': ["first"],
        '<a href=""><a href><a href="e"><a href="e"/>': ["", "", "e", "e"],
        "1 < 2 <a href=it's>": ["it's"],
        None: None,
    }
    assert_column_mapping(spark, markup.hrefs, expected)


def test_hrefs_ignores_markup_without_anchor_links(spark):
    pages = [
        "",
        '<a name="top" data-href="x">',
        '<!-- <a href="x"> -->',
        '<!-- never closed <a href="x">',
        '<script>"<a href=x>"</script>',
        "<STYLE><a href=x></STYLE>",
        '<link href="x"><area href="x"><abbr href="x">',
        "<img alt='<a href=\"x\">'>",
        '<a href="cut off',
    ]
    assert_column_mapping(spark, markup.hrefs, {page: [] for page in pages})


def test_decodes_entities_once(spark):
    expected = {
        "d?x=1&amp;y=2": "d?x=1&y=2",
        "&amp;amp;": "&amp;",
        "?a=1&copy=2": "?a=1&copy=2",
        "&unknown; & %20": "&unknown; & %20",
        "&#233;&#xE9;&#x1F600;": "éé\U0001f600",
        "&#128;": "€",
        "&#0;&#xD800;&#99999999999;": "�" * 3,
    }
    assert_column_mapping(spark, markup.decode_entities, expected)


def test_decodes_all_html5_named_entities(spark):
    entities = [f"&{name}" for name in html.entities.html5]
    assert_column_mapping(
        spark, markup.decode_entities, {text: html.unescape(text) for text in entities}
    )


def test_extract_file_names_drops_directories_and_deduplicates_in_order(spark):
    links = ["/pub/z.txt", "/pub/", "..", "a?x#y", "/other/z.txt", "Z.txt", "."]
    page = "".join(f'<a href="{link}">' for link in links)
    expected = {page: ["z.txt", "a?x#y", "Z.txt"]}
    assert_column_mapping(
        spark, lambda html: markup.extract_file_names(markup.hrefs(html)), expected
    )


def test_hrefs_fully_parses_large_and_pathological_pages(spark):
    expected_counts = {
        "<a href=x>": 50_000,
        "<a ": 1,
        "<!--": 0,
        "<": 0,
        "<b c='d' ": 0,
        "<script>": 0,
    }
    suffix = " href=y>"

    def count_links_in_repeated_snippet(snippet):
        return F.size(markup.hrefs(F.concat(F.repeat(snippet, 50_000), F.lit(suffix))))

    assert_column_mapping(spark, count_links_in_repeated_snippet, expected_counts)
