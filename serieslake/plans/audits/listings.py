"""Directory listing audits: links, changes over time, and what a non-recursive mirror misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions import markup, responses, urls
from serieslake.functions.content import size_bytes
from serieslake.operators.graphs import breadth_first_search
from serieslake.operators.joins import salted_join
from serieslake.operators.ranking import get_latest_per_group
from serieslake.operators.staging import checkpoint
from serieslake.operators.timelines import along_timelines
from serieslake.sources.objects import OBJECT_KEY

_PAGE_KEYS = ["site_id", "url"]


def links(listing_pages: DataFrame) -> DataFrame:
    """Extract every link from valid pages, with its position (`pos`), `href` and `name`."""
    return (
        listing_pages.filter(responses.is_valid_response("html"))
        .select("fetch_id", F.posexplode(markup.hrefs("html")).alias("pos", "href"))
        .withColumn("name", urls.last_segment("href"))
    )


def find_file_name_changes(listing_pages: DataFrame) -> DataFrame:
    """Find file names `added` to or `removed` from a directory since its previous valid listing.

    Failed requests are skipped, so an outage is never mistaken for an empty directory.
    """
    pages = listing_pages.filter(responses.is_valid_response("html")).select(
        *_PAGE_KEYS,
        *responses.FETCH_ORDER,
        markup.extract_file_names(markup.hrefs("html")).alias("names"),
    )
    added = F.array_except("names", "before")
    removed = F.array_except("before", "names")
    changes = F.stack(F.lit(2), F.lit("added"), added, F.lit("removed"), removed)
    pages_with_previous = along_timelines(
        pages,
        _PAGE_KEYS,
        responses.FETCH_ORDER,
        lambda df, timeline: timeline.with_previous(df, "names", "before"),
        counted_on=listing_pages,
    )
    changes_df = pages_with_previous.select(
        "fetch_id", *_PAGE_KEYS, changes.alias("change", "names")
    )
    return changes_df.select(
        "fetch_id", F.explode("names").alias("name"), *_PAGE_KEYS, "change"
    )


def find_orphaned_objects(
    sites: DataFrame, listing_pages: DataFrame, stored_objects: DataFrame
) -> DataFrame:
    """Find non-snapshot objects under a site's prefix that are not in its latest valid listing."""
    valid_pages = listing_pages.filter(
        responses.is_valid_response("html")
    ).withColumnRenamed("url", "base_url")
    root_pages = valid_pages.join(sites, ["site_id", "base_url"])
    latest_pages = get_latest_per_group(root_pages, ["site_id"], responses.FETCH_ORDER)
    file_names = markup.extract_file_names(markup.hrefs("html")).alias("names")
    listings = checkpoint(
        latest_pages.select("site_id", "key_prefix", "snapshot_key", file_names),
        "listings",
    )
    listed_keys = listings.withColumn("name", F.explode("names")).select(
        "site_id", F.concat("key_prefix", "name").alias("object_key")
    )
    key = F.col("object_key")
    objects = stored_objects.select(*OBJECT_KEY, size_bytes(), "modified_at")
    return (
        salted_join(objects, listings.drop("names"), ["site_id"], ["object_key"])
        .filter(key.startswith(F.col("key_prefix")) & (key != F.col("snapshot_key")))
        # Prevent a broadcast join, since Spark cannot estimate the size of the exploded listings.
        .join(listed_keys.hint("merge"), list(OBJECT_KEY), "left_anti")
        .select(objects.columns)
    )


def crawl(sites: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Recursively follow links to find every reachable folder under each site's `base_url`.

    `depth` is the minimum number of links to the folder. `readable` is true if its latest page is
    valid, and `files` counts the distinct file names on that page.
    """
    pages = checkpoint(_get_readable_folders(listing_pages), "folders")
    internal_links = F.filter(
        "folders", lambda folder: folder.startswith(F.col("base_url"))
    )
    adjacency = salted_join(
        pages, sites.select("site_id", "base_url"), ["site_id"], ["url"]
    )
    adjacency = adjacency.select(
        "site_id", F.col("url").alias("node"), internal_links.alias("targets")
    )
    reached = breadth_first_search(
        sites.withColumnRenamed("base_url", "node"), adjacency, ["site_id"]
    )
    return (
        reached.withColumnRenamed("node", "url")
        .join(pages, _PAGE_KEYS, "left")
        .select(
            *_PAGE_KEYS,
            "depth",
            F.col("files").isNotNull().alias("readable"),
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        )
    )


def _get_readable_folders(listing_pages: DataFrame) -> DataFrame:
    """Return the `files` count and linked `folders` of each page whose latest fetch is valid."""
    folder_links = F.array_distinct(F.filter("links", lambda link: link.endswith("/")))
    folder_urls = F.transform(
        folder_links, lambda link: urls.resolve_url(F.col("url"), link)
    )
    file_count = F.array_size(markup.extract_file_names(F.col("links")))
    return (
        get_latest_per_group(listing_pages, _PAGE_KEYS, responses.FETCH_ORDER)
        .filter(responses.is_valid_response("html"))
        .withColumn("links", markup.hrefs("html"))
        .select(*_PAGE_KEYS, file_count.alias("files"), folder_urls.alias("folders"))
    )
