"""Reference implementations of the directory listing audits."""

import re
from collections import deque
from itertools import pairwise

from tests.brute_force import reading


def listing_links(tables):
    for page in _successful_pages(tables):
        for pos, href in enumerate(reading.extract_hrefs(page.html)):
            yield page.fetch_id, pos, href, href.rpartition("/")[2]


def listing_changes(tables):
    for pages in reading.group_by(
        _successful_pages(tables), lambda p: (p.site_id, p.url)
    ).values():
        for previous_page, page in pairwise(pages):
            old_names = set(reading.names(previous_page.html))
            new_names = set(reading.names(page.html))
            for name in old_names ^ new_names:
                change = "added" if name in new_names else "removed"
                yield page.fetch_id, name, page.site_id, page.url, change


def mirror_orphans(tables):
    pages = reading.latest_by_url(_successful_pages(tables))
    objects_by_site = reading.group_by(tables.stored_objects, lambda row: row.site_id)
    for site in tables.sites:
        if page := pages.get((site.site_id, site.base_url)):
            expected_keys = {
                site.key_prefix + name for name in reading.names(page.html)
            }
            expected_keys.add(site.snapshot_key)
            for row in objects_by_site[site.site_id]:
                if (
                    row.object_key.startswith(site.key_prefix)
                    and row.object_key not in expected_keys
                ):
                    yield site.site_id, row.object_key, len(
                        row.content
                    ), row.modified_at


def recursive_listing_crawl(tables):
    pages = reading.latest_by_url(tables.listing_pages)
    for site in tables.sites:
        depths = {site.base_url: 0}
        queue = deque([site.base_url])
        while queue:
            url = queue.popleft()
            html = reading.payload(pages.get((site.site_id, url)), "html")
            yield site.site_id, url, depths[url], html is not None, len(
                reading.names(html)
            )
            for link in reading.extract_hrefs(html):
                child_url = resolve(url, link)
                if (
                    link.endswith("/")
                    and child_url.startswith(site.base_url)
                    and child_url not in depths
                ):
                    depths[child_url] = depths[url] + 1
                    queue.append(child_url)


def resolve(base, link):
    """Resolve `link` per RFC 3986; `base` needs a host and path. `urljoin` drops empty segments."""
    origin, base_path, base_query = re.match(
        r"(\w+://[^/]*)([^?#]*)([^#]*)", base
    ).groups()
    if link.startswith("//"):
        link = origin.partition("//")[0] + link
    if origin_match := re.match("[^:/?#]+:(//[^/?#]*)?", link):
        origin = origin_match[0]
        base_path = ""
        base_query = ""
        link = link[origin_match.end() :]
    path, suffix = re.match("([^?#]*)(.*)", link, re.DOTALL).groups()
    if not path:
        return (
            origin + base_path + ("" if suffix.startswith("?") else base_query) + suffix
        )
    if not path.startswith("/"):
        path = base_path[: base_path.rfind("/") + 1] + path
    while dot_segment := re.search(r"/(\.\.?)(/|$)", path):
        prefix = path[: dot_segment.start()]
        path = f"{prefix.rpartition('/')[0] if dot_segment[1] == '..' else prefix}/{path[dot_segment.end():]}"
    return origin + path + suffix


def _successful_pages(tables):
    pages = reading.sort_by_fetch_order(tables.listing_pages)
    return [page for page in pages if reading.payload(page, "html") is not None]
