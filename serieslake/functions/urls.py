"""Extract file names from URLs and resolve relative links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Final path segments that refer to a directory.
INVALID_FILE_NAMES = ("", ".", "..")

# Scheme, authority, path, query and fragment (RFC 3986, appendix B), each with its delimiter.
_URL_PATTERN = r"(?s)\A([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def last_segment(url: Column | str) -> Column:
    """Return the text after the last slash, with any query or fragment. Empty for a directory."""
    return F.substring_index(url, "/", -1)


def host(url: Column | str) -> Column:
    """Return the lowercase host and port of an absolute URL, or null if it has no host."""
    authority = F.substr(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(len("//") + 1))
    return F.nullif(F.lower(F.substring_index(authority, "@", -1)), F.lit(""))


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve `link` against `base` to an absolute URL (RFC 3986, section 5.2)."""
    base_scheme, base_authority, base_path, base_query, _ = _split_url(base)
    scheme, authority, path, query, fragment = _split_url(link)
    has_origin = (scheme != "") | (authority != "")
    is_same_page = ~has_origin & (path == "")
    base_dir = F.when((base_authority != "") & (base_path == ""), "/").otherwise(
        F.regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    full_path = F.when(has_origin | path.startswith("/"), path).otherwise(
        F.concat(base_dir, path)
    )
    return F.concat(
        F.when(scheme != "", scheme).otherwise(base_scheme),
        F.when(has_origin, authority).otherwise(base_authority),
        F.when(is_same_page, base_path).otherwise(_remove_dot_segments(full_path)),
        F.when(is_same_page & (query == ""), base_query).otherwise(query),
        fragment,
    )


def _split_url(url: Column) -> list[Column]:
    return [F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
