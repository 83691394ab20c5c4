"""Link extraction from HTML pages."""

from __future__ import annotations

import html
import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from serieslake.functions import urls

# An attribute and its optional value. An unclosed quote extends to the end of the page.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))?+"""
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_BEFORE_HREF = rf"(?:[\s/]++|(?!href[\s/>=]){_ATTRIBUTE})*+"

# Each markup construct is matched in full, so nothing inside it is mistaken for an anchor.
# Only anchors populate capture group 2, with their first href attribute.
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT_OR_STYLE = rf"(script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])|\z)"
_ANCHOR = rf"a(?=[\s/]){_BEFORE_HREF}({_ATTRIBUTE}){_ATTRIBUTES}>"
_OTHER_TAG = rf"/?[a-z][^\s/>]*+{_ATTRIBUTES}"
_DECLARATION = r"[!?/][^>]*+"
_MARKUP = (
    rf"(?is)<(?:{_COMMENT}|{_SCRIPT_OR_STYLE}|{_ANCHOR}|{_OTHER_TAG}|{_DECLARATION})"
)
_HREF_VALUE = r"""(?is)\Ahref\s*+=\s*+(["']?)(.*)\1\z"""

# In an attribute, a name without a semicolon is not an entity if followed by `=`: `?a=1&copy=2`.
_LEADING_ENTITY = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++(?:;|(?!=)))"
# HTML interprets code points 128 to 159 as Windows-1252 rather than as control characters.
_WINDOWS_1252_CHARS = {
    str(code): html.unescape(f"&#{code};") for code in range(128, 160)
}


def hrefs(page: Column | str) -> Column:
    """Extract the href of every anchor in page order, including duplicates and empty values.

    Entities are decoded; nothing is trimmed, resolved or percent-decoded. Comments, scripts and
    styles are skipped. The page is scanned in a single pass, even if it is malformed.
    """
    attributes = F.array_remove(F.regexp_extract_all(page, F.lit(_MARKUP), 2), "")
    return F.transform(
        attributes,
        lambda attribute: decode_entities(F.regexp_extract(attribute, _HREF_VALUE, 2)),
    )


def extract_file_names(links: Column) -> Column:
    """Return the distinct file names in an array of links, in order of first appearance."""
    return F.array_except(
        F.transform(links, urls.last_segment), F.lit(list(urls.INVALID_FILE_NAMES))
    )


def decode_entities(value: Column) -> Column:
    """Decode the named and numeric character entities in an attribute value."""
    decoded_parts = F.transform(F.split(value, "(?=&)"), _decode_leading_entity)
    return F.when(value.contains("&"), F.array_join(decoded_parts, "")).otherwise(value)


def _decode_leading_entity(piece: Column) -> Column:
    entity = F.regexp_extract(piece, _LEADING_ENTITY, 1)
    character = F.when(
        entity.startswith("#"), _decode_numeric_entity(entity)
    ).otherwise(_map_lookup(html.entities.html5, entity))
    return F.coalesce(F.concat(character, F.substr(piece, F.length(entity) + 2)), piece)


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = F.regexp_extract(entity, r"\A#([0-9]+)", 1)
    hexadecimal = F.regexp_extract(entity, r"\A#[xX]0*([0-9a-fA-F]{1,6});?\z", 1)
    code_point = F.coalesce(F.conv(hexadecimal, 16, 10), decimal).try_cast("int")
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    utf32 = F.format_string(
        "0000FEFF%08X", F.when(is_valid, code_point).otherwise(0xFFFD)
    )
    return F.coalesce(
        _map_lookup(_WINDOWS_1252_CHARS, code_point.cast("string")),
        F.decode(F.unhex(utf32), "UTF-32"),
    )


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string, string>"), key
    )
