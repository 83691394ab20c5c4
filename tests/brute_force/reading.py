"""Pure-Python helpers for parsing HTML pages, series files and JSON."""

import json
import re
import statistics
from collections import defaultdict
from html.parser import HTMLParser
from types import SimpleNamespace


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sort_by_fetch_order(requests):
    return sorted(requests, key=lambda request: (request.fetched_at, request.fetch_id))


def latest_by_url(requests):
    return {
        (request.site_id, request.url): request
        for request in sort_by_fetch_order(requests)
    }


def payload(request, field):
    """Return the given payload field if the request succeeded, otherwise None."""
    succeeded = (
        request is not None and request.status is not None and request.status < 400
    )
    return getattr(request, field) if succeeded else None


def objects_by_key(tables):
    return {(row.site_id, row.object_key): row.content for row in tables.stored_objects}


def extract_hrefs(page):
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            values = [value or "" for name, value in attrs if name == "href"]
            if tag == "a" and values:
                hrefs.append(values[0])

    AnchorParser().feed(page or "")
    return hrefs


def names(page):
    last_segments = dict.fromkeys(
        href.rpartition("/")[2] for href in extract_hrefs(page)
    )
    return [name for name in last_segments if name not in ("", ".", "..")]


def number(cell):
    return (
        float(cell)
        if re.fullmatch(r" *[+-]?[0-9]+([.][0-9]+)? *", cell or "")
        else None
    )


def parse_year(cell):
    return int(cell) if re.fullmatch(" *[0-9]{4} *", cell or "") else None


def split_file(content):
    """Split a TSV file into column names and (line number, cells) pairs, skipping blank lines."""
    lines = enumerate(re.split("\r?\n", content.decode(errors="replace")), start=1)
    rows = [(line_no, line.split("\t")) for line_no, line in lines if line.strip(" ")]
    return [name.strip(" ") for name in rows[0][1]] if rows else [], rows[1:]


def parse_named_rows(content):
    """Yield each data row's line number and trimmed cells, keyed by lowercase column name."""
    header, lines = split_file(content)
    for line_no, cells in lines:
        row = {}
        for name, cell in zip(header, cells):
            row.setdefault(name.lower(), cell.strip(" ") or None)
        yield line_no, row


def parse_series_lines(content):
    for line_no, row in parse_named_rows(content):
        yield SimpleNamespace(
            line_no=line_no,
            series_id=row.get("series_id"),
            year=parse_year(row.get("year")),
            period=row.get("period"),
            text=row.get("value"),
            value=number(row.get("value")),
            footnote_codes=row.get("footnote_codes"),
        )


def parse_dated_lines(content):
    return [
        line
        for line in parse_series_lines(content)
        if line.series_id and line.year is not None
    ]


class FloatLiteral:
    """The source text of a JSON number with a fraction or an exponent."""

    def __init__(self, text):
        self.text = text


def json_text(value):
    """Serialize a value to compact JSON, preserving the original float literals."""
    if isinstance(value, list):
        return f"[{','.join(map(json_text, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json_text(name)}:{json_text(value[name])}" for name in value)
            + "}"
        )
    return (
        value.text
        if isinstance(value, FloatLiteral)
        else json.dumps(value, ensure_ascii=False)
    )


def _parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = text.decode() if isinstance(text, bytes) else text
        return json.loads(
            text, parse_constant=reject_constant, parse_float=FloatLiteral
        )
    except (TypeError, ValueError):
        return None


def parse_json_array(content):
    document = _parse_json(content)
    return document if isinstance(document, list) else None


def extract_data_array(response):
    document = _parse_json(payload(response, "body"))
    data = document.get("data") if isinstance(document, dict) else None
    return data if isinstance(data, list) else None


def usable_responses(tables):
    """Return (response, data array) pairs for valid API responses, oldest first."""
    parsed = [
        (response, extract_data_array(response))
        for response in sort_by_fetch_order(tables.api_responses)
    ]
    return [(response, data) for response, data in parsed if data is not None]


def as_integer(value, bits=64):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def as_key_string(value):
    return str(value) if type(value) in (str, int) else None


def filter_json_objects(array):
    return [element for element in array or [] if isinstance(element, dict)]


def typed_record(element):
    record = element if isinstance(element, dict) else {}

    def get_as_string(field):
        value = record.get(field)
        if value is None or isinstance(value, str):
            return value
        return json_text(value)

    return (
        get_as_string("ID Nation"),
        get_as_string("Nation"),
        as_integer(record.get("ID Year"), 32),
        get_as_string("Year"),
        as_integer(record.get("Population")),
        get_as_string("Slug Nation"),
    )


def population_statistics(array):
    populations = [
        record["Population"]
        for record in filter_json_objects(array)
        if "2013" <= (as_key_string(record.get("Year")) or "") <= "2018"
        and as_integer(record.get("Population")) is not None
    ]
    return (
        len(populations),
        statistics.fmean(populations) if populations else None,
        statistics.stdev(populations) if len(populations) > 1 else None,
    )
