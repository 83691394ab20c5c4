"""Brute-force reference implementations of the series and population loading queries."""

import re
from collections import defaultdict

from tests.brute_force import reading

_STRING_MEMBERS = ("ID Nation", "Nation", "Year", "Slug Nation")
_INTEGER_BITS = {"ID Year": 32, "Population": 64}


def load_series_files(tables):
    for (site_id, key), content in reading.objects_by_key(tables).items():
        if ".data." in key:
            for line in reading.parse_series_lines(content):
                cells = (
                    line.series_id,
                    line.year,
                    line.period,
                    line.value,
                    line.footnote_codes,
                )
                yield site_id, key, line.line_no, *cells


def labelled_observations(tables):
    store = reading.objects_by_key(tables)

    def load_lookup(site_id, key, key_column, value_column):
        rows = (
            row for _, row in reading.parse_named_rows(store.get((site_id, key), b""))
        )
        return {
            row[key_column]: row.get(value_column)
            for row in rows
            if row.get(key_column)
        }

    for (site_id, key), content in store.items():
        stem, is_series_file, _ = key.rpartition(".data.")
        titles = load_lookup(site_id, f"{stem}.catalog.tsv", "series_id", "title")
        labels = load_lookup(site_id, f"{stem}.periods.tsv", "period", "label")
        for line in reading.parse_dated_lines(content) if is_series_file else ():
            cells = line.line_no, line.series_id, line.year, line.period, line.value
            lookup_values = titles.get(line.series_id), labels.get(line.period)
            yield site_id, key, *cells, *lookup_values, line.series_id in titles, line.period in labels


def infer_file_schemas(tables):
    def is_integer(cell, bits):
        return (
            re.fullmatch("[+-]?[0-9]+", cell)
            and reading.as_integer(int(cell), bits) is not None
        )

    type_checks = {
        "int": lambda cell: is_integer(cell, 32),
        "bigint": lambda cell: is_integer(cell, 64),
        "double": lambda cell: reading.number(cell) is not None,
    }
    for (site_id, key), content in reading.objects_by_key(tables).items():
        if ".data." in key or key.endswith(".tsv"):
            header, lines = reading.split_file(content)
            for pos, name in enumerate(header):
                values = [
                    cells[pos] for _, cells in lines if pos < len(cells) and cells[pos]
                ]
                matching_types = (
                    dtype
                    for dtype in type_checks
                    if values and all(map(type_checks[dtype], values))
                )
                yield site_id, key, pos, name, next(matching_types, "string"), len(
                    values
                )


def incremental_series_load(tables):
    for site_id, old, new in _old_and_new_files(tables):
        reloaded = new is not None and new != old
        for line in reading.parse_dated_lines(new if reloaded else old):
            yield site_id, line.series_id, line.year, line.period, line.value, reloaded


def changed_file_row_diff(tables):
    def parse_values_by_key(content):
        lines = [line for line in reading.parse_dated_lines(content) if line.period]
        return {(line.series_id, line.year, line.period): line.text for line in lines}

    for site_id, old, new in _old_and_new_files(tables):
        if new is not None:
            for key, change in _diff_by_key(
                parse_values_by_key(old), parse_values_by_key(new)
            ):
                yield site_id, *key, *change


def load_population_snapshots(tables):
    store = reading.objects_by_key(tables)
    for site in tables.sites:
        array = reading.parse_json_array(
            store.get((site.site_id, site.snapshot_key), b"[]")
        )
        for pos, element in enumerate([None] if array is None else array):
            yield site.site_id, pos, array is None, *reading.typed_record(element)


def unwrap_api_records(tables):
    for response, data in reading.usable_responses(tables):
        for pos, element in enumerate(data):
            yield response.fetch_id, pos, response.site_id, *reading.typed_record(
                element
            )


def population_upsert(tables):
    table = {}
    for response, data in reading.usable_responses(tables):
        for key, population in _extract_population(data).items():
            table[(response.site_id, *key)] = population, response.fetch_id
    return [key + row for key, row in table.items()]


def population_revisions(tables):
    previous_by_site = {}
    for response, data in reading.usable_responses(tables):
        populations = _extract_population(data)
        for key, change in _diff_by_key(
            previous_by_site.get(response.site_id, populations), populations
        ):
            yield response.fetch_id, *key, response.site_id, *change
        previous_by_site[response.site_id] = populations


def api_schema_drift(tables):
    drift_times = defaultdict(list)
    for response, data in reading.usable_responses(tables):
        for record in reading.filter_json_objects(data):
            for field in {*record, *_STRING_MEMBERS, *_INTEGER_BITS}:
                if drift_type := _classify_field_drift(record, field):
                    drift_times[response.site_id, field, drift_type].append(
                        response.fetched_at
                    )
    return [
        (*key, len(times), min(times), max(times)) for key, times in drift_times.items()
    ]


def _classify_field_drift(record, field):
    if field not in (*_STRING_MEMBERS, *_INTEGER_BITS):
        return "undeclared"
    if field not in record:
        return "missing"
    if record[field] is None:
        return "null"
    if field in _STRING_MEMBERS:
        return None if isinstance(record[field], str) else "wrong_type"
    return (
        "wrong_type"
        if reading.as_integer(record[field], _INTEGER_BITS[field]) is None
        else None
    )


def _extract_population(data):
    populations = {}
    for record in reading.filter_json_objects(data):
        key = tuple(
            reading.as_key_string(record.get(name)) for name in ("ID Nation", "Year")
        )
        if None not in key:
            populations[key] = reading.as_integer(record.get("Population"))
    return populations


def _diff_by_key(old, new):
    for key in {*old, *new}:
        if key not in old:
            yield key, ("added", None, new[key])
        elif key not in new:
            yield key, ("removed", old[key], None)
        elif old[key] != new[key]:
            yield key, ("revised", old[key], new[key])


def _old_and_new_files(tables):
    store = reading.objects_by_key(tables)
    downloads = reading.group_by(
        reading.sort_by_fetch_order(tables.file_downloads), lambda row: row.site_id
    )
    for site in tables.sites:
        new = None
        for download in downloads[site.site_id]:
            name = download.url[len(site.base_url) :]
            is_data_file = (site.base_url + name, site.key_prefix + name) == (
                download.url,
                site.data_key,
            )
            if is_data_file and reading.payload(download, "content") is not None:
                new = download.content
        yield site.site_id, store.get((site.site_id, site.data_key), b""), new
