"""Brute-force reference implementations of the file-based and iterative reports."""

import statistics
from fractions import Fraction

from tests.brute_force import reading


def compute_best_years(site, store):
    lines = reading.parse_dated_lines(store.get((site.site_id, site.data_key), b""))
    for series_id, series_lines in reading.group_by(
        lines, lambda line: line.series_id
    ).items():
        best = min(
            series_lines,
            key=lambda line: (line.value is None, -(line.value or 0), line.year),
        )
        yield site.site_id, series_id, best.year, best.value


def compute_statistics(site, store):
    return reading.population_statistics(read_snapshot(site, store))


def read_snapshot(site, store):
    return reading.parse_json_array(store.get((site.site_id, site.snapshot_key)))


def join_population(site, store):
    by_year = reading.group_by(
        reading.filter_json_objects(read_snapshot(site, store)), _record_year
    )
    for line in reading.parse_dated_lines(
        store.get((site.site_id, site.data_key), b"")
    ):
        if line.year >= 2013:
            for record in by_year.get(line.year, [{}]):
                population = reading.as_integer(record.get("Population"))
                yield site.site_id, line.series_id, line.year, line.period, line.value, population


def site_best_years(tables):
    store = reading.objects_by_key(tables)
    return [row for site in tables.sites for row in compute_best_years(site, store)]


def site_population_stats(tables):
    store = reading.objects_by_key(tables)
    return [(site.site_id, *compute_statistics(site, store)) for site in tables.sites]


def site_observations_with_population(tables):
    store = reading.objects_by_key(tables)
    return [row for site in tables.sites for row in join_population(site, store)]


def event_report_refresh(tables):
    store = reading.objects_by_key(tables)
    events = reading.group_by(tables.object_events, lambda event: event.site_id)
    for site in tables.sites:
        trigger_ids = {
            event.event_id
            for event in events[site.site_id]
            if event.event_name.startswith("ObjectCreated:")
            and (event.object_key or "").endswith(".json")
        }
        if trigger_ids:
            series_count = len(list(compute_best_years(site, store)))
            populations = [row[-1] for row in join_population(site, store)]
            counts = series_count, len(populations), populations.count(None)
            yield site.site_id, len(trigger_ids), *counts, *compute_statistics(
                site, store
            )[1:]


def stream_population_stats(tables):
    latest = {
        response.site_id: (response.fetch_id, *reading.population_statistics(data))
        for response, data in reading.usable_responses(tables)
    }
    return [(site_id, *row) for site_id, row in latest.items()]


def population_gap_fill(tables):
    store = reading.objects_by_key(tables)
    for site in tables.sites:
        records = [
            record
            for record in reading.filter_json_objects(read_snapshot(site, store))
            if isinstance(record.get("ID Nation"), str)
            and _record_year(record) is not None
            and reading.as_integer(record.get("Population")) is not None
        ]
        for nation, nation_records in reading.group_by(
            records, lambda record: record["ID Nation"]
        ).items():
            observed = {
                year: statistics.fmean(record["Population"] for record in year_records)
                for year, year_records in reading.group_by(
                    nation_records, _record_year
                ).items()
            }
            fit = len(observed) > 1 and statistics.linear_regression(
                [*observed], [*observed.values()]
            )
            for year in range(2013, 2025):
                estimate = fit.intercept + fit.slope * year if fit else None
                yield site.site_id, nation, year, observed.get(
                    year, estimate
                ), year not in observed


def best_year_without_outliers(tables):
    latest_values = {}
    for line in sorted(
        tables.observations, key=lambda line: (line.released_at, line.line_id)
    ):
        key = (
            (line.series_id or "").strip(" "),
            line.year,
            (line.period or "").strip(" "),
        )
        if key[0] and key[2] and line.year is not None:
            latest_values[key] = line.value
    numeric_rows = [
        (series_id, year, Fraction(text))
        for (series_id, year, _), text in latest_values.items()
        if reading.number(text) is not None
    ]
    for series_id, series_rows in reading.group_by(
        numeric_rows, lambda row: row[0]
    ).items():
        inliers = clip([value for _, _, value in series_rows])
        max_value = max(inliers)
        year = min(year for _, year, value in series_rows if value == max_value)
        yield series_id, len(inliers), len(series_rows) - len(inliers), year, float(
            max_value
        )


def clip(values, sigmas=3):
    """Remove outliers by iterative sigma clipping, using exact arithmetic."""
    while len(values) > 1:
        mean, variance = statistics.mean(values), statistics.variance(values)
        inliers = [
            value for value in values if (value - mean) ** 2 <= sigmas**2 * variance
        ]
        if len(inliers) == len(values):
            break
        values = inliers
    return values


def _record_year(record):
    return reading.parse_year(reading.as_key_string(record.get("Year")))
