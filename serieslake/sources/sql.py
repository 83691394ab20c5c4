"""Common table expressions shared by the DuckDB SQL versions of the queries.

All statements expect each input table to be registered as a view with the same name.
"""

CLEANED_CTE = """cleaned AS (
    SELECT line_id, site_id, released_at, year,
           nullif(trim(series_id, ' '), '') AS series_id,
           nullif(trim(period, ' '), '') AS period,
           nullif(trim(value, ' '), '') AS value_text,
           CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]+([.][0-9]+)?')
                THEN CAST(trim(value, ' ') AS DOUBLE) END AS value,
           nullif(trim(footnote_codes, ' '), '') AS footnote_codes
    FROM observations
)"""

KEYED_CTE = f"""{CLEANED_CTE}, keyed AS (
    SELECT * FROM cleaned WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
)"""

LATEST_CTE = f"""{KEYED_CTE}, latest AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY series_id, year, period
                               ORDER BY released_at DESC, line_id DESC) = 1
)"""

POPULATION_CTE = """figures AS (
    SELECT TRY_CAST(trim(year, ' ') AS INTEGER) AS year, population
    FROM population
    WHERE regexp_full_match(trim(year, ' '), '[0-9]+')
)"""

MEAN_POPULATION_CTE = """mean_figures AS (
    SELECT trim(year, ' ') AS year_text, avg(population) AS population FROM population GROUP BY 1
)"""

WRITES_CTE = """writes AS (
    SELECT DISTINCT * FROM object_events WHERE starts_with(event_name, 'ObjectCreated:')
)"""

TRIGGERS_CTE = f"""{WRITES_CTE}, triggers AS (
    SELECT * FROM writes WHERE ends_with(object_key, '.json')
)"""

LATEST_EVENTS_CTE = """last_events AS (
    SELECT *, starts_with(event_name, 'ObjectCreated:') AS created
    FROM object_events
    WHERE object_key IS NOT NULL AND regexp_matches(event_name, '^Object(Created|Removed):')
    QUALIFY row_number() OVER (PARTITION BY site_id, object_key
                               ORDER BY event_time DESC, event_id DESC) = 1
)"""

SUCCESSFUL_DOWNLOADS_CTE = """good_downloads AS (
    SELECT site_id, url, fetched_at, fetch_id,
           md5(content) AS md5, octet_length(content) AS size_bytes
    FROM file_downloads
    WHERE status < 400 AND content IS NOT NULL
)"""
