"""The loads of observations restated in DuckDB's SQL, for the tests to compare with."""

from serieslake.sources.sql import CLEANED_CTE, KEYED_CTE, LATEST_CTE

CLEAN_OBSERVATIONS = f"""
WITH {CLEANED_CTE}
SELECT DISTINCT line_id, series_id, year, period, value, footnote_codes,
       CASE WHEN series_id IS NULL THEN 'no_series'
            WHEN year IS NULL OR year NOT BETWEEN 1000 AND 9999 THEN 'bad_year'
            WHEN period IS NULL THEN 'no_period'
            WHEN value_text IS NULL THEN 'no_value'
            WHEN value IS NULL THEN 'bad_value' END AS problem
FROM cleaned
"""

OBSERVATION_UPSERT = f"""
WITH {LATEST_CTE}
SELECT series_id, year, period, value, footnote_codes, released_at, line_id FROM latest
"""

OBSERVATION_REVISION_HISTORY = f"""
WITH {KEYED_CTE}, releases AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY series_id, year, period, released_at
                               ORDER BY line_id DESC) = 1
), starts AS (
    SELECT * FROM releases
    WINDOW w AS (PARTITION BY series_id, year, period ORDER BY released_at)
    QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT series_id, year, period, CAST(row_number() OVER v AS INTEGER) AS version, value,
       released_at AS valid_from, lead(released_at) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY series_id, year, period ORDER BY released_at)
"""
