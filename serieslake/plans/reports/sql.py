"""Reference implementations of the reports in DuckDB SQL, used by tests to verify results."""

from serieslake.sources.sql import (
    CLEANED_CTE,
    POPULATION_CTE,
    KEYED_CTE,
    LATEST_CTE,
    MEAN_POPULATION_CTE,
)

BEST_YEAR_REPORT = """
SELECT trim(o.series_id, ' ') AS series_id, CAST(o.year AS VARCHAR) AS year,
       trim(o.value, ' ') AS value
FROM observations o
QUALIFY row_number() OVER (PARTITION BY trim(o.series_id, ' ')
                           ORDER BY trim(o.value, ' ') DESC NULLS LAST, o.year NULLS LAST) = 1
"""

BEST_YEAR_PREVIEW = f"""
SELECT CAST(row_number() OVER (ORDER BY series_id NULLS FIRST) AS INTEGER) AS pos, *
FROM ({BEST_YEAR_REPORT})
QUALIFY pos <= 20
"""

BEST_YEAR_NUMERIC = f"""
WITH {CLEANED_CTE}
SELECT series_id, year, value
FROM cleaned
WHERE series_id IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY value DESC NULLS LAST, year) = 1
"""

BEST_YEAR_BY_TOTAL = f"""
WITH {LATEST_CTE}, totals AS (
    SELECT series_id, year, round(sum(value), 6) AS total, count(*) AS periods
    FROM latest
    WHERE value IS NOT NULL AND period NOT IN ('Q05', 'M13')
    GROUP BY series_id, year
)
SELECT * FROM totals
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY total DESC, year) = 1
"""

BEST_YEAR_ORDER_AUDIT = f"""
WITH {CLEANED_CTE}, as_text AS (
    SELECT * FROM cleaned
    WHERE year IS NOT NULL AND value_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY value_text DESC, year) = 1
), as_number AS (
    SELECT * FROM cleaned
    WHERE year IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY value DESC, year) = 1
)
SELECT series_id, t.year AS text_year, t.value_text AS text_value,
       n.year AS numeric_year, n.value AS numeric_value
FROM as_text t JOIN as_number n USING (series_id)
WHERE t.year <> n.year OR t.value IS DISTINCT FROM n.value
"""

BEST_YEAR_BACKFILL = f"""
WITH {KEYED_CTE}, dates AS (
    SELECT DISTINCT last_day(make_date(year(released_at), 3 * quarter(released_at), 1)) AS as_of
    FROM observations
), standing AS (
    SELECT * FROM dates JOIN keyed ON CAST(released_at AS DATE) <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, series_id, year, period
                               ORDER BY released_at DESC, line_id DESC) = 1
)
SELECT as_of, series_id, year, value
FROM standing
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY as_of, series_id ORDER BY value DESC, year) = 1
"""

BEST_PERIOD_PER_YEAR = f"""
WITH {CLEANED_CTE}
SELECT series_id, year, period, value
FROM cleaned
WHERE series_id IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, year
                           ORDER BY value DESC NULLS LAST, period NULLS LAST) = 1
"""

POPULATION_STATS_REPORT = """
SELECT avg(population) AS mean_population, stddev_samp(population) AS stddev_population
FROM population
WHERE year BETWEEN '2013' AND '2018'
"""

OBSERVATIONS_WITH_POPULATION = f"""
WITH {POPULATION_CTE}
SELECT series_id, year, period, value, population
FROM observations LEFT JOIN figures USING (year)
WHERE year >= 2013
"""

POPULATION_JOIN_COVERAGE = f"""
WITH {POPULATION_CTE}, years AS (
    SELECT year, count(*) AS observation_rows FROM observations WHERE year >= 2013 GROUP BY year
)
SELECT y.year, observation_rows, count(f.year) AS population_rows,
       observation_rows * count(*) AS joined_rows,
       CASE WHEN count(f.year) = 0 THEN 'missing'
            WHEN count(f.year) > 1 THEN 'repeated'
            WHEN count(f.population) = 0 THEN 'no_figure'
            ELSE 'ok' END AS state
FROM years y LEFT JOIN figures f ON f.year = y.year
GROUP BY y.year, observation_rows
"""

BEST_YEAR_WITH_POPULATION = f"""
WITH {CLEANED_CTE}, {MEAN_POPULATION_CTE}
SELECT series_id, year, value, population
FROM cleaned LEFT JOIN mean_figures ON year_text = CAST(year AS VARCHAR)
WHERE series_id IS NOT NULL AND value IS NOT NULL AND year >= 2013
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY value DESC, year) = 1
"""

PER_CAPITA_YEARLY = f"""
WITH {LATEST_CTE}, {MEAN_POPULATION_CTE}
SELECT series_id, year, count(*) AS n, avg(value) AS mean_value, population,
       avg(value) * 1000000 / nullif(population, 0) AS per_million
FROM latest LEFT JOIN mean_figures ON year_text = CAST(year AS VARCHAR)
WHERE value IS NOT NULL AND year >= 2013
GROUP BY series_id, year, population
"""

SERIES_RANGE_STATS = f"""
WITH {LATEST_CTE}
SELECT series_id, count(value) AS n, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM latest
WHERE year BETWEEN 2013 AND 2018
GROUP BY series_id
"""

TOP_SERIES_PER_YEAR = f"""
WITH {LATEST_CTE}, entries AS (
    SELECT * FROM latest
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, year ORDER BY value DESC, period) = 1
)
SELECT year,
       CAST(row_number() OVER (PARTITION BY year ORDER BY value DESC, series_id) AS INT) AS place,
       series_id, period, value
FROM entries
QUALIFY place <= 10
"""

YEAR_OVER_YEAR_CHANGE = f"""
WITH {LATEST_CTE}
SELECT n.series_id, n.year, n.period, n.value, p.value AS previous_value,
       n.value - p.value AS change,
       100 * (n.value - p.value) / nullif(abs(p.value), 0) AS change_pct
FROM latest n
LEFT JOIN latest p
       ON p.series_id = n.series_id AND p.period = n.period AND p.year = CAST(n.year AS BIGINT) - 1
"""

SERIES_QUARTER_GAPS = f"""
WITH {KEYED_CTE}, present AS (
    SELECT series_id, 4 * CAST(year AS BIGINT) + TRY_CAST(period[3] AS INTEGER) - 1 AS q
    FROM keyed
    WHERE year BETWEEN 1000 AND 9999 AND period IN ('Q01', 'Q02', 'Q03', 'Q04')
), stretches AS (
    SELECT series_id, CAST(q + 1 AS INTEGER) AS low,
           CAST(lead(q) OVER (PARTITION BY series_id ORDER BY q) - 1 AS INTEGER) AS high
    FROM present
)
SELECT series_id, low // 4 AS from_year, 'Q0' || (low % 4 + 1) AS from_period,
       high // 4 AS to_year, 'Q0' || (high % 4 + 1) AS to_period, high - low + 1 AS quarters
FROM stretches
WHERE low <= high
"""

ANNUAL_FIGURE_RECONCILIATION = f"""
WITH {LATEST_CTE}, figures AS (
    SELECT *, period IN ('Q05', 'M13', 'A01') AS is_whole,
           CASE period[1] WHEN 'Q' THEN 'quarterly' WHEN 'M' THEN 'monthly' ELSE 'annual' END
               AS cadence
    FROM latest
    WHERE regexp_full_match(period, 'Q0[1-5]|M0[1-9]|M1[0-3]|A01')
)
SELECT series_id, year, cadence, count(value) FILTER (NOT is_whole) AS parts,
       CASE WHEN parts = CASE cadence WHEN 'quarterly' THEN 4 ELSE 12 END
            THEN avg(value) FILTER (NOT is_whole) END AS derived,
       max(value) FILTER (is_whole) AS published,
       published - derived AS difference, coalesce(published, derived) AS annual_value
FROM figures
GROUP BY series_id, year, cadence
"""
