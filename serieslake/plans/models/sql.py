"""DuckDB reference queries used by tests to verify the exact parts of the model outputs."""

from serieslake.plans.reports.sql import PER_CAPITA_YEARLY
from serieslake.sources.sql import SUCCESSFUL_DOWNLOADS_CTE, LATEST_CTE

SERIES_POPULATION_REGRESSION = f"""
SELECT series_id, count(*) AS years,
       if(count(DISTINCT x) > 1, regr_slope(mean_value, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(mean_value, x), NULL) AS intercept
FROM (SELECT *, population / 1000000 AS x FROM ({PER_CAPITA_YEARLY}))
WHERE x IS NOT NULL
GROUP BY series_id
"""

QUARTERS_TO_FORECAST = f"""
WITH {LATEST_CTE}, quarters AS (
    SELECT * FROM latest WHERE value IS NOT NULL AND period IN ('Q01', 'Q02', 'Q03', 'Q04')
), wanted AS (
    SELECT series_id, 2024 AS year, unnest(['Q01', 'Q02', 'Q03', 'Q04']) AS period,
           last(value ORDER BY q.year, q.period) AS baseline
    FROM quarters q
    WHERE q.year < 2024
    GROUP BY series_id
    HAVING count(*) >= 8
)
SELECT series_id, period, value AS actual, baseline
FROM wanted LEFT JOIN quarters USING (series_id, year, period)
"""

_DAILY_CHANGES = f"""{SUCCESSFUL_DOWNLOADS_CTE}, daily AS (
    SELECT site_id, url, CAST(fetched_at AS DATE) AS day,
           last(md5 ORDER BY fetched_at, fetch_id) AS md5
    FROM good_downloads
    GROUP BY 1, 2, 3
), daily_changes AS (
    SELECT site_id, url, day = max(day) OVER () AS is_last_day,
           md5 <> lag(md5) OVER (PARTITION BY site_id, url ORDER BY day) AS changed
    FROM daily
)"""

LAST_DAY_CHANGES = f"""
WITH {_DAILY_CHANGES}
SELECT site_id, url, changed FROM daily_changes WHERE is_last_day AND changed IS NOT NULL
"""

EARLIER_CHANGE_RATE = f"""
WITH {_DAILY_CHANGES}
SELECT avg(CAST(changed AS INTEGER)) FROM daily_changes WHERE NOT is_last_day
"""
