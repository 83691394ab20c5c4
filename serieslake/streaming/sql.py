"""DuckDB reference queries that tests compare with the final results of the streaming jobs."""

from serieslake.sources.sql import (
    CLEANED_CTE,
    POPULATION_CTE,
    SUCCESSFUL_DOWNLOADS_CTE,
    LATEST_EVENTS_CTE,
    LATEST_CTE,
    TRIGGERS_CTE,
    WRITES_CTE,
)

STREAM_JSON_EVENTS = f"""
WITH {TRIGGERS_CTE}
SELECT event_id, site_id, event_time, object_key, size_bytes, md5 FROM triggers
"""

STREAM_STORE_INVENTORY = f"""
WITH {LATEST_EVENTS_CTE}
SELECT site_id, object_key, event_time AS written_at, size_bytes, md5 FROM last_events WHERE created
"""

STREAM_WRITE_VOLUME = f"""
WITH {WRITES_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS writes,
       count(*) FILTER (ends_with(object_key, '.json')) AS json_writes,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes_written
FROM writes
GROUP BY 1
"""

STREAM_REFRESH_BURSTS = f"""
WITH {TRIGGERS_CTE}, marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY site_id ORDER BY event_time)
                           + INTERVAL 5 MINUTE AS starts
    FROM triggers
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY site_id ORDER BY event_time) AS burst
    FROM marked
)
SELECT site_id, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS triggers
FROM numbered
GROUP BY site_id, burst
"""

STREAM_MIRROR_UPDATES = f"""
WITH {SUCCESSFUL_DOWNLOADS_CTE}, newest AS (
    SELECT d.*, key_prefix || string_split(url, '/')[-1] AS object_key
    FROM good_downloads d JOIN sites USING (site_id)
    WHERE string_split(url, '/')[-1] NOT IN ('', '.', '..')
    QUALIFY row_number() OVER (PARTITION BY site_id, object_key
                               ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT site_id, object_key, fetch_id, md5, size_bytes,
       md5 <> coalesce(md5(content), md5('')) AS changed
FROM newest LEFT JOIN stored_objects USING (site_id, object_key)
"""

STREAM_BEST_YEAR = f"""
WITH {LATEST_CTE}
SELECT series_id, year, value
FROM latest
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY value DESC NULLS LAST, year) = 1
"""

STREAM_WITH_POPULATION = f"""
WITH {CLEANED_CTE}, {POPULATION_CTE}
SELECT line_id, series_id, year, period, value, population
FROM cleaned LEFT JOIN figures USING (year)
WHERE year >= 2013
"""
