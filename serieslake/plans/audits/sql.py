"""DuckDB reference queries used to test the audits that do not parse HTML."""

from serieslake.sources.sql import (
    SUCCESSFUL_DOWNLOADS_CTE,
    KEYED_CTE,
    LATEST_EVENTS_CTE,
    TRIGGERS_CTE,
    WRITES_CTE,
)

FILE_VERSION_HISTORY = f"""
WITH {SUCCESSFUL_DOWNLOADS_CTE}, marked AS (
    SELECT *, md5 IS DISTINCT FROM
              lag(md5) OVER (PARTITION BY site_id, url ORDER BY fetched_at, fetch_id) AS differs
    FROM good_downloads
), numbered AS (
    SELECT *, sum(CAST(differs AS INTEGER))
              OVER (PARTITION BY site_id, url ORDER BY fetched_at, fetch_id) AS version
    FROM marked
)
SELECT site_id, url, CAST(version AS INTEGER) AS version, md5, size_bytes,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS downloads
FROM numbered
GROUP BY ALL
"""

FILE_RENAME_LINEAGE = f"""
WITH RECURSIVE {SUCCESSFUL_DOWNLOADS_CTE}, served AS (
    SELECT DISTINCT site_id, url, md5 FROM good_downloads WHERE size_bytes > 0
), reached(site_id, url, other) AS (
    SELECT site_id, url, url FROM good_downloads
    UNION
    SELECT r.site_id, r.url, b.url
    FROM reached r
    JOIN served a ON a.site_id = r.site_id AND a.url = r.other
    JOIN served b ON b.site_id = a.site_id AND b.md5 = a.md5
)
SELECT site_id, url, min(other) AS lineage, count(*) AS members FROM reached GROUP BY ALL
"""

FETCH_OUTAGES = """
WITH requests AS (
    SELECT 'listing' AS kind, site_id, url, fetched_at, fetch_id, status FROM listing_pages
    UNION ALL SELECT 'file', site_id, url, fetched_at, fetch_id, status FROM file_downloads
    UNION ALL SELECT 'api', site_id, '', fetched_at, fetch_id, status FROM api_responses
), numbered AS (
    SELECT *, row_number() OVER w AS nth, lead(fetched_at) OVER w AS next_at,
           count(*) FILTER (status < 400) OVER w AS successes
    FROM requests
    WINDOW w AS (PARTITION BY kind, site_id, url ORDER BY fetched_at, fetch_id)
)
SELECT kind, first(fetch_id ORDER BY nth) AS first_fetch_id, site_id, url,
       min(fetched_at) AS started_at, count(*) AS failures,
       last(status ORDER BY nth) AS last_status, last(next_at ORDER BY nth) AS recovered_at
FROM numbered
WHERE status IS NULL OR status >= 400
GROUP BY kind, site_id, url, successes
"""

OBJECT_DIGEST_MANIFEST = """
SELECT site_id, object_key, octet_length(content) AS size_bytes, md5(content) AS md5,
       try(decode(content)) IS NOT NULL AS is_utf8
FROM stored_objects
"""

DUPLICATE_OBJECTS = """
SELECT md5(content) AS md5, octet_length(content) AS size_bytes, count(*) AS copies,
       count(DISTINCT site_id) AS site_count,
       octet_length(content) * (count(*) - 1) AS wasted_bytes
FROM stored_objects
WHERE octet_length(content) > 0
GROUP BY content
HAVING count(*) > 1
"""

STORE_EVENT_RECONCILIATION = f"""
WITH {LATEST_EVENTS_CTE}
SELECT site_id, object_key, event_id,
       CASE WHEN content IS NULL THEN if(created, 'missing', 'removed')
            WHEN event_id IS NULL THEN 'unlogged'
            WHEN NOT created THEN 'not_removed'
            WHEN md5 IS NULL THEN 'unverified'
            WHEN lower(md5) = md5(content) THEN 'ok'
            ELSE 'different' END AS state
FROM stored_objects FULL JOIN last_events USING (site_id, object_key)
"""

STALE_REPORT_INPUTS = f"""
WITH {TRIGGERS_CTE}, data_writes AS (
    SELECT w.* FROM writes w JOIN sites s ON s.site_id = w.site_id AND s.data_key = w.object_key
)
SELECT d.event_id, d.site_id, d.event_time AS written_at, t.event_time AS refreshed_at,
       (epoch_us(t.event_time) - epoch_us(d.event_time)) // 1000000 AS wait_seconds
FROM data_writes d
ASOF LEFT JOIN triggers t ON t.site_id = d.site_id AND d.event_time <= t.event_time
"""

REDUNDANT_SNAPSHOT_WRITES = f"""
WITH {TRIGGERS_CTE}, marked AS (
    SELECT *, md5 = lag(md5) OVER (PARTITION BY site_id, object_key
                                   ORDER BY event_time, event_id) AS redundant
    FROM triggers
)
SELECT site_id, object_key, count(*) AS writes, count(*) FILTER (redundant) AS redundant_writes,
       CAST(coalesce(sum(size_bytes) FILTER (redundant), 0) AS BIGINT) AS redundant_bytes
FROM marked
GROUP BY site_id, object_key
"""

MISSED_DAILY_SNAPSHOTS = f"""
WITH {WRITES_CTE}, span AS (
    SELECT generate_series(CAST(min(event_time) AS DATE), CAST(max(event_time) AS DATE),
                           INTERVAL 1 DAY) AS days
    FROM object_events
), missed AS (
    SELECT site_id, snapshot_key, CAST(unnest((SELECT days FROM span)) AS DATE) AS day FROM sites
    EXCEPT
    SELECT site_id, object_key, CAST(event_time AS DATE) FROM writes
), stretches AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY site_id ORDER BY day) AS INT) AS stretch
    FROM missed
)
SELECT site_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days
FROM stretches
GROUP BY site_id, stretch
"""

APPROX_BUSY_KEYS = """
WITH counts AS (
    SELECT site_id, object_key, count(*) AS estimate
    FROM object_events
    WHERE starts_with(event_name, 'ObjectCreated:') AND object_key IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(sum(estimate) OVER () AS BIGINT) AS total
FROM counts
QUALIFY 100 * estimate >= total
"""

HOST_RELIABILITY = """
WITH requests AS (
    SELECT url, fetched_at, status FROM listing_pages
    UNION ALL SELECT url, fetched_at, status FROM file_downloads
    UNION ALL SELECT api_url, fetched_at, status FROM api_responses LEFT JOIN sites USING (site_id)
)
SELECT nullif(lower(regexp_extract(url, '^(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#]*)', 1)), '') AS host,
       CAST(fetched_at AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (status IS NULL) AS no_answer,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status >= 500) AS server_errors
FROM requests
GROUP BY 1, 2
"""

RELEASE_CONTENTS = f"""
WITH {KEYED_CTE}, printed AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY series_id, year, period, site_id, released_at
                               ORDER BY line_id DESC) = 1
), compared AS (
    SELECT *, row_number() OVER w = 1 AS is_first,
           value IS NOT DISTINCT FROM lag(value) OVER w AS is_same
    FROM printed
    WINDOW w AS (PARTITION BY series_id, year, period ORDER BY released_at, line_id)
)
SELECT site_id, released_at, count(*) FILTER (is_first) AS first_published,
       count(*) FILTER (NOT is_first AND NOT is_same) AS revised,
       count(*) FILTER (NOT is_first AND is_same) AS repeated
FROM compared
GROUP BY site_id, released_at
"""

SERIES_REVISION_SIZES = f"""
WITH {KEYED_CTE}, steps AS (
    SELECT series_id, year, period,
           nullif(value - lag(value) OVER (PARTITION BY series_id, year, period
                                           ORDER BY released_at, line_id), 0) AS move
    FROM keyed
    WHERE value IS NOT NULL
)
SELECT series_id, count(DISTINCT (year, period)) AS observations,
       count(DISTINCT (year, period)) FILTER (move IS NOT NULL) AS revised, count(move) AS moves,
       avg(move) AS mean_revision, avg(abs(move)) AS mean_absolute_revision
FROM steps
GROUP BY series_id
"""

REPRINT_CONFLICTS = f"""
WITH {KEYED_CTE}, by_site AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY series_id, year, period, site_id
                               ORDER BY released_at DESC, line_id DESC) = 1
)
SELECT series_id, year, period, count(value) AS sites, min(value) AS lowest, max(value) AS highest
FROM by_site
GROUP BY series_id, year, period
HAVING min(value) < max(value)
"""
