"""DuckDB reference query used to test the object export."""

EXPORT_OBJECTS = """
WITH judged AS (
    SELECT *,
           len([s FOR s IN string_split(object_key, '/')
                IF s IN ('', '.', '..') OR strlen(s) > 255]) = 0
           AND NOT EXISTS (SELECT 1 FROM stored_objects other
                           WHERE other.site_id = o.site_id
                             AND starts_with(other.object_key, o.object_key || '/')) AS ok
    FROM stored_objects o
)
SELECT site_id, object_key, if(ok, 'written', 'rejected') AS outcome,
       if(ok, content_type, NULL) AS content_type,
       if(ok, octet_length(content), NULL) AS size_bytes,
       if(ok, md5(content), NULL) AS md5
FROM judged
"""
