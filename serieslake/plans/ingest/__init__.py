"""Ingestion of web files and API snapshots into each site's bucket."""
