"""Ingestion audits covering directory listings, downloads, buckets and bucket events."""
