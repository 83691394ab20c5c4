"""Readers and writers: input tables, text files, the web, object stores and result tables."""
