"""Batch jobs, grouped into subpackages by purpose.

Each subpackage contains jobs that take DataFrames and paths. Its `queries` module wraps them as
`(spark, data_dir)` entry points that read a directory of input tables. Jobs that persist output
write to `out`, from which a later run resumes, or by default to a new scratch directory. Its
`sql` module provides equivalent DuckDB queries as a reference for the tests.
"""
