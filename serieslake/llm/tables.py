"""The input tables of the corpus jobs: one Parquet file or folder each, named `<table>.parquet`.

- `documents`: `doc_id`, `text`, `lang`, `source` and `n_chars`.
- `labels`: `doc_id` and `toxic` (0 or 1), for a subset of the documents.
- `embeddings`: `vec_id` and the array `embedding`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
