"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`.

A site pairs a web directory of statistical files with a population API and has its own bucket, so
objects are keyed by `site_id` and `object_key`. Timestamps are UTC. IDs increase in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.operators.tasks import repartition_small_scan, task_count

_REQUEST_SCHEMA = (
    "fetch_id bigint, site_id bigint, url string, fetched_at timestamp_ntz, status int"
)

SCHEMAS = {
    "sites": (
        "site_id bigint, base_url string, key_prefix string, data_key string, api_url string,"
        " snapshot_key string"
    ),
    "listing_pages": f"{_REQUEST_SCHEMA}, html string",
    "file_downloads": f"{_REQUEST_SCHEMA}, content binary",
    "api_responses": (
        "fetch_id bigint, site_id bigint, fetched_at timestamp_ntz, status int, body string"
    ),
    "stored_objects": (
        "site_id bigint, object_key string, content binary, content_type string,"
        " modified_at timestamp_ntz"
    ),
    "object_events": (
        "event_id bigint, site_id bigint, event_time timestamp_ntz, event_name string,"
        " object_key string, size_bytes bigint, md5 string"
    ),
    "observations": (
        "line_id bigint, site_id bigint, released_at timestamp_ntz, series_id string, year int,"
        " period string, value string, footnote_codes string"
    ),
    "population": (
        "id_nation string, nation string, id_year int, year string, population bigint,"
        " slug_nation string"
    ),
}

# Each micro-batch reads the tables it updates, so process a backlog in a few large batches.
_BATCH_BYTES_PER_TASK = 1 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_payloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of pages, response bodies or files for a job that processes every payload.

    Payloads compress so well that a single input split can take minutes to process, so small
    tables are repartitioned across all cores.
    """
    df = read_table(spark, data_dir, name)
    return repartition_small_scan(df, df.columns[:2])


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read site configuration from Parquet or a `.json` file containing an array of objects.

    It is often written by hand, so raise ValueError for a missing setting or duplicate `site_id`.
    """
    reader = spark.read.schema(SCHEMAS["sites"])
    is_json = path.endswith(".json")
    sites = (
        reader.json(path, multiLine=True, mode="FAILFAST")
        if is_json
        else reader.parquet(path)
    )
    missing = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in sites.columns)
    )
    if (
        site := sites.select("site_id", missing.alias("unset"))
        .filter(F.col("unset") != "")
        .first()
    ):
        raise ValueError(f"Site {site.site_id} in {path} lacks {site.unset}.")
    if site := sites.groupBy("site_id").count().filter(F.col("count") > 1).first():
        raise ValueError(f"Site {site.site_id} is listed more than once in {path}.")
    return sites


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, with micro-batches sized to the cluster."""
    # A glob pattern also matches a single file; a plain path would have to be a directory.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", _BATCH_BYTES_PER_TASK * task_count(spark))
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
