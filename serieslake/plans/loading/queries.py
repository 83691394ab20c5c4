"""Entry points for the load jobs, which run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serieslake.folders import make_scratch_path
from serieslake.plans.loading import observations, population, series_files
from serieslake.plans.loading.batches import merge_backlog
from serieslake.sources.lake import read_payloads, read_table, read_tables
from serieslake.sources.objects import ObjectTable, read_site_objects
from serieslake.sources.tables import publish


def clean_observations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return deduplicated, trimmed and typed rows, with the reason for any that were quarantined."""
    raw_df = read_table(spark, data_dir, "observations")
    return observations.validate_observations(
        raw_df, out or make_scratch_path(spark, "validated")
    ).all_lines()


def observation_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert all rows in arrival order and return the current observations table."""
    target = observations.CurrentObservations(
        spark, out or make_scratch_path(spark, "observations")
    )
    merge_backlog(read_table(spark, data_dir, "observations"), "line_id", target)
    return target.table.read()


def observation_revision_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return every published value of each observation with its validity interval."""
    history_df = observations.build_revision_history(
        read_table(spark, data_dir, "observations")
    )
    return publish(history_df, out or make_scratch_path(spark, "revision-history"))


def load_series_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all mirrored series files as typed rows with lineage columns."""
    objects_df = read_table(spark, data_dir, "stored_objects")
    return series_files.load_all_files(
        objects_df, out or make_scratch_path(spark, "series-lines")
    )


def labelled_observations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all mirrored series files, enriched with titles and labels from their lookup tables."""
    objects_df = read_table(spark, data_dir, "stored_objects")
    return series_files.load_with_labels(
        objects_df, out or make_scratch_path(spark, "labelled-lines")
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of every mirrored tab-separated file."""
    return series_files.infer_schemas(read_table(spark, data_dir, "stored_objects"))


def incremental_series_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the stored series files, apply the latest downloads and return the resulting rows."""
    stored_df, downloaded_df = _read_stored_and_downloaded_files(spark, data_dir)
    table = series_files.SeriesTable(
        spark, out or make_scratch_path(spark, "series-table")
    )
    table.load(stored_df)
    table.reload_changed(downloaded_df)
    return table.read()


def changed_file_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level diff between each site's stored series file and its latest download."""
    return series_files.diff_rows(*_read_stored_and_downloaded_files(spark, data_dir))


def load_population_snapshots(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load every stored snapshot as typed records, flagging corrupt files."""
    sites_df = read_table(spark, data_dir, "sites")
    objects = ObjectTable(read_payloads(spark, data_dir, "stored_objects"))
    return population.load_snapshots(
        sites_df, objects, out or make_scratch_path(spark, "records")
    )


def unwrap_api_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse every valid API response into typed records."""
    responses_df = read_payloads(spark, data_dir, "api_responses")
    output_dir = out or make_scratch_path(spark, "unwrapped")
    return population.parse_responses(responses_df, output_dir).records


def population_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert all API responses in arrival order and return the population table."""
    target = population.PopulationTable(
        spark, out or make_scratch_path(spark, "population")
    )
    merge_backlog(read_payloads(spark, data_dir, "api_responses"), "fetch_id", target)
    return target.read()


def population_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population values that each API response added, removed or revised."""
    return population.detect_revisions(read_payloads(spark, data_dir, "api_responses"))


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each site's API records drift from the declared schema, and when it began."""
    return population.detect_schema_drift(
        read_payloads(spark, data_dir, "api_responses")
    )


def _read_stored_and_downloaded_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sites_df, downloads_df = read_tables(spark, data_dir, "sites", "file_downloads")
    objects = ObjectTable(read_table(spark, data_dir, "stored_objects"))
    return read_site_objects(
        sites_df, objects, "data_key"
    ), series_files.get_latest_downloads(sites_df, downloads_df)
