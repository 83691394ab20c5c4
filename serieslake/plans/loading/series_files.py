"""Full and incremental loads of mirrored series files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions import cells, responses
from serieslake.functions.content import has_changed
from serieslake.operators.differences import explode_versions, diff_versions
from serieslake.operators.ranking import get_latest_per_group
from serieslake.operators.staging import staged, staging_area
from serieslake.sources.delimited import file_cells, parse_file_lines, series_lines
from serieslake.sources.objects import OBJECT_KEY
from serieslake.sources.observations import OBSERVATION_KEY
from serieslake.sources.tables import GroupTable, publish

_TABLE_SCHEMA = (
    "site_id bigint, series_id string, year int, period string, value double, reloaded boolean,"
    " file_md5 string"
)


def load_all_files(stored_objects_df: DataFrame, path: str) -> DataFrame:
    """Write all series files to one typed table, keeping each row's object key and line number."""
    files_df = stored_objects_df.filter(_is_series_file()).select(
        *OBJECT_KEY, "content"
    )
    return publish(series_lines(files_df), path)


def load_with_labels(stored_objects_df: DataFrame, path: str) -> DataFrame:
    """Write every row that has a series ID and year, enriched with `title` and `period_label`.

    These are joined from `<stem>.catalog.tsv` and `<stem>.periods.tsv` in the same bucket, where
    the stem is the row's object key before its last `.data.`. For duplicate lookup codes, the last
    row is kept. `series_known` and `period_known` distinguish an unmatched code from a matched one
    with no title or label.
    """
    objects_df = stored_objects_df.select(*OBJECT_KEY, "content")
    stem = F.regexp_extract("object_key", r"(?s)\A(.*)\.data\.", 1)
    rows_df = series_lines(
        objects_df.filter(_is_series_file()).withColumn("stem", stem)
    )
    with staging_area(objects_df.sparkSession, "lookups") as stage:
        titles_df = stage(
            _read_lookup_table(objects_df, ".catalog.tsv", "series_id", "title")
        )
        labels_df = stage(
            _read_lookup_table(objects_df, ".periods.tsv", "period", "label")
        )
        labelled_df = (
            rows_df.dropna(subset=["series_id", "year"])
            .join(titles_df, ["site_id", "stem", "series_id"], "left")
            .join(labels_df, ["site_id", "stem", "period"], "left")
            .select(
                *OBJECT_KEY,
                "line_no",
                *OBSERVATION_KEY,
                "value",
                "title",
                F.col("label").alias("period_label"),
                F.isnotnull("title_line").alias("series_known"),
                F.isnotnull("label_line").alias("period_known"),
            )
        )
        return publish(labelled_df, path)


def infer_schemas(stored_objects_df: DataFrame) -> DataFrame:
    """Infer each column's name and narrowest type in every tab-separated file, without sampling."""
    files_df = stored_objects_df.filter(
        _is_series_file() | F.col("object_key").endswith(".tsv")
    )
    return (
        file_cells(files_df.select(*OBJECT_KEY, "content"))
        .groupBy(*OBJECT_KEY, "pos", "column_name")
        .agg(
            cells.common_type(F.col("cell")).alias("inferred_type"),
            F.count_if(F.col("cell") != "").alias("filled_cells"),
        )
    )


def get_latest_downloads(sites_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Return `site_id` and `content` for the latest valid download of each site's series file."""
    file_name = F.substr("data_key", F.length("key_prefix") + 1)
    series_urls_df = sites_df.filter(
        F.col("data_key").startswith(F.col("key_prefix"))
    ).select("site_id", F.concat("base_url", file_name).alias("url"))
    valid_df = downloads_df.filter(responses.is_valid_response("content"))
    candidates_df = valid_df.join(series_urls_df, ["site_id", "url"], "left_semi")
    latest_df = get_latest_per_group(candidates_df, ["site_id"], responses.FETCH_ORDER)
    return latest_df.select("site_id", "content")


def diff_rows(old_files_df: DataFrame, new_files_df: DataFrame) -> DataFrame:
    """Return the observations added, removed or revised between each site's old and new file.

    Values are compared as strings, and the last row is kept for duplicate keys. A missing old file
    is treated as empty. Byte-identical files are skipped without parsing.
    """
    old_content = F.col("old")
    new_content = F.col("content")
    versions_df = (
        new_files_df.join(
            old_files_df.withColumnRenamed("content", "old"), "site_id", "left"
        )
        .filter(~new_content.eqNullSafe(old_content))
        .select("site_id", explode_versions(old_content, new_content, "content"))
    )
    rows_df = series_lines(versions_df, value_as_text=True).dropna(
        subset=list(OBSERVATION_KEY)
    )
    return diff_versions(rows_df, ["site_id", *OBSERVATION_KEY], "line_no", "value")


class SeriesTable:
    """A typed table of each site's observations, kept in sync with the site's series file.

    In addition to its data rows, each site has one row holding the source file's checksum. Data and
    checksum are committed atomically, so they stay consistent if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = GroupTable(spark, path, _TABLE_SCHEMA, ["site_id"])

    def load(self, files_df: DataFrame) -> None:
        """Run the initial load from one file per site. Do nothing if the table already exists."""
        if not self._table.exists():
            self._replace(files_df, reloaded=False)

    def reload_changed(self, files_df: DataFrame) -> None:
        """Overwrite the rows of sites whose file has changed. No other rows are rewritten."""
        checksums_df = self._table.read().filter(F.col("file_md5").isNotNull())
        joined_df = files_df.join(
            checksums_df.select("site_id", "file_md5"), "site_id", "left"
        )
        changed_df = joined_df.filter(has_changed(F.md5("content"), F.col("file_md5")))
        with staged(
            changed_df.select("site_id", "content"), "changed-files"
        ) as new_files_df:
            if not new_files_df.isEmpty():
                self._replace(new_files_df, reloaded=True)

    def read(self) -> DataFrame:
        """Return rows with a series ID and year; `reloaded` flags those replacing the initial load."""
        return self._table.read().filter(F.col("file_md5").isNull()).drop("file_md5")

    def _replace(self, files_df: DataFrame, reloaded: bool) -> None:
        observations_df = series_lines(files_df).dropna(subset=["series_id", "year"])
        checksums_df = files_df.select("site_id", F.md5("content").alias("file_md5"))
        rows_df = observations_df.unionByName(checksums_df, allowMissingColumns=True)
        self._table.replace(files_df, rows_df.withColumn("reloaded", F.lit(reloaded)))


def _read_lookup_table(
    objects_df: DataFrame, suffix: str, key_col: str, value_col: str
) -> DataFrame:
    """Parse lookup files ending in `suffix`, keeping the last row per site, `stem` and `key_col`.

    Each row holds `value_col` and its source line number as `<value_col>_line`.
    """
    stem = F.left("object_key", F.length("object_key") - len(suffix)).alias("stem")
    files_df = objects_df.filter(F.col("object_key").endswith(suffix)).select(
        "site_id", stem, "content"
    )
    rows_df = parse_file_lines(
        files_df, {key_col: cells.text, value_col: cells.text}
    ).dropna(subset=[key_col])
    deduplicated_df = get_latest_per_group(
        rows_df, ["site_id", "stem", key_col], ["line_no"]
    )
    return deduplicated_df.withColumnRenamed("line_no", f"{value_col}_line")


def _is_series_file() -> Column:
    return F.col("object_key").contains(".data.")
