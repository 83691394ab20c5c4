"""Fail-fast mirroring: dated runs that copy files in listing order and stop at the first error."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.content import has_changed
from serieslake.operators.joins import salted_join
from serieslake.operators.ranking import get_first_per_group
from serieslake.operators.staging import CheckpointFn, staging_area
from serieslake.plans.ingest import mirror
from serieslake.sources.objects import OBJECT_KEY, ObjectStore
from serieslake.sources.tables import MergeTable
from serieslake.sources.web import WebSources

_RUN_KEYS = ["site_id", "run_date"]
_LEDGER_SCHEMA = "site_id bigint, run_date date, listed bigint, written bigint, stopped_on string, error string"
# For each object key, the latest run that processed it and whether that run had to write it.
_VISITS_SCHEMA = "site_id bigint, object_key string, run_date date, written boolean"


def get_recorded_runs(sites: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Return one row per site and `run_date` on which its directory listing was requested."""
    run_dates = listing_pages.select(
        "site_id",
        F.col("url").alias("base_url"),
        F.to_date("fetched_at").alias("run_date"),
    )
    return sites.join(run_dates.distinct(), ["site_id", "base_url"])


def run_in_order(
    runs: DataFrame,
    web: WebSources,
    store: ObjectStore,
    ledger_path: str,
    retry_failed: bool = False,
) -> DataFrame:
    """Execute `runs` (sites with a `run_date`) and return the ledger of all runs.

    Dates are processed sequentially, with all sites for a date processed together. Files copied
    before a run's first failure are kept, and the next run catches up. The ledger records the
    number of files `listed` and `written`, the file the run `stopped_on`, and the `error` for that
    file or for the listing.

    Runs already in the ledger are skipped; with `retry_failed`, only successful ones are skipped.
    An out-of-order run is still executed, but does not overwrite files processed by a later-dated
    run. Writes are logged ahead, so a restart after an interruption at any step copies nothing
    twice and produces the same ledger.
    """
    spark = runs.sparkSession
    ledger = MergeTable(spark, ledger_path, _LEDGER_SCHEMA, _RUN_KEYS)
    visits = MergeTable(spark, f"{ledger_path}/visits", _VISITS_SCHEMA, OBJECT_KEY)
    completed_runs = ledger.read().filter(
        F.isnull("error") if retry_failed else F.lit(True)
    )
    pending_runs = runs.join(completed_runs, _RUN_KEYS, "left_anti").select(
        *_RUN_KEYS, "base_url", "key_prefix"
    )
    with staging_area(spark, "listings") as checkpoint_listings:
        listings = checkpoint_listings(mirror.fetch_listings(pending_runs, web))
        for (run_date,) in sorted(listings.select("run_date").distinct().collect()):
            with staging_area(spark, "dated-run") as checkpoint_fn:
                ledger.merge(
                    _run_one_date(run_date, listings, web, store, visits, checkpoint_fn)
                )
    return ledger.read()


def _run_one_date(
    run_date: date,
    listings: DataFrame,
    web: WebSources,
    store: ObjectStore,
    visits: MergeTable,
    checkpoint_fn: CheckpointFn,
) -> DataFrame:
    """Copy the files for one run date and return its ledger rows."""
    is_run_date = F.col("run_date") == run_date
    listings = listings.filter(is_run_date)
    file_metadata = store.describe_and_remember(
        mirror.explode_listed_files(listings), checkpoint_fn
    )
    # Reapply the date filter after the checkpoint so Spark can skip recordings from other dates.
    fetched = web.files.fetch_in_order(
        file_metadata.filter(is_run_date), "site_id", "pos", checkpoint_fn
    )
    fetched = fetched.withColumn(
        "differs", has_changed(F.col("md5"), F.col("stored_md5"))
    )
    fetched = checkpoint_fn(
        fetched.withColumn("content", F.when(F.col("differs"), F.col("content")))
    )

    failed = fetched.filter(F.isnotnull("error")).select(
        "site_id", "pos", "name", "error"
    )
    first_failures = get_first_per_group(failed, ["site_id"], [F.asc("pos")])
    first_failures = first_failures.toDF(
        "site_id", "stop_pos", "stopped_on", "stop_error"
    )
    files = fetched.select(*OBJECT_KEY, "run_date", "pos", "differs")
    processed = salted_join(files, first_failures, ["site_id"], ["pos"], "left")
    processed = processed.filter("stop_pos is null or pos < stop_pos")

    writes = visits.merge(_get_new_visits(processed, visits)).filter("written")
    mirror.put_files(
        fetched.filter("differs").join(writes, list(OBJECT_KEY), "left_semi"), store
    )
    return (
        listings.select(*_RUN_KEYS, F.array_size("names").alias("listed"), "error")
        .join(
            writes.groupBy("site_id").agg(F.count("*").alias("written")),
            "site_id",
            "left",
        )
        .join(first_failures, "site_id", "left")
        .withColumn("error", F.coalesce("error", "stop_error"))
        .fillna(0, ["listed", "written"])
    )


def _get_new_visits(processed: DataFrame, visits: MergeTable) -> DataFrame:
    """Return files no later run has processed, preserving `written` from this run's past attempts."""
    last_visits = visits.read().toDF(*OBJECT_KEY, "last_date", "last_written")
    is_write_logged = F.col("last_date").eqNullSafe(F.col("run_date")) & F.col(
        "last_written"
    )
    return (
        processed.join(last_visits, list(OBJECT_KEY), "left")
        .filter("last_date is null or last_date <= run_date")
        .withColumn("written", F.col("differs") | is_write_logged)
    )
