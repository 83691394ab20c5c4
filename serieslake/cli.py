"""Ingest published statistical series, report on them, and query the recorded tables."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.catalog import QUERIES, QUERIES_WITH_OUTPUT
from serieslake.plans.ingest.daily import run_daily
from serieslake.plans.ingest.dated_runs import run_in_order
from serieslake.plans.ingest.mirror import preview_sync, sync_mirror
from serieslake.plans.ingest.snapshots import snapshot_apis
from serieslake.plans.reports.standard import RANKINGS, write_reports
from serieslake.session import build_session
from serieslake.sources.lake import SCHEMAS, read_sites
from serieslake.sources.objects import ObjectStore
from serieslake.sources.observations import read_observation_files
from serieslake.sources.population import read_population_files
from serieslake.sources.web import LiveFetcher, WebSources
from serieslake.streaming.refresh import StoreEventConsumer


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command to completion, then return exit code 1 if any request failed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "query"
        and options.out
        and options.name not in QUERIES_WITH_OUTPUT
    ):
        parser.error(f"{options.name} keeps no tables; use --result to save its rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("serieslake").setLevel(logging.INFO)
    return options.run(spark or build_session(f"serieslake {options.command}"), options)


def _run_mirror_command(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.dry_run:
        _show(
            preview_sync(*_set_up_ingestion(spark, options)).orderBy("site_id"), options
        )
        return 0
    if options.ledger:
        return _run_mirror_in_order_command(spark, options)
    run = sync_mirror(*_set_up_ingestion(spark, options))
    _show(run.files.groupBy("action").count().orderBy("action"), options)
    return _report_failures(run.failures, options)


def _run_mirror_in_order_command(
    spark: SparkSession, options: argparse.Namespace
) -> int:
    sites, web, store = _set_up_ingestion(spark, options)
    today = F.lit(datetime.now(timezone.utc).date())
    scheduled_runs = sites.withColumn("run_date", today)
    ledger = run_in_order(scheduled_runs, web, store, options.ledger, retry_failed=True)
    runs = ledger.filter(F.col("run_date") == today)
    _show(runs.orderBy("site_id"), options)
    return _report_failures(runs.filter(F.col("error").isNotNull()), options)


def _run_snapshot_command(spark: SparkSession, options: argparse.Namespace) -> int:
    run = snapshot_apis(*_set_up_ingestion(spark, options))
    _show(run.outcomes.groupBy("outcome").count().orderBy("outcome"), options)
    return _report_failures(run.failures, options)


def _run_daily_command(spark: SparkSession, options: argparse.Namespace) -> int:
    run = run_daily(*_set_up_ingestion(spark, options), options.out)
    _show(run.reports.by_site().orderBy("site_id"), options)
    return _report_failures(run.failures, options)


def _run_follow_command(spark: SparkSession, options: argparse.Namespace) -> int:
    job = StoreEventConsumer(
        read_sites(spark, options.sites), options.store, options.out
    )
    reader = spark.readStream.format(options.events_format).schema(
        SCHEMAS["object_events"]
    )
    job.start(reader.load(options.events), options.every).awaitTermination()
    _show(job.reports.by_site().orderBy("site_id"), options)
    return 0


def _run_reports_command(spark: SparkSession, options: argparse.Namespace) -> int:
    observations = read_observation_files(
        spark, options.observations, options.infer_types
    )
    population = read_population_files(spark, options.population)
    reports = write_reports(observations, population, options.out, options.rank_by)
    _show(reports.best_years.orderBy("series_id"), options)
    _show(reports.population_statistics, options)
    _show(reports.with_population, options)
    return _report(
        population.filter("corrupt").select("file"), "Corrupt population files", options
    )


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> int:
    output_args = [options.out] if options.out else []
    result = QUERIES[options.name](spark, options.data, *output_args)
    if options.result:
        result.write.parquet(options.result)
    else:
        _show(result, options)
    return 0


def _set_up_ingestion(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, WebSources, ObjectStore]:
    fetcher = LiveFetcher(
        options.user_agent,
        options.timeout,
        tasks=options.fetch_tasks,
        host_rate=options.host_rate,
    )
    return (
        read_sites(spark, options.sites),
        WebSources.live(fetcher),
        ObjectStore(spark, options.store),
    )


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.show, truncate=False)


def _report_failures(failures: DataFrame, options: argparse.Namespace) -> int:
    escaped_keys = ObjectStore(failures.sparkSession, options.store).escaped_keys()
    _report(
        escaped_keys, "Keys that the file system refused, kept in escaped/", options
    )
    return _report(failures, "Failed requests", options)


def _report(errors: DataFrame, label: str, options: argparse.Namespace) -> int:
    """Print any error rows and return the exit code: 1 if there are any, otherwise 0."""
    count = errors.count()
    if not count:
        return 0
    _show(errors, options)
    print(f"{label}: {count}", file=sys.stderr)
    return 1


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--show", type=int, default=20, help="rows to print of each result"
    )

    storage = argparse.ArgumentParser(add_help=False, parents=[common])
    storage.add_argument(
        "--sites", required=True, help="the sites, as Parquet or a .json array"
    )
    storage.add_argument("--store", required=True, help="root of the object store")

    ingestion = argparse.ArgumentParser(add_help=False, parents=[storage])
    ingestion.add_argument(
        "--user-agent", default=LiveFetcher.user_agent, help="with a contact"
    )
    ingestion.add_argument("--timeout", type=float, default=LiveFetcher.timeout_seconds)
    ingestion.add_argument(
        "--fetch-tasks", type=int, help="a fixed number of fetching tasks"
    )
    ingestion.add_argument(
        "--host-rate", type=float, help="most requests a second to one host"
    )

    parser = argparse.ArgumentParser(prog="serieslake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    mirror = commands.add_parser(
        "mirror", parents=[ingestion], help="copy new and changed files"
    )
    mode = mirror.add_mutually_exclusive_group()
    mode.add_argument(
        "--dry-run", action="store_true", help="only tell what would be copied"
    )
    mode.add_argument(
        "--ledger", help="run once a day, stop at a failed file, and record it here"
    )
    mirror.set_defaults(run=_run_mirror_command)

    snapshot = commands.add_parser(
        "snapshot", parents=[ingestion], help="store the APIs' records"
    )
    snapshot.set_defaults(run=_run_snapshot_command)

    daily = commands.add_parser(
        "daily", parents=[ingestion], help="mirror, snapshot and refresh"
    )
    daily.add_argument(
        "--out", required=True, help="folder of the reports and their checkpoint"
    )
    daily.set_defaults(run=_run_daily_command)

    follow = commands.add_parser(
        "follow", parents=[storage], help="refresh on others' writes"
    )
    follow.add_argument(
        "--events", required=True, help="folder in which notifications arrive"
    )
    follow.add_argument(
        "--events-format", choices=("parquet", "json"), default="parquet"
    )
    follow.add_argument(
        "--out", required=True, help="folder of the reports and their checkpoint"
    )
    follow.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    follow.set_defaults(run=_run_follow_command)

    reports = commands.add_parser(
        "reports", parents=[common], help="three reports from text files"
    )
    reports.add_argument(
        "--observations", required=True, help="tab-separated file or folder"
    )
    reports.add_argument("--population", required=True, help="JSON snapshot")
    reports.add_argument("--out", required=True, help="folder of the reports")
    reports.add_argument("--rank-by", choices=RANKINGS, default="text")
    reports.add_argument(
        "--infer-types", action="store_true", help="parse values before ranking"
    )
    reports.set_defaults(run=_run_reports_command)

    query = commands.add_parser(
        "query",
        parents=[common],
        help="run a query on a folder of input tables",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--out", help="folder of the job's own tables; a later run resumes there"
    )
    query.add_argument("--result", help="new folder for the returned rows, as Parquet")
    query.set_defaults(run=_run_query_command)
    return parser
