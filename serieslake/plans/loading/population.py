"""Population record loading, and detection of revisions and schema drift in API responses."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions import documents, responses
from serieslake.operators.differences import explode_versions, diff_versions
from serieslake.operators.staging import staged
from serieslake.operators.tasks import run_concurrently, repartition_small_scan
from serieslake.operators.timelines import Timeline, along_timelines
from serieslake.sources import population
from serieslake.sources.objects import ObjectSource
from serieslake.sources.tables import MergeTable, publish
from serieslake.sources.web import BAD_BODY, HTTP_ERROR

_POPULATION_KEY = ["id_nation", "year"]
_POPULATION_SCHEMA = (
    "site_id bigint, id_nation string, year string, population bigint, fetch_id bigint,"
    " fetched_at timestamp_ntz, pos int"
)


class ParsedResponses(NamedTuple):
    """Typed records from valid responses, and quarantined responses with a `reason`."""

    records: DataFrame
    quarantine: DataFrame


def load_snapshots(sites: DataFrame, objects: ObjectSource, path: str) -> DataFrame:
    """Store the records of all snapshots as one typed table.

    A file that is not a valid JSON array produces one row of nulls flagged as `corrupt`.
    """
    return publish(
        population.explode_typed_records(population.read_snapshots(sites, objects)),
        path,
    )


def parse_responses(api_responses: DataFrame, output_dir: str) -> ParsedResponses:
    """Validate each response envelope once and overwrite the `records` and `quarantine` tables."""
    is_invalid = F.col("records").isNull()
    reason = (
        F.when(responses.is_successful(), BAD_BODY)
        .otherwise(HTTP_ERROR)
        .alias("reason")
    )
    parsed = population.with_records(api_responses)
    with staged(
        parsed.withColumn("body", F.when(is_invalid, F.col("body"))), "envelopes"
    ) as envelopes:
        valid_responses = repartition_small_scan(
            envelopes.filter(~is_invalid), ["fetch_id"]
        )
        records = population.explode_typed_records(valid_responses).select(
            "fetch_id", "pos", "site_id", *population.RECORD_COLUMNS
        )
        rejected = envelopes.filter(is_invalid).select(*api_responses.columns, reason)
        tables = run_concurrently(
            api_responses.sparkSession,
            lambda: publish(records, f"{output_dir}/records"),
            lambda: publish(rejected, f"{output_dir}/quarantine"),
        )
    return ParsedResponses(*tables)


class PopulationTable:
    """A stored table with the latest population for every site, nation and year ever seen.

    Unlike a snapshot, it retains years that the API no longer returns. Merges are idempotent and
    order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        order_by = [*responses.FETCH_ORDER, "pos"]
        self._table = MergeTable(
            spark, path, _POPULATION_SCHEMA, ["site_id", *_POPULATION_KEY], order_by
        )

    def merge(self, api_responses: DataFrame, batch_name: str | None = None) -> None:
        """Upsert a batch of responses. A named batch is skipped if it was already merged."""
        records = population.extract_population(
            population.filter_valid_responses(api_responses)
        )
        self._table.merge(records.dropna(subset=_POPULATION_KEY), batch_name)

    def batches(self) -> set[str]:
        """Return the names of the merged batches."""
        return self._table.batches()

    def read(self) -> DataFrame:
        """Return each population value with the `fetch_id` of its source response."""
        return self._table.read().drop("fetched_at", "pos")


def detect_revisions(api_responses: DataFrame) -> DataFrame:
    """Return the values added, removed or revised between a site's consecutive valid responses.

    Most responses match the previous one and are filtered out before their records are exploded.
    """
    previous = F.col("previous")
    current = F.col("records")

    def diff_responses(valid_responses: DataFrame, timeline: Timeline) -> DataFrame:
        versions = (
            timeline.with_previous(valid_responses, "records", "previous")
            .filter(current != previous)
            .select(
                "fetch_id", "site_id", explode_versions(previous, current, "records")
            )
        )
        records = population.extract_population(versions).dropna(subset=_POPULATION_KEY)
        return diff_versions(
            records, ["fetch_id", *_POPULATION_KEY, "site_id"], "pos", "population"
        )

    return along_timelines(
        population.filter_valid_responses(api_responses),
        ["site_id"],
        responses.FETCH_ORDER,
        diff_responses,
        counted_on=api_responses,
    )


def detect_schema_drift(api_responses: DataFrame) -> DataFrame:
    """Count the schema violations that parsing silently tolerates, by site and field.

    `problem` is `missing`, `null`, `wrong_type` or `undeclared`. A site returns mostly the same
    records every day, so identical records are aggregated first and inspected only once.
    """
    declared_names = [field.name for field in population.RECORD_FIELDS]
    findings = F.concat(
        F.array(
            *(
                _drift_struct(F.lit(field.name), _classify_field_drift(field))
                for field in population.RECORD_FIELDS
            )
        ),
        F.transform(
            F.array_except("names", F.lit(declared_names)),
            lambda name: _drift_struct(name, F.lit("undeclared")),
        ),
    )
    distinct_records = (
        population.filter_valid_responses(api_responses)
        .select("site_id", "fetched_at", F.explode("records").alias("record"))
        .filter(F.col("record").isNotNull())
        .groupBy("site_id", "record")
        .agg(
            F.count("*").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return (
        distinct_records.withColumn("names", F.json_object_keys("record"))
        .withColumn("values", documents.members(F.col("record"), *declared_names))
        .select("site_id", "records", "first_seen", "last_seen", F.inline(findings))
        .filter(F.col("problem").isNotNull())
        .groupBy("site_id", "member", "problem")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _classify_field_drift(field: population.RecordField) -> Column:
    value = F.col("values")[field.name]
    if field.data_type == "string":
        has_expected_type = documents.is_string(value)
    else:
        has_expected_type = documents.is_integer(value, field.data_type)
    return (
        F.when(~F.array_contains("names", field.name), "missing")
        .when(F.is_variant_null(value), "null")
        .when(~has_expected_type, "wrong_type")
    )


def _drift_struct(field_name: Column, problem: Column) -> Column:
    return F.struct(field_name.alias("member"), problem.alias("problem"))
