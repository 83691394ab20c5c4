"""Parse population records from JSON files, stored snapshots and API responses."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions import documents, responses
from serieslake.functions.evaluation import evaluate_once
from serieslake.sources.objects import ObjectSource, read_site_objects


class RecordField(NamedTuple):
    """A JSON field's name, data type and output column."""

    name: str
    data_type: str
    column: str


# Population record fields, as named by the API.
RECORD_FIELDS = (
    RecordField("ID Nation", "string", "id_nation"),
    RecordField("Nation", "string", "nation"),
    RecordField("ID Year", "int", "id_year"),
    RecordField("Year", "string", "year"),
    RecordField("Population", "bigint", "population"),
    RecordField("Slug Nation", "string", "slug_nation"),
)
RECORD_COLUMNS = tuple(field.column for field in RECORD_FIELDS)

_RECORD_SCHEMA = ", ".join(
    f"`{field.name}` {field.data_type}" for field in RECORD_FIELDS
)


def read_population_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain a UTF-8 JSON array, possibly multiline, as one row per element.

    Returns `file` plus the columns added by `explode_typed_records`.
    """
    text = F.regexp_replace(
        F.try_validate_utf8(F.col("content").cast("string")), r"\A\uFEFF", ""
    )
    files = spark.read.format("binaryFile").load(path).withColumn("document", text)
    records = evaluate_once(documents.array_records(F.col("document"))).alias("records")
    return explode_typed_records(files.select(F.col("path").alias("file"), records))


def explode_typed_records(df: DataFrame) -> DataFrame:
    """Explode the `records` array into rows with `pos`, `corrupt` and `RECORD_COLUMNS`.

    A null array, such as from an invalid document, produces one null record flagged as `corrupt`.
    """
    exploded = df.select(
        *(name for name in df.columns if name != "records"),
        F.posexplode(F.coalesce("records", F.array(F.lit(None)))).alias(
            "pos", "record"
        ),
        F.col("records").isNull().alias("corrupt"),
    )
    parsed = exploded.withColumn("record", parse_record(F.col("record")))
    return parsed.select("*", "record.*").drop("record")


def read_snapshots(sites: DataFrame, source: ObjectSource) -> DataFrame:
    """Return each stored snapshot's `site_id` and `records` (null if it is not a JSON array)."""
    document = F.try_validate_utf8(F.col("content").cast("string"))
    return (
        read_site_objects(sites, source, "snapshot_key")
        .select("site_id", document.alias("document"))
        .select(
            "site_id",
            evaluate_once(documents.array_records(F.col("document"))).alias("records"),
        )
    )


def with_records(api_responses: DataFrame) -> DataFrame:
    """Add a `records` column, which is null if the request failed or the body is invalid."""
    records = F.when(
        responses.is_successful(), documents.envelope_records(F.col("body"))
    )
    return api_responses.withColumn("records", evaluate_once(records))


def filter_valid_responses(api_responses: DataFrame) -> DataFrame:
    """Return successful responses whose body is a valid envelope, with their `records`."""
    parsed = with_records(api_responses.filter(responses.is_valid_response("body")))
    return parsed.filter(F.col("records").isNotNull()).drop("status", "body")


def parse_record(record: Column) -> Column:
    """Parse a JSON record into a struct of `RECORD_COLUMNS`.

    Non-string values in string fields are preserved as raw JSON text. Non-integer or out-of-range
    values in integer fields become null, as do missing fields.
    """
    string_fields = [
        field.name for field in RECORD_FIELDS if field.data_type == "string"
    ]

    def restore_raw(struct: Column, raw_values: Column) -> Column:
        for index, name in enumerate(string_fields):
            struct = struct.withField(f"`{name}`", raw_values[index])
        return struct

    parsed = documents.parse_strict_json(record, _RECORD_SCHEMA)
    # Bind the parsed struct and raw values to lambda variables so each is evaluated only once.
    lossless = F.zip_with(
        F.array(parsed),
        F.array(documents.extract_raw_fields(record, *string_fields)),
        restore_raw,
    )
    fields_ddl = ", ".join(
        f"{field.column}: {field.data_type}" for field in RECORD_FIELDS
    )
    result = F.when(documents.may_have_lossy_number(record), lossless[0]).otherwise(
        parsed
    )
    return result.cast(f"struct<{fields_ddl}>")


def extract_population(df: DataFrame, integer_nations: bool = True) -> DataFrame:
    """Explode the `records` array into rows with `pos`, `id_nation`, `year` and `population`.

    Nation and year form the key, so they are null unless the JSON value is a string or an integer
    (read as text). A row without records produces one row with nulls in all four columns.
    """
    keep_cols = [name for name in df.columns if name != "records"]
    record, parsed = F.col("record"), F.col("typed")

    def extract_key(field_name: str, column: str, allow_integers: bool) -> Column:
        is_integer = F.lit(allow_integers) & parsed[column].rlike(r"\A-?[0-9]++\z")
        is_string = documents.is_string_field(record, field_name, parsed[column])
        return F.when(is_integer | is_string, parsed[column]).alias(column)

    return (
        df.select(*keep_cols, F.posexplode_outer("records").alias("pos", "record"))
        .withColumn("typed", evaluate_once(parse_record(record)))
        .select(
            *keep_cols,
            "pos",
            extract_key("ID Nation", "id_nation", integer_nations),
            extract_key("Year", "year", allow_integers=True),
            "typed.population",
        )
    )
