"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NOT_SPACE}+")), F.lit(0)).cast(
        "long"
    )


def assign_fold(doc_id: Column, num_folds: int = 5) -> Column:
    """Assign a document to an evaluation fold by hashing its id, or to -1 if the id is null."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % num_folds, F.lit(-1))


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names with dots or backticks resolve correctly."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def document_key(digest: Column | None = None) -> Column:
    """Build the `document` sort key, which orders by id (nulls last) and then by text hash."""
    digest = F.xxhash64("text") if digest is None else digest
    doc_id = F.col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        digest.alias("digest"),
    )
    return F.struct(*fields).alias("document")


def replace_text(df: DataFrame, text: Column, length_column: str | None) -> DataFrame:
    """Unpack `row`, overwriting its text and optional length column where `text` is not null."""
    row = F.col("row").withField("text", F.coalesce(text, "row.text"))
    if length_column:
        row = row.withField(
            length_column, F.coalesce(F.length(text), f"row.{length_column}")
        )
    return df.select(row.alias("row")).select("row.*")


def prepare_texts(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select task inputs: `doc_id` as a long, `text` as valid UTF-8 and a unique `serial` id."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
        F.monotonically_increasing_id().alias("serial"),
        *extra_columns,
    )
