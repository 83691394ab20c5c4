"""Helpers for working with input tables as Python rows, Parquet files and DuckDB views."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from serieslake.sources.lake import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def march_timestamp(day, hour=0, minute=0, second=0, microsecond=0):
    """Return a naive datetime in March 2025."""
    return datetime(2025, 3, day, hour, minute, second, microsecond)


def column_names(table_name):
    """Return the column names of an input table."""
    return _to_arrow_table(table_name, []).column_names


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from tuples using an input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def append_rows(data_dir, table_name, rows):
    """Append tuples to a table in `data_dir` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(table_name, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"part-{part_number}.parquet")


def load(data_dir):
    """Load each input table as a list of rows that expose columns as attributes."""

    def read_rows(table_name):
        table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    return SimpleNamespace(
        **{table_name: read_rows(table_name) for table_name in SCHEMAS}
    )


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in `data_dir` and return (column names, rows)."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        rows = connection.execute(statement).fetchall()
        return [column[0] for column in connection.description], rows


def _to_arrow_table(table_name, rows):
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
