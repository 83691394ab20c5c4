"""TSV parsing for unquoted UTF-8 files with a header row and space-padded names and values.

Each file is parsed using its own header. `read_tsv` scans files of any size and lets Spark split
them. The other parsers take a DataFrame with one whole file per row in `content`; its remaining
columns must uniquely identify each file. Small files are parsed without a shuffle, and only large
files are split into blocks and repartitioned.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from serieslake.functions import cells
from serieslake.functions.evaluation import evaluate_once
from serieslake.operators.calls import call_per_row
from serieslake.operators.joins import lookup_join
from serieslake.operators.staging import CheckpointFn, checkpoint
from serieslake.operators.tasks import repartition_evenly, shuffle_task_count
from serieslake.sources.files import read_first_line

ColumnParsers = Mapping[str, Callable[[Column], Column]]

# Maps each column of a series file to its parser.
SERIES_COLUMNS = {
    "series_id": cells.text,
    "year": cells.four_digit_year,
    "period": cells.text,
    "value": cells.number,
    "footnote_codes": cells.text,
}

# Captures a file's leading blank lines (group 1) and its header line (group 2).
_HEADER_PATTERN = r"\A((?: *+\n)*+)([^\n]*+)"

# Small files are parsed whole by one task; larger files are split into blocks of _BLOCK_LINES.
_BLOCK_LINES = 1000
_SMALL_FILE_BYTES = 64 << 10
_BLOCK_PATTERN = rf"(?:[^\n]*+\n){{1,{_BLOCK_LINES}}}+"


def read_tsv(
    spark: SparkSession, path: str, schema: str | None = None, infer_types: bool = False
) -> DataFrame:
    """Read a TSV file or directory into a DataFrame with trimmed column names.

    Columns are matched by name, case-insensitively, so files may add, omit or reorder them. For
    duplicate names, the first is used. With a `schema`, missing columns and values that fail to
    cast are null. With `infer_types`, an extra pass finds each column's narrowest type, so one bad
    value makes it a string column. Otherwise all columns are strings. Strings keep their padding,
    and empty cells are null.

    Lines are split manually because Spark's CSV reader assumes all files share one layout, drops
    lines whose cells are all empty, and treats headers padded differently from the first as data
    during type inference.
    """
    if schema and infer_types:
        raise ValueError("Declare the column types or have them inferred, not both.")
    raw_df, names = _read_as_strings(spark, path)
    cols_by_name = {
        name.lower(): F.col(column) for name, column in zip(names, raw_df.columns)
    }
    if schema:
        fields = [(field.name, field.dataType) for field in StructType.fromDDL(schema)]
    elif infer_types and names:
        fields = zip(
            names, raw_df.agg(*map(cells.common_type, cols_by_name.values())).first()
        )
    else:
        fields = [(name, "string") for name in names]

    def get_column_or_null(name: str) -> Column:
        return F.nullif(cols_by_name.get(name.lower(), F.lit("")), F.lit(""))

    return raw_df.select(
        [
            get_column_or_null(name).try_cast(data_type).alias(name)
            for name, data_type in fields
        ]
    )


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim every string column. Blank values become null."""
    return df.withColumns(
        {
            name: cells.text(df[f"`{name}`"])
            for name, data_type in df.dtypes
            if data_type == "string"
        }
    )


def file_cells(files: DataFrame) -> DataFrame:
    """Explode each file into one row per header column and non-blank line.

    `content` is replaced by `pos` (0-based), `column_name` and the untrimmed `cell`. The header
    line is included with null cells, so a file without data still reports its columns.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    cell = F.when(F.col("line_no") > F.col("_header_no"), F.get("_cells", F.col("pos")))

    def explode_cells(df: DataFrame, in_blocks: bool) -> DataFrame:
        lines = _split_lines(_with_header(df), [*passthrough_cols, "_names"], in_blocks)
        exploded = lines.select(
            "*", F.posexplode_outer("_names").alias("pos", "column_name")
        )
        return exploded.select(
            *passthrough_cols, "pos", "column_name", cell.alias("cell")
        )

    return explode_cells(files.filter(~_is_large_file()), False).union(
        explode_cells(files.filter(_is_large_file()), True)
    )


def parse_file_lines(files: DataFrame, parsers: ColumnParsers) -> DataFrame:
    """Parse each non-blank line after a file's header into a typed row. Scans `files` twice.

    `content` is replaced by `line_no` (1-based, counting all lines) and one column per parser.
    Columns are matched case-insensitively in any order; for duplicate names, the first is used.
    Missing columns and cells are null, and unknown ones are ignored.
    """
    small_file_lines = _parse_typed_lines(
        files.filter(~_is_large_file()), parsers, in_blocks=False
    )
    return small_file_lines.union(
        _parse_typed_lines(files.filter(_is_large_file()), parsers, in_blocks=True)
    )


def series_lines(files: DataFrame, value_as_text: bool = False) -> DataFrame:
    """Parse series files using `parse_file_lines` with the `SERIES_COLUMNS` parsers."""
    parsers = (
        {**SERIES_COLUMNS, "value": cells.text} if value_as_text else SERIES_COLUMNS
    )
    return parse_file_lines(files, parsers)


def stage_file_lines(
    files: DataFrame, parsers: ColumnParsers, checkpoint_fn: CheckpointFn
) -> DataFrame:
    """Stage the same rows as `parse_file_lines`, scanning `files` only once.

    The first pass parses small files and checkpoints large files unparsed for a second pass.
    """
    content = F.col("content")
    is_deferred = F.isnotnull("_large")
    content_by_size = {
        "_large": F.when(_is_large_file(), content),
        "content": F.when(~_is_large_file(), content),
    }
    first_pass = checkpoint_fn(
        _parse_typed_lines(files.withColumns(content_by_size), parsers, in_blocks=False)
    )
    small_file_lines = first_pass.filter(F.isnotnull("line_no")).drop("_large")
    large_files = (
        first_pass.filter(is_deferred)
        .withColumnRenamed("_large", "content")
        .select(files.columns)
    )
    return small_file_lines.union(
        checkpoint_fn(_parse_typed_lines(large_files, parsers, in_blocks=True))
    )


def _read_as_strings(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return all data rows with one string column per distinct header name, plus those names."""
    file_path = F.col("_metadata.file_path").alias("file")
    file_listing = spark.read.format("binaryFile").load(path).select(file_path)
    headers = call_per_row(
        file_listing, _read_header_names, ["file"], "names array<string>", threads=4
    )
    distinct_headers = (
        headers.dropna().groupBy("names").agg(F.min("file").alias("file")).collect()
    )
    layouts = [row.names for row in sorted(distinct_headers, key=lambda row: row.file)]
    names: dict[str, str] = {}
    for name in (name for layout in layouts for name in layout):
        names.setdefault(name.lower(), name)

    def get_column_positions(layout: Sequence[str]) -> list[int]:
        lowercase_names = [name.lower() for name in layout]
        return [
            lowercase_names.index(name) if name in lowercase_names else -1
            for name in names
        ]

    is_data = (F.trim("value") != "") & ~F.col("value").rlike(
        _build_header_pattern(layouts)
    )
    lines = spark.read.text(path).filter(is_data)
    if len(layouts) > 1:
        layout_positions = [
            (layout, get_column_positions(layout)) for layout in layouts
        ]
        layout_positions = spark.createDataFrame(
            layout_positions, "names array<string>, places array<int>"
        )
        lookup = headers.join(layout_positions, "names").select(
            F.xxhash64("file").alias("file"), "places"
        )
        lines = lines.select("value", F.xxhash64(file_path).alias("file"))
        lines = lookup_join(
            lines, checkpoint(lookup, "layouts"), ["file"], salt_by=["value"]
        )
        positions = [F.col("places")[index] for index in range(len(names))]
    else:
        positions = [
            F.lit(pos) for layout in layouts for pos in get_column_positions(layout)
        ]
    tokenized = lines.withColumn("cells", evaluate_once(F.split("value", "\t")))
    string_cols = [
        F.get("cells", pos).alias(f"_{index}") for index, pos in enumerate(positions)
    ]
    return tokenized.select(string_cols), list(names.values())


def _read_header_names(uri: str) -> tuple[list[str] | None]:
    header = read_first_line(uri)
    return (header and [name.strip() for name in header.split("\t")],)


def _build_header_pattern(layouts: Sequence[Sequence[str]]) -> str:
    """Build a regex that matches any of the header lines, ignoring case and padding."""
    patterns = (
        r"\t".join(rf"[^\S\t]*{re.escape(name)}[^\S\t]*" for name in layout)
        for layout in layouts
    )
    return rf"(?iU)\A(?:{'|'.join(patterns)})\z"


def _is_large_file() -> Column:
    return F.octet_length("content") > _SMALL_FILE_BYTES


def _parse_typed_lines(
    files: DataFrame, parsers: ColumnParsers, in_blocks: bool
) -> DataFrame:
    """Parse files as in `parse_file_lines`, either all whole or all in blocks.

    Without `in_blocks`, a file with null content is kept as one row of nulls.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    positions = {f"_{name}_at": _column_index(name) for name in parsers}
    lines = _split_lines(
        _with_header(files).withColumns(positions),
        [*passthrough_cols, *positions],
        in_blocks,
    )
    typed_cols = [
        parser(F.get("_cells", F.col(f"_{name}_at"))).alias(name)
        for name, parser in parsers.items()
    ]
    return lines.filter("line_no is null or line_no > _header_no").select(
        *passthrough_cols, "line_no", *typed_cols
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add each file's decoded `_text`, header `_names` and header line number `_header_no`."""
    text = F.replace(
        F.make_valid_utf8(F.col("content").cast("string")), F.lit("\r\n"), F.lit("\n")
    )
    names = F.split(F.regexp_extract("_text", _HEADER_PATTERN, 2), "\t")
    # Keep this non-nullable, or Spark adds a null check that decodes every file a second time.
    header_no = F.zeroifnull(
        F.size(F.split(F.regexp_extract("_text", _HEADER_PATTERN, 1), "\n"))
    )
    return files.withColumn("_text", text).withColumns(
        {
            "_names": F.transform(names, lambda name: F.trim(name)),
            "_header_no": header_no,
        }
    )


def _column_index(column: str) -> Column:
    matches = F.transform("_names", lambda name: name.rlike(rf"(?i)\A{column}\z"))
    return (F.array_position(matches, True) - 1).cast("int")


def _split_lines(
    files: DataFrame, passthrough_cols: Sequence[str], in_blocks: bool
) -> DataFrame:
    """Explode files into one row per non-blank line, with its `line_no` and `_cells`.

    File sizes can be heavily skewed, and parsing a line costs far more than shuffling it. With
    `in_blocks`, files are first split into blocks of lines and repartitioned across all tasks.
    """
    passthrough_cols = [*passthrough_cols, "_header_no"]
    line_no = F.col("_index") + 1
    if in_blocks:
        block_texts = F.regexp_extract_all(
            F.concat("_text", F.lit("\n")), F.lit(_BLOCK_PATTERN), 0
        )
        blocks = files.select(
            *passthrough_cols, F.posexplode(block_texts).alias("_block", "_text")
        )
        files = repartition_evenly(
            blocks,
            [*passthrough_cols, "_block"],
            shuffle_task_count(files.sparkSession),
        )
        line_no += F.col("_block") * _BLOCK_LINES
    return (
        files.select(
            "*", F.posexplode_outer(F.split("_text", "\n")).alias("_index", "_line")
        )
        .filter(~F.trim("_line").eqNullSafe(""))
        .select(
            *passthrough_cols,
            line_no.alias("line_no"),
            evaluate_once(F.split("_line", "\t")).alias("_cells"),
        )
    )
