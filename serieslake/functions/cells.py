"""Parsers for space-padded text cells. Malformed cells return null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DIGITS = r"\A[0-9]++\z"
_FOUR_DIGITS = r"\A[0-9]{4}\z"

# Types that can be inferred for a string column, from narrowest to widest.
_TYPES = ("int", "bigint", "double", "string")


def text(cell: Column | str) -> Column:
    """Trim surrounding spaces, returning null if blank. Tabs and non-breaking spaces are kept."""
    return F.nullif(F.trim(cell), F.lit(""))


def is_filled(cell: Column | str) -> Column:
    """Return whether the cell is neither null nor blank, as defined by `text`. Never null."""
    return F.isnotnull(cell) & (F.trim(cell) != "")


def is_number(cell: Column | str) -> Column:
    """Return whether `number` can parse the cell. Never null."""
    return F.isnotnull(cell) & F.trim(cell).rlike(_DECIMAL)


def number(cell: Column | str) -> Column:
    """Parse a plain signed decimal as a double. Values like `-`, `NaN` or `1,204.5` return null."""
    return _cast_if_matches(cell, _DECIMAL, "double")


def whole_number(cell: Column | str) -> Column:
    """Parse a digits-only cell as an int."""
    return _cast_if_matches(cell, _DIGITS, "int")


def four_digit_year(cell: Column | str) -> Column:
    """Parse a cell of exactly four digits as an int."""
    return _cast_if_matches(cell, _FOUR_DIGITS, "int")


def format_double(value: Column) -> Column:
    """Format a double as its shortest round-trip string, such as `5.0`, `5.0E-4` or `1.25E7`."""

    def format_if_lossless(precision: int) -> Column:
        formatted = F.format_string(f"%.{precision}E", value)
        return F.when(formatted.try_cast("double") == value, formatted)

    default = value.cast("string")
    # Before version 19, Java prints some large numbers with too many digits: 17 for 2e23.
    shortest = F.coalesce(*map(format_if_lossless, (14, 15, 16)), default)
    shortest = F.regexp_replace(shortest, r"(?<=\d)0*E\+?(-?)0?", "E$1")
    return F.when(default.contains("E") & (F.length(default) > 17), shortest).otherwise(
        default
    )


def common_type(cell: Column) -> Column:
    """Aggregate function: return the name of the narrowest type that fits all non-empty cells.

    As in Spark's CSV schema inference, a padded integer is inferred as a double, and a column
    with only empty cells as a string.
    """
    is_integer = cell.rlike(_INTEGER)
    type_index = (
        F.when(is_integer & cell.try_cast("int").isNotNull(), _TYPES.index("int"))
        .when(is_integer & cell.try_cast("bigint").isNotNull(), _TYPES.index("bigint"))
        .when(is_number(cell), _TYPES.index("double"))
        .when(cell != "", _TYPES.index("string"))
    )
    return F.coalesce(F.get(F.lit(list(_TYPES)), F.max(type_index)), F.lit("string"))


def _cast_if_matches(cell: Column | str, pattern: str, data_type: str) -> Column:
    trimmed = F.trim(cell)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(data_type))
