"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate that references it, which would parse a document or split a line several times.
    Generator output cannot be inlined, so this uses a generator that yields exactly one row.
    """
    return F.explode(F.array(expr))
