"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that it is evaluated once per row.

    Catalyst inlines a projected expression into every downstream filter on it, which would parse a datagram or
    document several times. A generator blocks this inlining while still allowing predicate pushdown on the
    other columns.
    """
    return explode_outer(array(expr))
