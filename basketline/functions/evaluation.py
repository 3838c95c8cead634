"""Prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Return a ``select`` expression that evaluates each named column once per row.

    Catalyst copies a projected expression into every downstream filter that uses it. It does not
    do this through a generator, so a single-row ``inline`` prevents repeated parsing.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
