"""Two-valued predicates.

Integrity rules are stated as conditions a row must satisfy.  A row violates
a rule when the condition is not *true*: a comparison with a missing value
counts as not holding.  Plain SQL ``NOT`` would turn such a comparison into
NULL and silently lose those rows, so every check negates with ``fails``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sanitas.functions.values import as_column, nan_to_null


def holds(predicate: Column) -> Column:
    """True only where ``predicate`` is true; NULL counts as false."""
    return F.coalesce(predicate, F.lit(False))


def fails(predicate: Column) -> Column:
    """True where ``predicate`` is false or NULL."""
    return ~holds(predicate)


def is_present(value) -> Column:
    """A value that is neither NULL nor NaN."""
    return nan_to_null(value).isNotNull()


def within(value, low, high) -> Column:
    """Closed-range test that holds only when value and both bounds are present.

    NaN counts as missing; a value equal to a bound passes; inverted bounds
    (low above high) never hold.
    """
    v, lo, hi = nan_to_null(value), nan_to_null(low), nan_to_null(high)
    return holds((lo <= v) & (v <= hi))


def span_is_valid(first, last, low: int, high: int) -> Column:
    """Both years present, both within [low, high], and first at or before last."""
    first, last = as_column(first), as_column(last)
    return holds(first.between(low, high) & last.between(low, high) & (first <= last))
