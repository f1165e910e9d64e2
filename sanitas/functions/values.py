"""Value-level helpers: missing values, row-wise extremes and means, capping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value) -> Column:
    """NaN means a missing number: turn it into NULL, leave every other value."""
    return F.nanvl(as_column(value), F.lit(None).cast("double"))


def fill_from(value, other) -> Column:
    """``value`` where present, else ``other`` (both read as stored)."""
    return F.coalesce(as_column(value), as_column(other))


def row_min(*values) -> Column:
    """Least of the present values of one row; NULL when none is present."""
    return F.least(*[nan_to_null(v) for v in values])


def row_max(*values) -> Column:
    """Greatest of the present values of one row; NULL when none is present."""
    return F.greatest(*[nan_to_null(v) for v in values])


def row_mean(a, b) -> Column:
    """Mean of two values skipping a missing one; NULL when both are missing."""
    a, b = nan_to_null(a), nan_to_null(b)
    return F.coalesce((a + b) / 2, a, b)


def cap_to_bounds(value, low, high) -> Column:
    """Move a value that crosses a bound onto that bound, the upper cap first.

    Both tests read the original value: above ``high`` gives ``high``, else
    below ``low`` gives ``low``, else the value.  With inverted bounds such as
    [5, 3] a value of 3 or less becomes 5 and anything more becomes 3;
    ``least(greatest(...))`` would always give 3, which is not the rule.
    """
    v, lo, hi = as_column(value), as_column(low), as_column(high)
    return F.when(v > hi, hi).when(v < lo, lo).otherwise(v)
