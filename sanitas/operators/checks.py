"""Generic integrity checks.

Each check returns the offending rows of the checked table (callers project
the key they report).  No check collects anything: the results are
DataFrames that can be counted, written or joined further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.predicates import fails, span_is_valid, within
from sanitas.functions.values import as_column
from sanitas.operators.keys import drop_referencing, group_sizes, keep_referencing, null_safe_match


def duplicate_key_rows(df: DataFrame, keys) -> DataFrame:
    """Every row whose key group holds two or more rows; NULL key parts group together.

    Counting is a partial aggregate and the offending groups are joined back
    with a semi join, so a very large group is split across tasks (partial
    counts, then adaptive skew handling of the join) instead of landing in one
    window partition.
    """
    repeated = group_sizes(df, keys).filter(F.col("_group_rows") > 1)
    cond = null_safe_match(df, repeated, [(k, f"_g{i}") for i, k in enumerate(keys)])
    return df.join(repeated, cond, "left_semi")


def out_of_order_rows(df: DataFrame, earlier, later) -> DataFrame:
    """Rows where ``earlier <= later`` does not hold, a NULL on either side included."""
    return df.filter(fails(as_column(earlier) <= as_column(later)))


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose foreign key names no parent row; a NULL foreign key is an orphan."""
    return drop_referencing(child, fk, parent, pk)


def transitive_orphan_rows(child: DataFrame, fk: str, middle: DataFrame, middle_pk: str,
                           middle_fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose parent exists but whose grandparent does not.

    The one-hop check lets these pass; a cascading delete removes them.
    """
    broken = orphan_rows(middle, middle_fk, parent, pk)
    return keep_referencing(child, fk, broken, middle_pk)


def invalid_span_rows(df: DataFrame, first: str, last: str, low: int, high: int) -> DataFrame:
    """Rows whose span is missing a side, leaves [low, high] or runs backwards."""
    return df.filter(~span_is_valid(first, last, low, high))


def inconsistent_span_rows(df: DataFrame, first: str, last: str, earliest: str, latest: str) -> DataFrame:
    """Rows whose stored years differ from the years of their observed earliest and latest dates."""
    consistent = (F.col(first) == F.year(earliest)) & (F.col(last) == F.year(latest))
    return df.filter(fails(consistent))


def out_of_bounds_rows(child: DataFrame, fk: str, value: str, parent: DataFrame, pk: str,
                       low: str, high: str) -> DataFrame:
    """Child rows paired with a parent whose bounds do not hold the child's value.

    A missing value, a missing bound and inverted bounds all fail; children
    without a parent are not reported.  Only the parent's key and bounds
    cross the shuffle.
    """
    bounds = parent.select(F.col(pk).alias("_bound_key"), F.col(low).alias("_low"),
                           F.col(high).alias("_high"))
    paired = child.join(bounds, child[fk] == bounds["_bound_key"], "inner")
    return paired.filter(~within(F.col(value), F.col("_low"), F.col("_high"))).select(*child.columns)
