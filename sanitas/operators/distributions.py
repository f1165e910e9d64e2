"""Compare how the values of columns are distributed in two tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 4_000  # values kept by a sketch for each doubling of the data; ranks are off by about 0.001
STEPS = 500  # ranks at which the distributions are compared


def _summary(df: DataFrame, columns: list[str], side: str) -> DataFrame:
    """One row per column: how many rows lack a value, and a sketch of the others; a single pass."""
    value = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    sums = df.agg(F.count("*").alias("n"), *[F.count(value(c)).alias(f"present_{i}") for i, c in enumerate(columns)],
                  *[F.kll_sketch_agg_double(value(c), F.lit(ACCURACY)).alias(f"sketch_{i}") for i, c in enumerate(columns)])
    return sums.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.when(F.col("n") > 0, (F.col("n") - F.col(f"present_{i}")) / F.col("n")).alias(f"missing_{side}"),
        F.when(F.col(f"present_{i}") > 0, F.col(f"sketch_{i}")).alias(f"sketch_{side}")) for i, c in enumerate(columns)])))


def compare(first: DataFrame, second: DataFrame, columns: Iterable[str]) -> DataFrame:
    """How far the numbers in ``columns`` differ between two tables.

    One row per column: column_name, missing_first and missing_second (shares of
    rows without a value, NaN included; null for a table without rows) and
    distance, the greatest difference between the shares of values up to any
    number.  It is off by less than 0.01, and null if either side has no value.
    """
    columns = list(columns)
    both = _summary(first, columns, "first").join(_summary(second, columns, "second"), "column_name")
    ranks = F.lit([(i + 0.5) / STEPS for i in range(STEPS)])
    quantiles = both.select("column_name", "missing_first", "missing_second", *[
        F.kll_sketch_get_quantile_double(f"sketch_{side}", ranks).alias(side) for side in ("first", "second")])
    # As many of the values at evenly spaced ranks are at most x as of all values.
    up_to = lambda side, x: F.size(F.filter(side, lambda v: v <= x))
    return quantiles.select("column_name", "missing_first", "missing_second", F.array_max(F.transform(
        F.array_distinct(F.concat("first", "second")), lambda x: F.abs(up_to("first", x) - up_to("second", x)) / STEPS)).alias("distance"))
