"""Generic repairs.

Each repair is a pure DataFrame transformation returning the repaired table
with its input columns (``impute_and_cap`` drops the one column it replaces).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.predicates import holds, is_present
from sanitas.functions.values import cap_to_bounds, nan_to_null
from sanitas.operators.keys import keep_referencing


def enforce_order(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Where ``earlier <= later`` does not hold, set ``later`` to ``earlier``.

    A NULL ``earlier`` therefore also erases a good ``later``, and a NULL
    ``later`` takes ``earlier``; ``greatest`` would skip NULLs instead.
    """
    ordered = holds(F.col(earlier) <= F.col(later))
    return df.withColumn(later, F.when(ordered, F.col(later)).otherwise(F.col(earlier)))


def drop_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Keep the child rows whose foreign key names an existing parent (cascading delete)."""
    return keep_referencing(child, fk, parent, pk)


def recompute_span(subjects: DataFrame, stats: DataFrame, first: str, last: str,
                   key: str = "id") -> DataFrame:
    """Overwrite the stored years with the years of the observed span.

    Subjects with no observed dated fact are dropped; whole-row repeats are
    removed.  The years are not range-checked.
    """
    spans = stats.filter(F.col("earliest_date").isNotNull()).select("_group", "earliest_date", "latest_date")
    joined = subjects.join(spans, subjects[key] == spans["_group"], "inner")
    repaired = joined.withColumns({first: F.year("earliest_date").cast(subjects.schema[first].dataType),
                                   last: F.year("latest_date").cast(subjects.schema[last].dataType)})
    return repaired.select(*subjects.columns).distinct()


def fill_bounds(subjects: DataFrame, stats: DataFrame, low: str, high: str, key: str = "id") -> DataFrame:
    """Fill only missing bounds from the least and greatest observed value.

    Present bounds are never changed, so filling one side can invert the
    bounds.  A subject left with no bound at all is dropped.  ``stats`` holds
    one row per group with ``_min_value`` and ``_max_value``.
    """
    extremes = stats.select("_group", "_min_value", "_max_value")
    joined = subjects.join(extremes, subjects[key] == extremes["_group"], "left")
    filled = joined.withColumns({low: F.coalesce(nan_to_null(low), F.col("_min_value")),
                                 high: F.coalesce(nan_to_null(high), F.col("_max_value"))})
    return (filled.filter(F.col(low).isNotNull() | F.col(high).isNotNull())
            .select(*subjects.columns).distinct())


def completed_bounds(items: DataFrame, parents: DataFrame, fk: str, value: str, pk: str,
                     low: str, high: str, how: str = "left") -> DataFrame:
    """Pair items with their parent's bounds and complete bounds and value per row.

    Adds ``_lo``, ``_hi`` and ``_p``:

    * ``_lo`` = the parent's low bound, else the lesser present of value and high bound;
    * ``_hi`` = the parent's high bound, else the greater present of ``_lo`` and value;
    * ``_p``  = the value, else the midpoint of ``_lo`` and ``_hi``.

    Rows whose value and both bounds are missing are dropped, so none of the
    three is NULL.  An item without a parent keeps its own value.
    """
    bounds = parents.select(F.col(pk).alias("_bound_key"), nan_to_null(low).alias("_low"),
                            nan_to_null(high).alias("_high"))
    paired = items.join(bounds, items[fk] == bounds["_bound_key"], how)
    v = nan_to_null(value)
    kept = paired.filter(is_present(value) | F.col("_low").isNotNull() | F.col("_high").isNotNull())
    lo = F.coalesce(F.col("_low"), F.least(v, F.col("_high")))
    with_lo = kept.withColumn("_lo", lo)
    hi = F.coalesce(F.col("_high"), F.greatest(F.col("_lo"), v))
    with_hi = with_lo.withColumn("_hi", hi)
    return with_hi.withColumn("_p", F.coalesce(v, (F.col("_lo") + F.col("_hi")) / 2))


def impute_and_cap(items: DataFrame, parents: DataFrame, fk: str, value: str, pk: str,
                   low: str, high: str, drop: tuple = (), how: str = "left",
                   distinct: bool = True) -> DataFrame:
    """Impute missing values from completed bounds and cap values that cross a bound.

    Output: the item columns without ``drop``, whole-row repeats removed
    unless ``distinct`` is False.  ``how='inner'`` keeps only items that have
    a parent, for callers that drop the others right after.
    """
    done = completed_bounds(items, parents, fk, value, pk, low, high, how)
    capped = done.withColumn(value, cap_to_bounds("_p", "_lo", "_hi"))
    out = capped.select(*[c for c in items.columns if c not in drop])
    return without_repeats(out) if distinct else out


def without_repeats(df: DataFrame) -> DataFrame:
    """Each different row once, for tables in which few rows repeat.

    Rows move by all their columns before they are compared.  ``distinct`` alone
    would first hold all rows that a task reads, and after a join on a popular key
    all rows of that key.
    """
    return df.repartition(*df.columns).distinct()


def keep_latest(df: DataFrame, keys, order: str, tie: str, order_key=None) -> DataFrame:
    """Keep one row per key group (NULL matching NULL): the latest by ``order``.

    A NULL ``order`` counts as later than any value; ties go to the highest
    ``tie``; remaining ties are broken on the other columns so the result is
    deterministic.  ``order_key`` optionally gives a column expression to rank
    on instead of ``order`` (for instance a parsed form of a text time).

    Planned as a max-of-struct aggregate grouped on the packed key: every task
    first keeps its own latest row per group (partial aggregation), so a hot
    group ships one row per task; grouping on the packed key also forces a
    shuffle on the whole key, so a coarser partitioning left by an earlier
    join (say on one popular key part) is never reused for this step.
    """
    cols = df.columns
    ranked = df.withColumn("_order", order_key if order_key is not None else F.col(order))
    rank = F.struct(F.col("_order").isNull().alias("_order_missing"), F.col("_order").alias("_order"),
                    F.col(tie).alias("_tie"), *[F.col(c) for c in cols])
    best = (ranked.groupBy(F.struct(*[F.col(k) for k in keys]).alias("_key"))
            .agg(F.max(rank).alias("_best")))
    return best.select(*[F.col("_best")[c].alias(c) for c in cols])
