"""Key matching helpers shared by checks and repairs.

Foreign keys are matched with plain equality: a NULL reference names no
parent and is therefore an orphan.  Grouping keys (a duplicate pair, the
record to keep) instead treat NULL as a value, so rows with a NULL part of
the key form one group, as ``GROUP BY`` does.

Joins are written declaratively and never forced to broadcast: adaptive query
execution measures each side at run time, broadcasts a side only when it
measured small, and splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parent_keys(parent: DataFrame, key: str, alias: str, repeated: bool = False) -> DataFrame:
    """The parent's key column alone, renamed so it cannot clash with the child's columns.

    With ``repeated`` (the referenced side repeats its keys, as items do when
    pages or dishes are checked against them) the keys are made distinct
    first: a partial aggregate whose shuffle the join reuses, which collapses
    a hot key to one row per task instead of sending all its rows to one
    task.  Tables whose keys are unique skip that step.
    """
    keys = parent.select(F.col(key).alias(alias))
    return keys.distinct() if repeated else keys


def keep_referencing(child: DataFrame, fk: str, parent: DataFrame, pk: str, repeated: bool = False) -> DataFrame:
    """Rows of ``child`` whose ``fk`` equals some ``parent.pk`` (semi join); NULL matches nothing."""
    keys = parent_keys(parent, pk, "_parent_key", repeated)
    return child.join(keys, child[fk] == keys["_parent_key"], "left_semi")


def drop_referencing(child: DataFrame, fk: str, parent: DataFrame, pk: str, repeated: bool = False) -> DataFrame:
    """Rows of ``child`` whose ``fk`` equals no ``parent.pk`` (anti join); a NULL ``fk`` is kept."""
    keys = parent_keys(parent, pk, "_parent_key", repeated)
    return child.join(keys, child[fk] == keys["_parent_key"], "left_anti")


def null_safe_match(left: DataFrame, right: DataFrame, pairs) -> Column:
    """Join condition over several columns in which NULL equals NULL."""
    return reduce(lambda a, b: a & b, [left[l].eqNullSafe(right[r]) for l, r in pairs])


def group_sizes(df: DataFrame, keys, count_name: str = "_group_rows") -> DataFrame:
    """Row count per key group (NULL is a group value), keys renamed to ``_g0``, ``_g1``...

    A partial aggregate: every task counts its own rows first, so a hot key
    ships one row per task instead of all of its rows.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)], count_name))


def with_group_size(df: DataFrame, keys, name: str) -> DataFrame:
    """Attach to every row the number of rows sharing its key (NULL matching NULL)."""
    sizes = group_sizes(df, keys, name)
    cond = null_safe_match(df, sizes, [(k, f"_g{i}") for i, k in enumerate(keys)])
    return df.join(sizes, cond, "left").drop(*[f"_g{i}" for i in range(len(keys))])
