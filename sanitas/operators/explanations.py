"""Find the groups of rows that fail a check far more often than others."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_GIVEN = -2


def explain(rows: DataFrame, flags: Sequence[str], attributes: Sequence[str], least_share: float = 0.05,
            times: float = 1.5) -> DataFrame:
    """Groups that hold at least ``least_share`` of a flag's rows and are flagged ``times`` as often as all rows.

    A group has given values in one or more ``attributes``; a missing value is one
    of them.  Of groups that already explain a flag, those with further values are
    left out.  One row per flag and group: flag, attributes (the names of those
    given, joined by ", "), the attributes (null if not given), items and
    violations.  A flag that no row has gives none.

    A group cannot hold more of a flag's rows than each of its values does.  So
    values are counted first, and only the few frequent ones, at most
    1 / ``least_share`` for each flag and attribute, are combined.
    """
    spark, text = rows.sparkSession, lambda a: F.col(a).cast("string")
    counts = [F.count("*").alias("items"), *[F.count_if(f).alias(f) for f in flags]]
    n, *flagged = rows.agg(*counts).first()
    least = [Fraction(str(least_share)) * total for total in flagged]

    values = rows.select(*flags, F.posexplode(F.array(*map(text, attributes))).alias("attribute", "value"))
    enough = [(F.col(f) > 0) & (F.col(f) >= float(low)) for f, low in zip(flags, least)]
    frequent = values.groupBy("attribute", "value").agg(*counts).where(reduce(or_, enough)).select("attribute", "value").collect()
    kept = [[v for a, v in frequent if a == i] for i in range(len(attributes))]

    def number(i: int):
        """Which of the frequent values a row has, -1 for any other."""
        found = F.lit(-1)
        for k, v in enumerate(kept[i]):
            found = F.when(text(attributes[i]).eqNullSafe(F.lit(v)), k).otherwise(found)
        return found.alias(f"_{i}")

    every = range(len(attributes))
    cells = rows.select(*flags, *map(number, every)).groupBy(*[f"_{i}" for i in every]).agg(*counts)
    sets = [given for size in range(1, len(attributes) + 1) for given in combinations(every, size)]
    groups = cells.select("items", *flags, F.inline(F.array(*[F.struct(*[
        (F.col(f"_{i}") if i in given else F.lit(NOT_GIVEN)).alias(f"in_{i}") for i in every]) for given in sets])))
    sums = groups.groupBy(*[f"in_{i}" for i in every]).agg(*[F.sum(c).alias(c) for c in ("items", *flags)])
    # No more than 1 / least_share groups of a set of attributes are large enough for a flag.
    large = sums.where(reduce(or_, enough)).where(~reduce(or_, [F.col(f"in_{i}") == -1 for i in every])).collect()

    found = []
    explained: list[set] = [set() for _ in flags]
    for row in sorted(large, key=lambda r: sum(k != NOT_GIVEN for k in r[:len(attributes)])):
        key = tuple((i, row[i]) for i in every if row[i] != NOT_GIVEN)
        items, *violations = row[len(attributes):]
        for f, count in enumerate(violations):
            if count and count >= least[f] and count * n >= Fraction(str(times)) * flagged[f] * items and not any(
                    part in explained[f] for m in range(1, len(key)) for part in combinations(key, m)):
                explained[f].add(key)
                values_given = {i: kept[i][k] for i, k in key}
                found.append((flags[f], ", ".join(attributes[i] for i, _ in key), *map(values_given.get, every), items, count))
    names = [f"_{i}" for i in range(len(attributes))]
    result = spark.createDataFrame(found, "flag string, attributes string, " + ", ".join(f"{c} string" for c in names) + ", items long, violations long")
    return result.select("flag", "attributes", *[F.col(c).cast(rows.schema[a].dataType).alias(a) for c, a in zip(names, attributes)],
                         "items", "violations")
