"""Follow the versions of records through a feed of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def with_previous(changes: DataFrame, key: str, time: str, id_col: str, carried: tuple[str, ...]) -> DataFrame:
    """Every change with what ``carried`` held on the change of the same record just before it.

    The earlier values are in ``previous_<column>``, null for a record's first
    change.  Changes follow one another by time, then id.  Each looks back within
    its day, and a day's first one at the last of an earlier day, so a record that
    changes very often is spread over tasks.
    """
    values = F.struct(F.col(time), F.col(id_col).alias("_id"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(carried)])
    dated = changes.withColumns({"_day": F.floor(F.unix_micros(time) / DAY), "_values": values})
    last = dated.groupBy(key, "_day").agg(F.max("_values").alias("_last"))
    before = last.select(F.col(key).alias("_key"), F.col("_day").alias("_of_day"),
                         F.lag("_last").over(Window.partitionBy(key).orderBy("_day")).alias("_earlier"))
    followed = dated.withColumn("_within", F.lag("_values").over(Window.partitionBy(key, "_day").orderBy("_values")))
    previous = F.coalesce("_within", "_earlier")
    return followed.join(before, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_of_day"))).select(
        *changes.columns, *[previous[f"_{i}"].alias(f"previous_{c}") for i, c in enumerate(carried)])
