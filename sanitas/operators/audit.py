"""Counting, key audits, ordering positions and table comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.session import checkpoint_root

# Bits of monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def repeated_keys(tables: dict, key: str = "id") -> DataFrame:
    """Per table, key values held by two or more rows: (table_name, <key>, copies)."""
    out = None
    for name, df in tables.items():
        counted = (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
                   .filter(F.col("copies") > 1)
                   .select(F.lit(name).alias("table_name"), key, "copies"))
        out = counted if out is None else out.unionByName(counted)
    return out


def removed_rows(before: DataFrame, after: DataFrame, key: str, chunk_rows: int = 100_000) -> DataFrame:
    """One row per removed row: for each key value, (rows in ``before``) - (rows in ``after``) copies of it.

    Both sides are counted per key with partial aggregates.  A key that lost
    many rows is emitted in chunks of at most ``chunk_rows`` rows, and the
    chunks are spread over tasks before they are expanded, so a key holding a
    large share of the table is not expanded inside one task.
    """
    counted = lambda df, name: df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    diff = (counted(before, "_before").join(counted(after, "_after"), key, "left")
            .select(key, (F.col("_before") - F.coalesce(F.col("_after"), F.lit(0))).alias("_removed"))
            .filter(F.col("_removed") > 0))
    chunks = (diff.select(key, "_removed",
                          F.explode(F.sequence(F.lit(0), F.floor((F.col("_removed") - 1) / chunk_rows)))
                          .alias("_chunk"))
              .repartition(key, "_chunk"))
    size = F.least(F.lit(chunk_rows), F.col("_removed") - F.col("_chunk") * chunk_rows)
    return chunks.select(key, F.explode(F.sequence(F.lit(1), size)).alias("_copy")).select(key)


def with_position(spark: SparkSession, df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in a total order, without a single-task window.

    The rows are range-partitioned and sorted on ``order`` and the sorted
    result is checkpointed to the shared checkpoint folder, so the partition
    layout is fixed.  A row's position is the number of rows in earlier
    partitions (a prefix sum over one count per partition, a table bounded by
    the partition count) plus its rank within its own partition.
    """
    if not checkpoint_root(spark):
        raise RuntimeError("with_position needs spark.checkpoint.dir (a folder shared by all executors)")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                   .withColumn("_row_id", F.monotonically_increasing_id()))
    fixed = sorted_rows.checkpoint(eager=True)
    part = F.shiftright("_row_id", _ROW_BITS)
    sizes = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.selectExpr(
        "_part", "coalesce(sum(_rows) over (order by _part rows between unbounded preceding and 1 preceding), 0)"
        " as _offset")
    local = F.col("_row_id") - F.shiftleft(F.shiftright("_row_id", _ROW_BITS), _ROW_BITS)
    return (fixed.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, F.col("_offset") + local + 1)
            .drop("_row_id", "_part", "_offset"))


def _multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Row groups whose multiplicities differ between ``a`` and ``b`` (NULL equals NULL)."""
    cols = sorted(a.columns)
    tagged = a.select(*cols, F.lit(1).alias("_side")).unionByName(b.select(*cols, F.lit(-1).alias("_side")))
    return tagged.groupBy(*cols).agg(F.sum("_side").alias("_n")).filter(F.col("_n") != 0)


def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows with the same multiplicities.

    One aggregate over the tagged union: a row group whose tags do not sum
    to zero occurs more often on one side.  NULL equals NULL.
    """
    return multisets_equal([(a, b)])


def multisets_equal(pairs) -> bool:
    """True when every (a, b) pair holds equal multisets of rows; one Spark job for all pairs."""
    differences = None
    for a, b in pairs:
        if sorted(a.columns) != sorted(b.columns):
            return False
        diff = _multiset_difference(a, b).select(F.lit(1).alias("_differs"))
        differences = diff if differences is None else differences.unionByName(diff)
    return differences is None or differences.isEmpty()
