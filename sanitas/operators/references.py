"""Find which columns look like references to which tables.

All values of all columns form one index: each value with the columns that hold
it and how often.  A key column has every value once and none missing.  Where a
value of any column meets a key, that column may be a reference to the key's
table.  So no two columns are compared by themselves, and a value takes part once
per column however often it occurs.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from sanitas.operators.rules import Rule
from sanitas.session import work_dir

KINDS = {"bigint": IntegralType, "string": StringType}  # how values are compared, and the columns this applies to


def _value_counts(tables: Mapping[str, DataFrame], kind: str) -> DataFrame | None:
    """table_name, column_name, value (missing ones too) and the rows that hold it, for all columns of one kind."""
    counts = []
    for name, df in tables.items():
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, KINDS[kind])]
        if columns:
            values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(kind).alias("value")) for c in columns])
            counts.append(df.select(F.inline(values)).groupBy("column_name", "value").agg(F.count("*").alias("rows"))
                          .select(F.lit(name).alias("table_name"), "column_name", "value", "rows"))
    return reduce(DataFrame.unionAll, counts) if counts else None


def discover(tables: Mapping[str, DataFrame], least_share: float = 0.9) -> DataFrame:
    """Columns whose values mostly occur in a key column, of whole numbers or of text, of any of the tables.

    One row per column and key column: table_name, column_name, key_table,
    key_column, matching_share (of the column's present values, repeats counted, at
    least ``least_share``), used_share (of the key's values that occur in the
    column) and violations (rows whose present value is not in the key).  Chance
    matches, such as small numbers among ids, are listed too; their used_share or
    the names tell them apart.  Columns without values are not listed.
    """
    found = []
    for kind in KINDS:
        counts = _value_counts(tables, kind)
        if counts is None:
            continue
        path = f"{work_dir(counts.sparkSession, 'references')}/{kind}-values"
        counts.write.parquet(path)
        counts = counts.sparkSession.read.schema(counts.schema).parquet(path)
        column = ["table_name", "column_name"]
        sizes = counts.groupBy(*column).agg(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("present"),
                                            F.count("value").alias("different"), F.max("rows").alias("most"),
                                            F.count_if(F.col("value").isNull()).alias("missing"))
        keys = sizes.where("most = 1 and missing = 0").select(*column, "different")
        key_values = counts.join(keys, column).select(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"),
                                                      "value", F.col("different").alias("key_size"))
        met = counts.join(key_values, "value").where("table_name != key_table or column_name != key_column") \
                    .groupBy(*column, "key_table", "key_column").agg(
                        F.sum("rows").alias("matching"), F.count("*").alias("used"), F.max("key_size").alias("key_size"))
        found.append(met.join(sizes, column).where(F.col("matching") >= least_share * F.col("present")).select(
            *column, "key_table", "key_column", (F.col("matching") / F.col("present")).alias("matching_share"),
            (F.col("used") / F.col("key_size")).alias("used_share"), (F.col("present") - F.col("matching")).alias("violations")))
    return reduce(DataFrame.unionAll, found)


def as_rules(found: DataFrame) -> list[Rule]:
    """Each reference of ``discover`` as a rule that can be checked and repaired; there is at most one per pair of columns."""
    rows = found.orderBy("table_name", "column_name", "key_table", "key_column").collect()
    return [Rule(f"{r['table_name']}.{r['column_name']}->{r['key_table']}.{r['key_column']}", r["table_name"],
                 column=r["column_name"], references=f"{r['key_table']}.{r['key_column']}") for r in rows]
