"""Integrity rules given as data, for any related tables.

A rule names its table and one of these conditions:

* ``unique``: no two rows agree in these columns (a missing value equals another one);
  of rows that do, a repair keeps the one with the greatest value in ``newest_by``;
* ``column`` and ``references`` ("table.key"): the column names a row of the other table;
* ``holds``: this SQL condition is true. With ``column`` and ``references`` it may use
  both rows, as "table.column", and rows that name no other row are not judged.

    [{"name": "line_order", "table": "lines", "column": "order_id", "references": "orders.id"}]

is such a list in JSON; ``python -m sanitas.operators.rules --tables DIR --rules FILE`` counts
the rows that break each rule.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.predicates import fails
from sanitas.operators.checks import duplicate_key_rows, orphan_rows
from sanitas.sources.tables import table_path


class Rule(NamedTuple):
    name: str
    table: str
    unique: tuple[str, ...] = ()
    column: str | None = None
    references: str | None = None
    holds: str | None = None
    newest_by: str | None = None


def tables_of(rules: Iterable[Rule]) -> set[str]:
    """Names of the tables that the rules need."""
    return {name for r in rules for name in (r.table, (r.references or "").partition(".")[0]) if name}


def offending_rows(rule: Rule, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of the rule's table that break it, repeats included."""
    rows = tables[rule.table]
    if rule.unique:
        return duplicate_key_rows(rows, rule.unique)
    if rule.references is None:
        return rows.alias(rule.table).where(fails(F.expr(rule.holds)))
    other, _, key = rule.references.partition(".")
    if rule.holds is None:
        return orphan_rows(rows, rule.column, tables[other], key)
    named = F.expr(f"{rule.table}.{rule.column} = {rule.references}")
    return rows.alias(rule.table).join(tables[other].alias(other), named & fails(F.expr(rule.holds)), "left_semi")


def count_violations(rules: Iterable[Rule], tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rule: rule, violations (0 included)."""
    return reduce(DataFrame.unionAll, [offending_rows(r, tables).agg(F.count("*").alias("violations"))
                                       .select(F.lit(r.name).alias("rule"), "violations") for r in rules])


def read_declared(spark: SparkSession, folder: str, rules_file: str) -> tuple[list[Rule], dict[str, DataFrame]]:
    """The rules of a JSON file and the tables of ``folder`` that they need."""
    with open(rules_file, encoding="utf-8") as file:
        rules = [Rule(**entry) for entry in json.load(file)]
    return rules, {name: spark.read.parquet(table_path(folder, name)) for name in tables_of(rules)}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Count the rows that break declared rules.")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet for every table")
    parser.add_argument("--rules", required=True, help="JSON file with a list of rules")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("sanitas-rules").getOrCreate()
    for rule, violations in count_violations(*read_declared(spark, args.tables, args.rules)).collect():
        print(f"{rule:24s} {violations:>12d}")


if __name__ == "__main__":
    main()
