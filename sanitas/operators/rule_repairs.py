"""Repair related tables against declared rules by removing as few rows as possible.

Rows that name no row of another table, or fail a condition, go first, until
every remaining row holds against the rows that remain elsewhere.  Rows that
refer to each other in a circle can all stay.  Then one row of each group stays
that should be unique.  Where rows referred to one that went, the first step is
repeated, so the result breaks no rule.

    python -m sanitas.operators.rule_repairs --tables DIR --rules FILE --output OUT_DIR

writes what remains of every table to OUT_DIR, and the removed rows with the
rule they broke to the tables removed_<table>.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.predicates import fails
from sanitas.operators.checks import orphan_rows
from sanitas.operators.rules import Rule, read_declared
from sanitas.session import work_dir
from sanitas.sources.tables import write_table
from sanitas.sources.versions import new_version


class Repaired(NamedTuple):
    remaining: dict[str, DataFrame]
    removed: dict[str, DataFrame]  # only of tables that lost rows; broken_rule names the rule


def _judged(rows: DataFrame, rules: Sequence[Rule], tables: Mapping[str, DataFrame],
            store: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """``rows`` with the names of the rules that each of them breaks as the array _broken, or None if no rule is broken.

    Only a condition on both rows of a reference moves whole rows, once for each
    rule.  References that name no row are looked for among the different values
    of the column; they tend to be few, and then go to the rows.
    """
    own = [F.when(fails(F.expr(r.holds)), r.name) for r in rules if r.references is None]
    own = F.array_compact(F.array(F.lit(None).cast("string"), *own))
    judged = rows.alias(rules[0].table).select("*", own.alias("_broken"))
    broken = lambda name: F.concat("_broken", F.array(F.lit(name)))
    for rule in rules:
        if rule.references and rule.holds is None:
            other, _, key = rule.references.partition(".")
            named = rows.select(F.col(rule.column).alias("_absent")).where("_absent is not null").distinct()
            absent = store(orphan_rows(named, "_absent", tables[other], key))
            orphan = F.col(rule.column).isNull() | F.col("_absent").isNotNull()
            judged = judged.join(absent, F.col(rule.column) == F.col("_absent"), "left") \
                           .withColumn("_broken", F.when(orphan, broken(rule.name)).otherwise(F.col("_broken"))).drop("_absent")
    paired = [r for r in rules if r.references and r.holds is not None]
    for rule in paired:
        other = rule.references.partition(".")[0]
        # Both joins read the same shuffled rows, as long as they filter them alike.
        naming = judged.where(F.col(rule.column).isNotNull()).alias(rule.table)
        breaks = F.expr(f"{rule.table}.{rule.column} = {rule.references}") & fails(F.expr(rule.holds))
        bad, good = (naming.join(tables[other].alias(other), breaks, how) for how in ("left_semi", "left_anti"))
        judged = store(bad.withColumn("_broken", broken(rule.name)).unionAll(good)
                       .unionAll(judged.where(F.col(rule.column).isNull())))
    if judged.where("size(_broken) > 0").isEmpty():
        return None
    return judged if paired else store(judged)


def newest_rows(rows: DataFrame, rule: Rule) -> DataFrame:
    """One row of each group that should be unique: the newest, then the one with the greater values, column by column."""
    order = [c for c in (rule.newest_by, *rows.columns) if c]
    best = F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order)])).alias("_best")
    at = {c: i for i, c in reversed(list(enumerate(order)))}
    return rows.groupBy(*rule.unique).agg(best).select(*[F.col(f"_best._{at[c]}").alias(c) for c in rows.columns])


def repair(spark: SparkSession, rules: Iterable[Rule], tables: Mapping[str, DataFrame]) -> Repaired:
    """Remove rows until no rule is broken; the order of rows and rules does not matter.

    A table is judged once the tables that it refers to are settled, and again
    when one of them loses rows later.  So tables without circles are judged once,
    and a chain of rows within one table takes a pass for each of its links.  Rows
    that break several rules are listed in ``removed`` under each.
    """
    rules = sorted(rules, key=lambda r: r.name)
    remaining, removed, folder = dict(tables), {}, work_dir(spark, "rule-repair")
    judged = {name: [r for r in rules if r.table == name and not r.unique] for name in sorted(tables)}
    parents = {name: {r.references.partition(".")[0] for r in of if r.references} for name, of in judged.items()}

    def store(df: DataFrame) -> DataFrame:
        return write_table(df, f"{folder}/{next(steps)}", "rows")

    def remove(name: str, gone: DataFrame) -> None:
        removed[name] = removed[name].unionAll(gone) if name in removed else gone

    def settle(waiting: set[str]) -> None:
        while waiting:
            # Parents first; in a circle any table can begin.
            name = min(waiting, key=lambda n: (len((parents[n] - {n}) & waiting) > 0, n))
            waiting.remove(name)
            if not judged[name]:
                continue
            rows = _judged(remaining[name], judged[name], remaining, store)
            if rows is not None:
                remove(name, rows.select("*", F.explode("_broken").alias("broken_rule")).drop("_broken"))
                remaining[name] = rows.where("size(_broken) = 0").drop("_broken")
                waiting |= {n for n, of in parents.items() if name in of}

    steps = count()
    settle(set(judged))
    for rule in rules:
        if rule.unique:
            rows, newest = remaining[rule.table], store(newest_rows(remaining[rule.table], rule))
            if newest.count() < rows.count():
                remove(rule.table, store(rows.exceptAll(newest)).withColumn("broken_rule", F.lit(rule.name)))
                remaining[rule.table] = newest
                settle({n for n, of in parents.items() if rule.table in of})
    return Repaired(remaining, removed)


def repair_job(spark: SparkSession, rules: Iterable[Rule], tables: Mapping[str, DataFrame], output_dir: str) -> Repaired:
    """``repair``, with the remaining and the removed rows as the new tables of ``output_dir``."""
    repaired = repair(spark, rules, tables)
    with new_version(spark, output_dir) as version:
        return Repaired({name: write_table(df, version, name) for name, df in repaired.remaining.items()},
                        {name: write_table(df, version, f"removed_{name}") for name, df in repaired.removed.items()})


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Remove the rows that break declared rules.")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet for every table")
    parser.add_argument("--rules", required=True, help="JSON file with a list of rules")
    parser.add_argument("--output", required=True, help="folder for the remaining and the removed rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("sanitas-rule-repairs").getOrCreate()
    repaired = repair_job(spark, *read_declared(spark, args.tables, args.rules), args.output)
    for name, rows in sorted(repaired.removed.items()):
        for rule, n in rows.groupBy("broken_rule").count().orderBy("broken_rule").collect():
            print(f"{name:16s} {rule:24s} {n:>12d}")


if __name__ == "__main__":
    main()
