"""Violation reports on stored datasets, as a runnable program.

    python -m sanitas.plans.report --input DIR                     one dataset as it is
    python -m sanitas.plans.report --input DIR --compare DIR_2     two datasets side by side
    python -m sanitas.plans.report --input DIR --output OUT_DIR    before and after cleaning

Prints one line per check.  A comparison adds how many offending ids are gone
from the second dataset and how many are new in it.  Only the last form cleans
and writes anything.  With --csv the folders hold CSV files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.plans import cleaning, menus
from sanitas.sources.tables import MenuTables, read_menu_tables


def before_after(spark: SparkSession, input_dir: str, output_dir: str,
                 csv_files: dict[str, str] | None = None) -> DataFrame:
    """Seven rows: check_name, violations_before (raw tables), violations_after (cleaned tables)."""
    cleaned = cleaning.run(spark, input_dir, output_dir, csv_files)
    raw = read_menu_tables(spark, input_dir, csv_files=csv_files)
    before = menus.violation_counts(raw).withColumnRenamed("violations", "violations_before")
    after = menus.violation_counts(cleaned).withColumnRenamed("violations", "violations_after")
    return before.join(after, "check_name").select("check_name", "violations_before", "violations_after")


def compare(first: MenuTables, second: MenuTables) -> DataFrame:
    """Seven rows: violations of both datasets, and the distinct ids that only the first or only the second lists.

    Both lists of violations are counted per check and id in one aggregate.
    """
    side = lambda tables, a, b: menus.violations_by_check(tables).select("check_name", "id", F.lit(a).alias("a"), F.lit(b).alias("b"))
    per_id = side(first, 1, 0).unionAll(side(second, 0, 1)).groupBy("check_name", "id").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    counts = per_id.groupBy("check_name").agg(
        F.sum("a").alias("violations_first"), F.sum("b").alias("violations_second"),
        F.count_if(F.col("b") == 0).alias("resolved"), F.count_if(F.col("a") == 0).alias("introduced"))
    names = per_id.sparkSession.createDataFrame([(n,) for n in menus.CHECK_NAMES], "check_name string")
    return names.join(counts, "check_name", "left").fillna(0)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Count the violations of stored menu tables.")
    parser.add_argument("--input", required=True, help="folder holding menu, menu_page, menu_item, dish")
    other = parser.add_mutually_exclusive_group()
    other.add_argument("--compare", help="folder of a second dataset")
    other.add_argument("--output", help="clean the tables into this folder and count again")
    cleaning.add_csv_option(parser)
    args = parser.parse_args(argv)
    files = cleaning.csv_files(args.csv)
    spark = SparkSession.builder.appName("sanitas-report").getOrCreate()
    if args.output:
        report = before_after(spark, args.input, args.output, files)
    elif args.compare:
        report = compare(*(read_menu_tables(spark, d, csv_files=files) for d in (args.input, args.compare)))
    else:
        report = menus.violation_counts(read_menu_tables(spark, args.input, csv_files=files))
    order = {name: i for i, name in enumerate(menus.CHECK_NAMES)}
    for name, *counts in sorted(report.collect(), key=lambda r: order[r[0]]):
        print(f"{name:24s}", *(f"{n:>12d}" for n in counts))


if __name__ == "__main__":
    main()
