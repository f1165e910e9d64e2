"""The cleaning job as a runnable program: read four tables, repair, write four tables.

    python -m sanitas.plans.cleaning --input IN_DIR --output OUT_DIR

Reads menu, menu_page, menu_item and dish (Parquet, declared schemas) from
the input folder and writes the cleaned menu (unchanged), menu_page,
menu_item and dish to a new version of the output folder.  A rerun, also after a
stop halfway, replaces what readers of the folder see.  With --csv both folders
hold CSV files.

Pages and dishes are written first and read back: each later step then reads
a committed table instead of recomputing its lineage, and a lost executor
costs only the tasks of the stage that was running.
"""

from __future__ import annotations

import argparse
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.predicates import fails
from sanitas.operators import audit, spans
from sanitas.operators.keys import drop_referencing, keep_referencing
from sanitas.plans import menus
from sanitas.session import checkpoint_root, work_dir
from sanitas.sources import schemas
from sanitas.sources.tables import MenuTables, read_menu_tables, write_table
from sanitas.sources.versions import new_version


def clean_tables(tables: MenuTables, output_dir: str, csv_files: dict[str, str] | None = None) -> MenuTables:
    """Run the cleaning job on ``tables``, write the four cleaned tables, return them as written.

    They are written as Parquet, or as the CSV files that ``csv_files`` names, and
    become the current tables of ``output_dir`` once all four are complete.
    """
    with new_version(tables.menu.sparkSession, output_dir) as version:
        if csv_files is None:
            return _write_cleaned(tables, version)
        # Several steps read each table, and CSV is slow to parse: every file is parsed once, and written once at the end.
        spark = tables.menu.sparkSession
        parsed = work_dir(spark, "csv-cleaning") if checkpoint_root(spark) else f"{version}-parquet"
        cleaned = _write_cleaned(tables, parsed, parsed_once=True)
        return MenuTables(*[write_table(df, version, name, csv_files) for name, df in cleaned._asdict().items()])


def _write_cleaned(tables: MenuTables, output_dir: str, parsed_once: bool = False) -> MenuTables:
    menu = write_table(tables.menu, output_dir, "menu")
    pages = write_table(menus.repair_fk_page_menu(tables.menu_page, menu), output_dir, "menu_page")
    kept_items = menus.repair_fk_item_page(menus.repair_timestamp_order(tables.menu_item), pages)
    if parsed_once:
        kept_items = write_table(kept_items, output_dir, "kept_item")
    stats = spans.fact_stats(kept_items, spans.page_dates(pages, menu), value="price")
    dated = menus.repair_year_span(menu, pages, kept_items, tables.dish, stats=stats)
    dishes = write_table(menus.repair_price_bounds(kept_items, dated, stats=stats), output_dir, "dish")
    items = write_table(menus.cleaned_items(kept_items, dishes), output_dir, "menu_item")
    return MenuTables(menu, pages, items, dishes)


def run(spark: SparkSession, input_dir: str, output_dir: str, csv_files: dict[str, str] | None = None) -> MenuTables:
    """Read the four tables from ``input_dir``, clean them, write them to ``output_dir``.

    Fails before anything is written if one folder is, or lies inside, the other.
    """
    source, target = (f"{posixpath.normpath(re.sub('^file:/+', '/', d))}/" for d in (input_dir, output_dir))
    if source.startswith(target) or target.startswith(source):
        raise ValueError(f"the output folder {output_dir} overlaps the input folder {input_dir}")
    return clean_tables(read_menu_tables(spark, input_dir, csv_files=csv_files), output_dir, csv_files)


def add_csv_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--csv", nargs="*", metavar="FILE",
                        help="the tables are CSV files: names of menus, pages, items and dishes (default: "
                             f"{' '.join(schemas.CSV_FILES.values())})")


def csv_files(names: list[str] | None) -> dict[str, str] | None:
    """File name per table for the values of the --csv option; None stands for Parquet."""
    if names and len(names) != len(schemas.CSV_FILES):
        raise ValueError(f"--csv takes no file names or {len(schemas.CSV_FILES)}")
    return None if names is None else dict(zip(schemas.CSV_FILES, names or schemas.CSV_FILES.values()))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Clean the four menu tables.")
    add_csv_option(parser)
    parser.add_argument("--input", required=True, help="folder holding menu, menu_page, menu_item, dish")
    parser.add_argument("--output", required=True, help="folder for the cleaned tables; a rerun replaces them")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("sanitas-clean").getOrCreate()
    tables = run(spark, args.input, args.output, csv_files(args.csv))
    for name, df in zip(MenuTables._fields, tables):
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()


def _unsettled_dishes(dishes: DataFrame) -> DataFrame:
    """Ids of the cleaned dishes that another cleaning may change, or whose items it may change.

    Cleaned items lie within the bounds of their dish.  With both bounds present and in
    order, and one row for the dish, cleaning them again therefore changes nothing.
    """
    not_in_order = fails(F.col("lowest_price") <= F.col("highest_price"))
    return dishes.groupBy("id").agg(F.count("*").alias("rows"), F.bool_or(not_in_order).alias("open")).where("open OR rows > 1").select("id")


def clean_repeatedly(tables: MenuTables, output_dir: str, max_rounds: int = 10) -> DataFrame:
    """Run the cleaning job on its own output until pages, items and dishes stop changing.

    The loop stops after the first round whose pages, items and dishes equal
    its inputs as multisets of rows, or after ``max_rounds`` (prices on
    inverted bounds flip every round, so the limit can be reached).  What
    becomes of a dish depends on its own items only, so from the second round
    on only dishes that are not settled are cleaned again, with their items,
    pages and menus.  The last round's four tables are written below
    ``output_dir/round=<rounds>``.  Returns its items with ``rounds`` on every
    row.  Only one boolean per round reaches the driver.
    """
    folder = output_dir.rstrip("/")

    def clean_once(current: MenuTables, path: str) -> tuple[MenuTables, bool]:
        cleaned = clean_tables(current, path)
        same = current.menu_item.dtypes == cleaned.menu_item.dtypes and audit.multisets_equal(
            [(current.menu_page, cleaned.menu_page), (current.menu_item, cleaned.menu_item), (current.dish, cleaned.dish)])
        return cleaned, same

    first, stable = clean_once(tables, f"{folder}/round=1")
    if stable or max_rounds == 1:
        return first.menu_item.withColumn("rounds", F.lit(1))
    # Stored, so that joins know how few they are.
    unsettled = write_table(_unsettled_dishes(first.dish), f"{folder}/unsettled", "dish")
    items = keep_referencing(first.menu_item, "dish_id", unsettled, "id")
    items = write_table(items, f"{folder}/unsettled", "menu_item")
    pages = keep_referencing(first.menu_page, "id", items, "menu_page_id", repeated=True)
    current = MenuTables(keep_referencing(first.menu, "id", pages, "menu_id", repeated=True), pages, items,
                         keep_referencing(first.dish, "id", unsettled, "id"))
    for rounds in range(2, max_rounds + 1):
        current, stable = clean_once(current, f"{folder}/unsettled/round={rounds}")
        if stable:
            break
    last = first._replace(
        menu_item=drop_referencing(first.menu_item, "dish_id", unsettled, "id").unionByName(current.menu_item),
        dish=drop_referencing(first.dish, "id", unsettled, "id").unionByName(current.dish))
    with new_version(tables.menu.sparkSession, f"{folder}/round={rounds}") as version:
        written = MenuTables(*[write_table(df, version, name) for name, df in last._asdict().items()])
    return written.menu_item.withColumn("rounds", F.lit(rounds))
