"""Named queries over a folder holding the menu tables.

Each function takes a session and the folder holding ``menu``, ``menu_page``,
``menu_item`` and ``dish`` (one Parquet file or folder each) and returns a
lazy DataFrame.  Jobs that must write (the cleaning job, the before/after
report) write below a fresh folder under the session's shared checkpoint
folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.parsing import cast_exact, parse_date_lenient, to_long_lenient
from sanitas.functions.predicates import fails, holds
from sanitas.functions.values import cap_to_bounds, fill_from, nan_to_null, row_max, row_mean, row_min
from sanitas.operators import audit, spans
from sanitas.operators.keys import drop_referencing, keep_referencing, with_group_size
from sanitas.operators.repairs import keep_latest, without_repeats
from sanitas.plans import cleaning, menus, report
from sanitas.session import work_dir
from sanitas.sources import schemas
from sanitas.sources.csv import csv_path, write_csv_tables
from sanitas.sources.tables import MenuTables, normalize_missing, read_menu_tables, read_table
from sanitas.sources.versions import current_folder


def _tables(spark: SparkSession, data_dir: str) -> MenuTables:
    return read_menu_tables(spark, data_dir)


# ---------------------------------------------------------------- checks

def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose (dish_id, menu_page_id) pair occurs on more than one item row."""
    return menus.duplicate_pairs(_tables(spark, data_dir).menu_item)


def check_timestamp_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose creation time is not at or before their update time (NULL included)."""
    return menus.bad_time_order(_tables(spark, data_dir).menu_item)


def check_fk_page_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose menu_id names no menu."""
    t = _tables(spark, data_dir)
    return menus.orphan_pages(t.menu_page, t.menu)


def check_fk_item_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose menu_page_id names no page."""
    t = _tables(spark, data_dir)
    return menus.orphan_item_pages(t.menu_item, t.menu_page)


def check_fk_item_dish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose dish_id names no dish."""
    t = _tables(spark, data_dir)
    return menus.orphan_item_dishes(t.menu_item, t.dish)


def check_fk_item_menu_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose page exists but whose page's menu does not."""
    t = _tables(spark, data_dir)
    return menus.items_on_orphan_pages(t.menu_item, t.menu_page, t.menu)


def check_duplicate_page_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages sharing their (menu_id, page_number) with another page."""
    return menus.duplicate_page_positions(_tables(spark, data_dir).menu_page)


def check_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes whose stored years are missing, outside 1800-2024 or out of order."""
    return menus.bad_year_range(_tables(spark, data_dir).dish)


def check_year_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes whose stored years differ from the years of their earliest and latest dated menus."""
    return menus.inconsistent_years(_tables(spark, data_dir))


def check_year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes failing the year-range or the year-consistency rule, each once."""
    return menus.bad_year_span(_tables(spark, data_dir))


def check_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose price lies outside the stored bounds of their dish."""
    t = _tables(spark, data_dir)
    return menus.bad_prices(t.menu_item, t.dish)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by two or more rows, per table: (table_name, id, copies)."""
    t = _tables(spark, data_dir)
    return audit.repeated_keys({name: df for name, df in zip(MenuTables._fields, t)}, "id")


def violation_ids_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of the seven checks, tagged with the check's name."""
    return menus.violations_by_check(_tables(spark, data_dir))


def item_violation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item row, which of the five item-level checks it fails."""
    t = _tables(spark, data_dir)
    return menus.item_flags(t.menu_item, t.menu_page, t.dish)


def dish_violation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dish, the years of its dated menus and the two year-rule flags."""
    return menus.dish_flags(_tables(spark, data_dir))


def count_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows the orphan-dish check returns (rows, not distinct ids)."""
    t = _tables(spark, data_dir)
    return audit.count_rows(menus.orphan_item_dishes(t.menu_item, t.dish), "violations")


def violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven violation counts, one per check."""
    return menus.violation_counts(_tables(spark, data_dir))


def violation_report_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts on the raw tables and on the tables the cleaning job writes."""
    return report.before_after(spark, data_dir, work_dir(spark, "clean"))


# ---------------------------------------------------------------- cleaning job

def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, write the four cleaned tables, return the cleaned items."""
    return cleaning.run(spark, data_dir, work_dir(spark, "clean")).menu_item


def clean_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, write the four cleaned tables, return the cleaned dishes."""
    return cleaning.run(spark, data_dir, work_dir(spark, "clean")).dish


def clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, write the four cleaned tables, return the kept pages."""
    return cleaning.run(spark, data_dir, work_dir(spark, "clean")).menu_page


def dish_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of items and their prices per dish, menu year and currency, from the cleaned tables.

    Items on menus without a year are left out; a missing currency is a group of its own.
    """
    t = cleaning.run(spark, data_dir, work_dir(spark, "clean"))
    dated = t.menu.select(F.col("id").alias("menu_id"), F.year(parse_date_lenient("date")).alias("menu_year"), "currency") \
                  .where("menu_year is not null")
    pages = t.menu_page.select(F.col("id").alias("menu_page_id"), "menu_id").join(dated, "menu_id")
    prices = t.menu_item.join(pages, "menu_page_id").groupBy("dish_id", "menu_year", "currency").agg(
        F.count("*").alias("items"), F.min("price").alias("lowest_price"), F.avg("price").alias("average_price"),
        F.max("price").alias("highest_price"))
    names = t.dish.select(F.col("id").alias("dish_id"), F.col("name").alias("dish_name"))
    return prices.join(names, "dish_id").select("dish_id", "dish_name", "menu_year", "currency", "items", "lowest_price",
                                                "average_price", "highest_price")


def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left by each of the eight cleaning steps, in job order."""
    return menus.step_counts(_tables(spark, data_dir))


def cleaning_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row a cleaning step removes, with the step that removed it."""
    return menus.drop_audit(_tables(spark, data_dir))


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value the cleaning job changes, with the step and the value before and after."""
    return menus.change_log(_tables(spark, data_dir))


def clean_until_stable(spark: SparkSession, data_dir: str, max_rounds: int = 10) -> DataFrame:
    """Repeat the cleaning job on its own output until it stops changing (or ``max_rounds``)."""
    return cleaning.clean_repeatedly(_tables(spark, data_dir), work_dir(spark, "rounds"), max_rounds)


# ---------------------------------------------------------------- repairs, one at a time

def repair_timestamp_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with parsed audit times; a creation time after the update time (or a missing one) moves the update time."""
    return menus.repair_timestamp_order(_tables(spark, data_dir).menu_item)


def repair_fk_page_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose menu exists."""
    t = _tables(spark, data_dir)
    return menus.repair_fk_page_menu(t.menu_page, t.menu)


def repair_fk_item_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose page exists."""
    t = _tables(spark, data_dir)
    return menus.repair_fk_item_page(t.menu_item, t.menu_page)


def repair_fk_item_dish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose dish exists."""
    t = _tables(spark, data_dir)
    return menus.repair_fk_item_dish(t.menu_item, t.dish)


def repair_year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes with their years overwritten from their dated menus; dishes on no dated menu dropped."""
    t = _tables(spark, data_dir)
    return menus.repair_year_span(t.menu, t.menu_page, t.menu_item, t.dish)


def repair_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes with missing price bounds filled from their items' prices; dishes left with no bound dropped."""
    t = _tables(spark, data_dir)
    return menus.repair_price_bounds(t.menu_item, t.dish)


def repair_item_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with missing prices imputed from completed bounds and out-of-range prices capped."""
    t = _tables(spark, data_dir)
    return menus.repair_item_price(t.menu_item, t.dish)


def repair_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-updated item per (dish_id, menu_page_id)."""
    return menus.repair_keep_latest(_tables(spark, data_dir).menu_item)


def impute_price_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed bounds and imputed price per item, before capping."""
    t = _tables(spark, data_dir)
    return menus.completed_prices(t.menu_item, t.dish).select(
        "id", F.col("_lo").alias("lowest"), F.col("_hi").alias("highest"), F.col("_p").alias("price"))


def clamp_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed price before and after moving it onto the bound it crosses."""
    t = _tables(spark, data_dir)
    return menus.completed_prices(t.menu_item, t.dish).select(
        "id", F.col("_p").alias("price_before"), cap_to_bounds("_p", "_lo", "_hi").alias("price"))


def csv_write_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four tables as CSV folders and read the items back with a plain CSV reader."""
    folder = work_dir(spark, "csv")
    write_csv_tables({name: df for name, df in zip(MenuTables._fields, _tables(spark, data_dir))}, folder)
    return (spark.read.options(header="true", quote='"', escape='"', multiLine="true")
            .schema(schemas.MENU_ITEM).csv(csv_path(current_folder(spark, folder), "menu_item")))


def dish_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dish plus the earliest and latest date of the dated menus it appears on."""
    return menus.dish_spans(_tables(spark, data_dir))


# ---------------------------------------------------------------- relational building blocks

def normalize_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items with NaN prices turned into NULL."""
    items = read_table(spark, data_dir, "menu_item", nan_as_null=False)
    return items.withColumns({c: nan_to_null(c) for c in ("price", "high_price")})


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item key, reference and price columns."""
    return _tables(spark, data_dir).menu_item.select("id", "dish_id", "menu_page_id", "price")


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items without the high_price column."""
    return _tables(spark, data_dir).menu_item.drop("high_price")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menus with id and date renamed to menu_id and menu_date."""
    return _tables(spark, data_dir).menu.withColumnsRenamed({"id": "menu_id", "date": "menu_date"})


def filter_two_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes for which first_appeared <= last_appeared is not true (NULL selects the row)."""
    return _tables(spark, data_dir).dish.filter(fails(F.col("first_appeared") <= F.col("last_appeared")))


def filter_between(spark: SparkSession, data_dir: str, low: float = 0.25, high: float = 2.0) -> DataFrame:
    """Items whose present price lies in the closed range [low, high].

    The range test runs on the stored column, before NaN becomes NULL, so it
    reaches the Parquet scan as pushed filters (row groups outside the range
    are skipped); NaN sorts above every number in Spark, so it never passes a
    finite upper bound.
    """
    items = read_table(spark, data_dir, "menu_item", nan_as_null=False)
    selected = items.filter(F.col("price").between(low, high) & ~F.isnan("price"))
    return normalize_missing(selected, schemas.PRICE_COLUMNS["menu_item"])


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with at least one of price and high_price present."""
    return _tables(spark, data_dir).menu_item.dropna(how="all", subset=["price", "high_price"])


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where first_appeared > last_appeared, set last_appeared to first_appeared."""
    dish = _tables(spark, data_dir).dish
    inverted = holds(F.col("first_appeared") > F.col("last_appeared"))
    return dish.withColumn("last_appeared",
                           F.when(inverted, F.col("first_appeared")).otherwise(F.col("last_appeared")))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items followed to their page and menu, keeping those whose page and menu exist."""
    t = _tables(spark, data_dir)
    pages = t.menu_page.select(F.col("id").alias("_page"), "menu_id")
    menus_ = t.menu.select(F.col("id").alias("_menu"), "date")
    return (t.menu_item.join(pages, t.menu_item["menu_page_id"] == pages["_page"])
            .join(menus_, F.col("menu_id") == menus_["_menu"])
            .select("id", "dish_id", "menu_id", "date"))


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with their dish's price bounds, keeping items without a dish."""
    t = _tables(spark, data_dir)
    bounds = t.dish.select(F.col("id").alias("_dish"), "lowest_price", "highest_price")
    return (t.menu_item.join(bounds, t.menu_item["dish_id"] == bounds["_dish"], "left")
            .select("id", "dish_id", "price", "lowest_price", "highest_price"))


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that carry at least one item."""
    t = _tables(spark, data_dir)
    return keep_referencing(t.menu_page, "id", t.menu_item, "menu_page_id", repeated=True)


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes that no item refers to."""
    t = _tables(spark, data_dir)
    return drop_referencing(t.dish, "id", t.menu_item, "dish_id", repeated=True)


def group_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest present price per non-NULL dish_id named by items."""
    ext = spans.value_extremes(_tables(spark, data_dir).menu_item, "dish_id", "price")
    return ext.select(F.col("_group").alias("dish_id"), F.col("_min_value").alias("min_price"),
                      F.col("_max_value").alias("max_price"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with whole-row repeats removed."""
    return without_repeats(_tables(spark, data_dir).menu_item)


def window_group_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item with the least and greatest present price of its dish.

    Computed as a partial aggregate per dish joined back to the items rather
    than as a window partitioned by dish: a window would hold a very common
    dish in one task, while the aggregate is reduced per task and the join's
    skewed partitions are split by adaptive execution.
    """
    items = _tables(spark, data_dir).menu_item
    ext = spans.value_extremes(items, "dish_id", "price")
    return (items.join(ext, items["dish_id"] == ext["_group"], "left")
            .select("id", "dish_id", "price", F.col("_min_value").alias("dish_min_price"),
                    F.col("_max_value").alias("dish_max_price")))


def window_flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item flagged when its (dish_id, menu_page_id) pair occurs on more than one row."""
    items = _tables(spark, data_dir).menu_item.select("id", "dish_id", "menu_page_id")
    sized = with_group_size(items, menus.ITEM_PAIR, "_rows")
    return sized.select("id", "dish_id", "menu_page_id", (F.col("_rows") > 1).alias("is_duplicate"))


def window_last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every item id (NULL update time counts as latest)."""
    items = _tables(spark, data_dir).menu_item
    return keep_latest(items, ("id",), "updated_at", "id", order_key=menus.updated_instant(items))


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ordered by update time (NULLs last, then id), the order exposed as a 1-based position."""
    items = _tables(spark, data_dir).menu_item
    keyed = items.select("id", "updated_at", menus.updated_instant(items).alias("_at"))
    ranked = audit.with_position(spark, keyed, [F.col("_at").asc_nulls_last(), F.col("id").asc()], "pos")
    return ranked.select("id", "updated_at", "pos")


def union_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids with a missing page or a missing dish, each once."""
    t = _tables(spark, data_dir)
    return (menus.orphan_item_pages(t.menu_item, t.menu_page)
            .unionByName(menus.orphan_item_dishes(t.menu_item, t.dish)).distinct())


# ---------------------------------------------------------------- scalar functions

def parse_timestamp_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item audit times parsed strictly into UTC timestamp_ntz."""
    items = menus.parsed_times(_tables(spark, data_dir).menu_item)
    return items.select("id", "created_at", "updated_at")


def parse_menu_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu dates parsed leniently (junk and implausible dates give NULL)."""
    return _tables(spark, data_dir).menu.select("id", parse_date_lenient("date").alias("menu_date"))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year of each menu's leniently parsed date."""
    return _tables(spark, data_dir).menu.select("id", F.year(parse_date_lenient("date")).alias("menu_year"))


def cast_int_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page scan ids as integers where they are integer text, else NULL."""
    return _tables(spark, data_dir).menu_page.select("id", to_long_lenient("image_id").alias("image_number"))


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dish years as bigint and bounds as double; a value that does not convert exactly fails the job."""
    dish = read_table(spark, data_dir, "dish", nan_as_null=False)
    types = dict(dish.dtypes)
    return dish.select(
        "id",
        *[cast_exact(c, "bigint", types[c], c).alias(c) for c in ("first_appeared", "last_appeared")],
        *[cast_exact(c, "double", types[c], c).alias(c) for c in ("lowest_price", "highest_price")])


def fill_from_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dish years with a missing side filled from the other."""
    dish = _tables(spark, data_dir).dish
    return dish.select("id", fill_from("first_appeared", "last_appeared").alias("first_appeared"),
                       fill_from("last_appeared", "first_appeared").alias("last_appeared"))


def row_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dish, the lesser and greater of its present price bounds."""
    dish = _tables(spark, data_dir).dish
    return dish.select("id", row_min("lowest_price", "highest_price").alias("low_bound"),
                       row_max("lowest_price", "highest_price").alias("high_bound"))


def dish_mid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dish, the mean of its present price bounds."""
    dish = _tables(spark, data_dir).dish
    return dish.select("id", row_mean("lowest_price", "highest_price").alias("mid_price"))
