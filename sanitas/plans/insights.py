"""What the menu data says about itself: where errors come from, whom to trust, how prices moved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from sanitas.operators import distributions, explanations, level_shifts, trust
from sanitas.operators.versions_over_time import with_previous
from sanitas.plans import cleaning, menu_queries, menus
from sanitas.session import work_dir
from sanitas.sources.tables import MenuTables, read_menu_tables, read_table


def misplaced_edits(items: DataFrame, edits: DataFrame) -> DataFrame:
    """Inserts of items that exist at that moment, and updates and deletes of items that do not.

    Before its first edit an item exists if ``items`` has its id; redelivered edits count once.
    """
    followed = with_previous(edits.dropDuplicates(["edit_id"]), "item_id", "event_time", "edit_id", ("edit_id", "op"))
    stored = items.select(F.col("id").alias("stored_id")).distinct()
    existed = F.coalesce(F.col("previous_op") != "delete", F.col("stored_id").isNotNull())
    return followed.join(stored, F.col("item_id") == F.col("stored_id"), "left").where((F.col("op") == "insert") == existed) \
                   .select("edit_id", "item_id", "op", "event_time", "previous_edit_id")


def check_valid_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits that do not fit the item as it was at that moment."""
    return misplaced_edits(read_table(spark, data_dir, "menu_item"), read_table(spark, data_dir, "item_edits"))


def judge_editors(edits: DataFrame) -> trust.Judgement:
    """How far editors can be trusted, from the last price each gave an item, and the price that is probably true."""
    prices = edits.where("editor is not null and price is not null and not isnan(price)")
    claims = prices.groupBy(F.col("item_id").alias("item"), F.col("editor").alias("source")).agg(
        F.max_by("price", F.struct("event_time", "edit_id")).alias("value"))
    return trust.judge(claims)


def rate_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust of every editor who gave a price to an item that others priced too."""
    return judge_editors(read_table(spark, data_dir, "item_edits")).sources.withColumnRenamed("source", "editor")


def detect_price_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which the average price of a dish moved to a new level, per currency."""
    shifts = level_shifts.level_shifts(menu_queries.dish_price_history(spark, data_dir), ("dish_id", "currency"), "menu_year", "average_price")
    return shifts.withColumnsRenamed({"shift_menu_year": "shift_year", "average_price_before": "price_before",
                                      "average_price_after": "price_after"})


EXPLAINED_BY = ("dish_id", "price_missing", "currency", "venue", "event", "status")


def explain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of items, by dish and menu, that fail an item check far more often than others."""
    t = read_menu_tables(spark, data_dir)
    about = t.menu_page.select(F.col("id").alias("_page"), "menu_id").join(
        t.menu.select(F.col("id").alias("menu_id"), *EXPLAINED_BY[2:]), "menu_id").drop("menu_id")
    items = t.menu_item.withColumn("price_missing", F.col("price").isNull()).join(about, F.col("menu_page_id") == F.col("_page"), "left")
    flags = menus.item_flags(items, t.menu_page, t.dish, kept=EXPLAINED_BY)
    return explanations.explain(flags, [flag for _, flag in menus.ITEM_CHECK_FLAGS], EXPLAINED_BY)


COMPARED = {"menu_page": ("page_number", "full_height", "full_width"),
            "menu_item": ("price", "created_at", "updated_at", "xpos", "ypos"),
            "dish": ("first_appeared", "last_appeared", "lowest_price", "highest_price")}


def compare_values(first: MenuTables, second: MenuTables) -> DataFrame:
    """How far the values of pages, items and dishes differ between two datasets: table_name and ``distributions.compare``."""

    def numbers(df: DataFrame) -> DataFrame:
        """Times as microseconds since 1970."""
        df = menus.parsed_times(df) if "created_at" in df.columns else df
        times = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
        return df.withColumns({c: F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {c})") for c in times}) if times else df

    return reduce(DataFrame.unionAll, [
        distributions.compare(numbers(getattr(first, table)), numbers(getattr(second, table)), columns)
        .select(F.lit(table).alias("table_name"), "*") for table, columns in COMPARED.items()])


def compare_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far cleaning changes the distribution of each column."""
    return compare_values(read_menu_tables(spark, data_dir), cleaning.run(spark, data_dir, work_dir(spark, "clean")))
