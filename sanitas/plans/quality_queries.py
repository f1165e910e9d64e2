"""Price and coverage estimates over the menu tables: robust bounds, distinct dishes, learned prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.parsing import parse_date_lenient
from sanitas.functions.predicates import is_present
from sanitas.operators import imputation, sketches
from sanitas.sources.tables import MenuTables, read_menu_tables


def page_years(t: MenuTables) -> DataFrame:
    """Per page whose menu exists and has a parseable date: ``page_id``, ``menu_year``."""
    years = t.menu.select(F.col("id").alias("_menu"), F.year(parse_date_lenient("date")).alias("menu_year"))
    return (t.menu_page.select(F.col("id").alias("page_id"), F.col("menu_id").alias("_menu"))
            .join(years, "_menu").select("page_id", "menu_year"))


def price_quantiles(items: DataFrame) -> DataFrame:
    """Per dish with priced items: exact count and approximate 5th, 50th and 95th percentile price."""
    return sketches.group_quantiles(items, "dish_id", "price", {"p05": 0.05, "p50": 0.5, "p95": 0.95},
                                    count_name="n_prices")


def approx_price_quantiles_per_dish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust price bounds per dish: approximate 5th, 50th and 95th percentile item price."""
    return price_quantiles(read_menu_tables(spark, data_dir).menu_item)


def price_outliers(items: DataFrame, factor: float = 10.0) -> DataFrame:
    """Items whose price is at least ``factor`` times above or below the median price of their dish.

    Catches transcription typos (a misplaced decimal point makes a price 100
    times too high; a 0 stands for a missing price).  Every dish is judged;
    ``n_prices`` says on how many prices its median rests.  Where that median
    is 0, every positive price is listed, without a ratio.  The median is the
    approximate percentile of ``price_quantiles``, a partial aggregate, and
    is joined back to the items.
    """
    medians = sketches.group_quantiles(items, "dish_id", "price", {"dish_median": 0.5}, count_name="n_prices")
    medians = medians.select(F.col("dish_id").alias("_dish"), "dish_median", "n_prices")
    priced = items.filter(is_present("price"))
    paired = priced.join(medians, priced["dish_id"] == medians["_dish"])
    ratio = F.when(F.col("dish_median") > 0, F.col("price") / F.col("dish_median"))
    outlying = F.when(F.col("dish_median") > 0, (ratio >= factor) | (ratio <= 1 / factor)).otherwise(F.col("price") > 0)
    return (paired.withColumn("ratio", ratio).filter(F.coalesce(outlying, F.lit(False)))
            .select("id", "dish_id", "price", "dish_median", "ratio", "n_prices"))


def check_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items priced ten times above or below their dish's median price (likely typos)."""
    return price_outliers(read_menu_tables(spark, data_dir).menu_item)


def distinct_dishes_per_year(t: MenuTables) -> DataFrame:
    """Approximate number of distinct dish ids on the dated menus of each year."""
    return sketches.distinct_per_group(t.menu_item, "menu_page_id", "dish_id", page_years(t), "page_id",
                                       "menu_year", "dishes")


def approx_distinct_dishes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct dishes on the menus of each year."""
    return distinct_dishes_per_year(read_menu_tables(spark, data_dir))


PRICE_FACTORS = ["dish_id", "menu_decade", "menu_page_id"]


def price_features(t: MenuTables) -> DataFrame:
    """Items with the context the price model uses: dish, page, menu year and decade."""
    items = t.menu_item
    years = page_years(t)
    return (items.join(years, items["menu_page_id"] == years["page_id"], "left")
            .withColumn("menu_decade", (F.floor(F.col("menu_year") / 10) * 10).cast("int"))
            .drop("page_id"))


def learn_prices(t: MenuTables, rounds: int = 2, shrinkage: float = imputation.DEFAULT_SHRINKAGE) -> DataFrame:
    """Predict every item's price from its dish, menu decade and the other items on its page.

    Fitted on items with a present positive price; the output keeps every
    item row with ``predicted_price`` and ``imputed_price`` (the stored price
    where present, else the prediction).
    """
    features = price_features(t)
    train = features.filter(is_present("price"))
    mean, effects = imputation.fit_additive_log_model(train, "price", PRICE_FACTORS, rounds, shrinkage)
    scored = imputation.predict_additive_log_model(features, mean, effects, "predicted_price")
    return scored.select("id", "dish_id", "menu_page_id", "menu_year", "price", "predicted_price",
                         F.coalesce(F.col("price"), F.col("predicted_price")).alias("imputed_price"))


def learned_price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item with a learned price prediction and the price filled from it where missing."""
    return learn_prices(read_menu_tables(spark, data_dir))
