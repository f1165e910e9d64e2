"""Estimate the year of a menu from everything but its own date.

Most shelf marks begin with a year.  Other menus are dated by what they share
with menus whose year is known: dishes, sponsor and place.  Each of these weighs
more the closer the years of its menus lie together.  The estimate is then moved
into the years in which all dishes of the menu were served, as stored with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.parsing import parse_date_lenient
from sanitas.functions.predicates import span_is_valid
from sanitas.plans.menus import YEAR_HIGH, YEAR_LOW
from sanitas.sources.tables import MenuTables, read_menu_tables

SPREAD, TRUSTED = 400, 2  # years squared by which the menus of a trait differ if nothing is known, and how many menus that counts for


def traits(t: MenuTables) -> DataFrame:
    """What menus can have in common: id, kind, value; every menu has the trait of being one."""
    own = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in [
        ("menu", F.lit("")), ("name", F.col("name")), ("place", F.col("place"))]]))
    dishes = t.menu_item.select("menu_page_id", "dish_id").join(
        t.menu_page.select(F.col("id").alias("menu_page_id"), F.col("menu_id").alias("id")), "menu_page_id")
    return t.menu.select("id", own).unionAll(
        dishes.select("id", F.lit("dish"), F.col("dish_id").cast("string"))).where("value is not null").distinct()


def mean_year_of_others(menus: DataFrame, shared: DataFrame) -> DataFrame:
    """The mean year of other menus with the same traits, for each wanted menu: id, year.

    ``menus`` has id, year (may be null) and wanted.  Only whole numbers are
    summed, so the order of rows does not change the result.
    """
    y = (F.col("year") - YEAR_LOW).cast("long")
    dated = shared.join(menus, "id")
    known = dated.where("year is not null").groupBy("kind", "value").agg(
        F.count("*").alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("q"))
    # Take the menu's own year out of the sums, as if it had no date.
    others = dated.where("wanted").join(known, ["kind", "value"]).select(
        "id", (F.col("n") - F.when(y.isNull(), 0).otherwise(1)).alias("n"), (F.col("s") - F.coalesce(y, F.lit(0))).alias("s"),
        (F.col("q") - F.coalesce(y * y, F.lit(0))).alias("q")).where("n > 0")
    mean = F.col("s") / F.col("n")
    spread = (F.col("q") - F.col("s") * mean + SPREAD * TRUSTED) / (F.col("n") + TRUSTED)
    weight = F.round(1e6 / (spread * (1 + 1 / F.col("n")))).cast("long")
    return others.select("id", weight.alias("weight"), F.round(mean * 1000).cast("long").alias("mean")).groupBy("id").agg(
        (F.round(F.sum(F.col("weight") * F.col("mean")) / F.sum("weight") / 1000) + YEAR_LOW).cast("int").alias("year"))


def years_of_dishes(menus: DataFrame, shared: DataFrame, dishes: DataFrame) -> DataFrame:
    """The years in which all dishes of each wanted menu were served: id, earliest, latest."""
    years = dishes.where(span_is_valid("first_appeared", "last_appeared", YEAR_LOW, YEAR_HIGH)).select(
        F.col("id").cast("string").alias("value"), "first_appeared", "last_appeared")
    return shared.where("kind = 'dish'").join(menus.where("wanted").select("id"), "id").join(years, "value") \
                 .groupBy("id").agg(F.max("first_appeared").alias("earliest"), F.min("last_appeared").alias("latest"))


def estimate(t: MenuTables) -> DataFrame:
    """Year and estimated year of every menu: id, menu_year, estimated_year.

    Years outside 1800 to 2024 are typing errors, neither learned from nor
    estimated.
    """
    plausible = lambda year: F.when(year.between(YEAR_LOW, YEAR_HIGH), year)
    menus = t.menu.select("id", F.year(parse_date_lenient("date")).alias("menu_year"),
                          plausible(F.regexp_extract("call_number", r"^\s*(\d{4})(?!\d)", 1).try_cast("int")).alias("marked"))
    asked = menus.select("id", plausible(F.col("menu_year")).alias("year"), F.col("marked").isNull().alias("wanted"))
    shared = traits(t)
    learned = mean_year_of_others(asked, shared).join(years_of_dishes(asked, shared, t.dish), "id", "full")
    moved = F.least(F.greatest("year", "earliest"), "latest").cast("int")
    return menus.join(learned.select("id", moved.alias("learned")), "id", "left").select(
        "id", "menu_year", F.coalesce("marked", "learned").alias("estimated_year"))


def share_close(estimates: DataFrame, years: int = 5) -> float | None:
    """The share of plausibly dated menus that are estimated at most ``years`` off."""
    off = F.abs(F.col("estimated_year") - F.col("menu_year"))
    dated = estimates.where(F.col("menu_year").between(YEAR_LOW, YEAR_HIGH))
    return dated.agg(F.avg(F.coalesce(off <= years, F.lit(False)).cast("int"))).first()[0]


def estimate_menu_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimated year for every menu, also for dated ones, which show how far the estimates can be trusted."""
    return estimate(read_menu_tables(spark, data_dir))
