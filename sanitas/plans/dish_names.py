"""Dishes entered under several spellings: find them, merge them, and suggest what a new name may mean."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.names import match_name
from sanitas.operators.checks import duplicate_key_rows
from sanitas.operators.near_names import nearest_texts
from sanitas.session import work_dir
from sanitas.sources.tables import read_table, write_table


def named_dishes(dishes: DataFrame, new_dishes: DataFrame) -> DataFrame:
    """The rows of both tables with the table they are from and their match_name."""
    tagged = [df.withColumn("table_name", F.lit(name)) for name, df in (("dish", dishes), ("new_dish", new_dishes))]
    return tagged[0].unionByName(tagged[1]).withColumn("match_name", match_name("name"))


def check_dish_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes whose names differ from another dish's only in case, spacing or accents, or not at all."""
    dishes = named_dishes(read_table(spark, data_dir, "dish"), read_table(spark, data_dir, "new_dish"))
    return duplicate_key_rows(dishes.select("table_name", "id", "name", "match_name"), ["match_name"])


class MergedDishes(NamedTuple):
    """What ``merge_variants`` writes."""

    dish: DataFrame  # one row per group of variants, with ``merged``, the number of dishes in it
    menu_item: DataFrame  # all items, with the dish that remains
    dish_merge: DataFrame  # every dish id and the id that remains for it: old_id, id


def merge_variants(dishes: DataFrame, new_dishes: DataFrame, items: DataFrame, output_dir: str) -> MergedDishes:
    """Merge dishes of equal match_name and write the three tables of ``MergedDishes`` below ``output_dir``.

    The existing dish with the least id remains, or the new one if none
    existed, with the widest years and price bounds of its group.  Items that
    name no dish keep their dish_id.
    """
    rows = named_dishes(dishes, new_dishes)
    first = F.min(F.struct(F.col("table_name") != "dish", "id", "name", "description"))
    groups = rows.groupBy("match_name").agg(
        first.alias("kept"), F.min("first_appeared").alias("first_appeared"), F.max("last_appeared").alias("last_appeared"),
        F.min("lowest_price").alias("lowest_price"), F.max("highest_price").alias("highest_price"), F.count("*").alias("merged"))
    groups = write_table(groups.select("kept.id", "kept.name", "kept.description", *groups.columns[2:], "match_name"),
                         output_dir, "dish")
    merges = write_table(rows.select(F.col("id").alias("old_id"), "match_name").join(groups.select("id", "match_name"), "match_name")
                         .select("old_id", "id"), output_dir, "dish_merge")
    moved = items.join(merges.toDF("old_id", "kept_id"), F.col("dish_id") == F.col("old_id"), "left") \
                 .withColumn("dish_id", F.coalesce("kept_id", "dish_id")).select(*items.columns)
    return MergedDishes(groups.drop("match_name"), write_table(moved, output_dir, "menu_item"), merges)


def merge_dish_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dish per group of spellings, existing and new, with the number of menu items that now name it."""
    tables = [read_table(spark, data_dir, name) for name in ("dish", "new_dish", "menu_item")]
    merged = merge_variants(*tables, work_dir(spark, "merged-dishes"))
    counts = merged.menu_item.groupBy(F.col("dish_id").alias("id")).agg(F.count("*").alias("items"))
    return merged.dish.join(counts, "id", "left").fillna(0, ["items"])


def suggest_dish_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new dish whose name no dish has, the dishes it may be a misspelling of: the nearest, up to 2 edits away."""
    named = [read_table(spark, data_dir, t).select(F.col("id").alias(f"{t}_id"), F.col("name").alias(f"{t}_name"),
                                                   match_name("name").alias(key))
             for t, key in (("new_dish", "text"), ("dish", "other"))]
    new, dishes = (write_table(df, work_dir(spark, "match-names"), "names") for df in named)
    known = dishes.select("other").distinct()
    unknown = new.select("text").distinct().join(known, F.col("text") == F.col("other"), "anti")
    return nearest_texts(unknown, known, 2).join(new, "text").join(dishes, "other").select(
        F.col("new_dish_id").alias("new_id"), F.col("new_dish_name").alias("new_name"), "dish_id", "dish_name", "distance")


_MATCH_NAME = r"trim(regexp_replace(lower(strip_accents(name)), '[\s\x{00A0}]+', ' ', 'g'))"
_PRESENT = "CASE WHEN isnan({0}) THEN NULL ELSE {0} END"
_NAMED = f"""
WITH named AS (SELECT *, {_MATCH_NAME} AS match_name
               FROM (SELECT 'dish' AS table_name, * FROM dish UNION ALL BY NAME SELECT 'new_dish' AS table_name, * FROM new_dish))"""

# Reference SQL (DuckDB), with which the tests compare the queries above.
DISH_NAME_VARIANTS_SQL = _NAMED + """
SELECT table_name, id, name, match_name FROM named
WHERE match_name IN (SELECT match_name FROM named GROUP BY match_name HAVING count(*) > 1)"""

MERGE_DISH_VARIANTS_SQL = _NAMED + f"""
, used AS (SELECT dish_id, count(*) AS n FROM menu_item GROUP BY dish_id)
SELECT arg_min(id, (table_name, id)) AS id, arg_min(name, (table_name, id)) AS name,
       first(description ORDER BY table_name, id) AS description,
       min(first_appeared) AS first_appeared, max(last_appeared) AS last_appeared,
       min({_PRESENT.format('lowest_price')}) AS lowest_price, max({_PRESENT.format('highest_price')}) AS highest_price,
       count(*) AS merged, CAST(coalesce(sum(n), 0) AS BIGINT) AS items
FROM named LEFT JOIN used ON dish_id = id GROUP BY match_name"""

SUGGEST_DISH_MATCHES_SQL = _NAMED + """
, pairs AS (SELECT n.id AS new_id, n.name AS new_name, d.id AS dish_id, d.name AS dish_name,
                   CAST(levenshtein(n.match_name, d.match_name) AS INTEGER) AS distance
            FROM named n JOIN named d ON n.table_name = 'new_dish' AND d.table_name = 'dish'
                                     AND abs(length(n.match_name) - length(d.match_name)) <= 2)
SELECT * FROM pairs WHERE distance BETWEEN 1 AND 2
QUALIFY distance = min(distance) OVER (PARTITION BY new_id)
    AND new_id NOT IN (SELECT new_id FROM pairs WHERE distance = 0)"""
