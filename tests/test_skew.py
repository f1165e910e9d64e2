"""Correct results when one key holds a third of all rows, checked against brute force in pandas.

The rows are made up for the test: one dish (and one page of it) carries a
third of all items, with repeated ids, missing times and missing prices.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sanitas.operators import checks, repairs
from sanitas.operators.spans import value_extremes
from sanitas.plans import menus
from sanitas.sources import schemas


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        hot = i % 3 == 0
        dish = 1 if hot else rnd.randint(2, 400)
        page = 5 if (hot and i % 2 == 0) else rnd.randint(1, 300)
        when = None if i % 17 == 0 else dt.datetime(2012, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 50))
        price = None if i % 5 == 0 else round(rnd.uniform(0.1, 9.0), 2)
        rows.append((i // 2, page, price, None, dish, "2011-01-01 00:00:00 UTC",
                     None if when is None else when.strftime("%Y-%m-%d %H:%M:%S UTC"), 0.5, 0.5))
    items = spark.createDataFrame(rows, schemas.MENU_ITEM).repartition(7)
    return items, pd.DataFrame(rows, columns=[f.name for f in schemas.MENU_ITEM.fields])


def test_keep_latest_under_skew(skewed):
    items, pdf = skewed
    got = sorted(tuple(r) for r in menus.repair_keep_latest(items).select("id", "dish_id", "menu_page_id").collect())
    ranked = pdf.assign(missing=pdf.updated_at.isna(), at=pdf.updated_at.fillna(""))
    ranked = ranked.sort_values(["missing", "at", "id"], ascending=True)
    want = ranked.groupby(["dish_id", "menu_page_id"], dropna=False).tail(1)
    assert got == sorted(zip(want.id, want.dish_id, want.menu_page_id))


def test_duplicate_pairs_under_skew(skewed):
    items, pdf = skewed
    got = sorted(r["id"] for r in checks.duplicate_key_rows(items, menus.ITEM_PAIR).select("id").collect())
    sizes = pdf.groupby(["dish_id", "menu_page_id"], dropna=False).id.transform("size")
    assert got == sorted(pdf.id[sizes > 1])


def test_group_extremes_under_skew(skewed):
    items, pdf = skewed
    got = {r["_group"]: (r["_min_value"], r["_max_value"]) for r in value_extremes(items, "dish_id", "price").collect()}
    want = pdf.groupby("dish_id").price.agg(["min", "max"])
    assert got.keys() == set(want.index)
    for dish, row in want.iterrows():
        lo, hi = got[dish]
        assert (lo, hi) == ((None, None) if pd.isna(row["min"]) else (row["min"], row["max"]))


def test_keep_latest_aggregates_before_the_shuffle(skewed, capsys):
    items, _ = skewed
    repairs.keep_latest(items, menus.ITEM_PAIR, "updated_at", "id").explain()
    plan = capsys.readouterr().out
    # Printed top-down: the final max sits above the shuffle, the partial max below it.
    shuffle = plan.index("Exchange hashpartitioning")
    assert plan.index("functions=[max(") < shuffle < plan.index("partial_max")


def test_repeats_of_a_popular_dish_are_not_sought_in_one_task(spark, skewed):
    items, _ = skewed
    dishes = spark.createDataFrame([(1, 0.5, 2.0)], "id long, lowest_price double, highest_price double")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        priced = menus.repair_item_price(items.unionAll(items), dishes).where("dish_id = 1")
        tasks = [r["n"] for r in priced.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(tasks) == 2000 and max(tasks) < 1000
