"""Month-by-month violations and estimated menu years."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sanitas.plans import menu_years, menus, trend
from sanitas.sources.tables import read_menu_tables, read_table


def test_no_edits_no_months(spark, sf0001):
    edits = read_table(spark, sf0001, "item_edits").limit(0)
    assert trend.trend(spark, read_menu_tables(spark, sf0001), edits).collect() == []


def test_years_are_close_and_do_not_depend_on_the_own_date(spark, sf001):
    tables = read_menu_tables(spark, sf001)
    tables = tables._replace(menu=tables.menu.withColumn("call_number", F.when(F.col("id") % 3 > 0, F.col("call_number"))))
    rows = menu_years.estimate(tables).collect()
    assert len(rows) == tables.menu.count() and all(1800 <= r["estimated_year"] <= 2024 for r in rows)
    whole = menu_years.estimate(read_menu_tables(spark, sf001))
    assert menu_years.share_close(whole) >= 0.75
    before = {r["id"]: r["estimated_year"] for r in rows}
    for menu in [r["id"] for r in rows if r["id"] % 3 == 0 and r["menu_year"]][:3]:
        for date in (None, "1801-01-01"):
            changed = tables.menu.withColumn("date", F.when(F.col("id") == menu, F.lit(date)).otherwise(F.col("date")))
            again = menu_years.estimate(tables._replace(menu=changed.repartition(3))).where(F.col("id") == menu).first()
            assert again["estimated_year"] == before[menu]


def test_years_without_anything_to_learn_from(spark, sf0001):
    tables = read_menu_tables(spark, sf0001)
    bare = tables.menu.withColumns({"call_number": F.lit(None).cast("string"), "date": F.when(F.col("id") == 1, "1900-01-01")})
    rows = menu_years.estimate(tables._replace(menu=bare, menu_page=tables.menu_page.limit(0))).collect()
    assert {r["estimated_year"] for r in rows if r["id"] != 1} == {1900}
    assert [r["estimated_year"] for r in rows if r["id"] == 1] == [None]
