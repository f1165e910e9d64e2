"""Approximate aggregates stay within their error bounds; learned prices beat simple imputation.

Estimates are compared with exact answers computed by DuckDB over the same
tables, and the price model is scored on held-out items whose price it
never saw.
"""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from sanitas.plans import menus, quality_queries as qq
from sanitas.sources.tables import read_menu_tables

from conftest import duck


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = qq.approx_price_quantiles_per_dish(spark, sf001).collect()
    exact = dict(duck(sf001).execute(
        "SELECT dish_id, list(price ORDER BY price) FROM menu_item "
        "WHERE dish_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) GROUP BY dish_id").fetchall())
    assert len(got) == len(exact)
    for row in got:
        values = exact[row["dish_id"]]
        n = len(values)
        assert row["n_prices"] == n
        for q, v in ((0.05, row["p05"]), (0.5, row["p50"]), (0.95, row["p95"])):
            first, last = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert first <= last, "estimate is not one of the dish's prices"
            target, tol = math.ceil(q * n), 0.01 * n + 1
            assert min(abs(r - target) for r in (first, last, min(max(target, first), last))) <= tol


def test_distinct_dishes_per_year_within_ten_percent(spark, sf001):
    got = {r["menu_year"]: r["dishes"] for r in qq.approx_distinct_dishes_per_year(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT CAST(year(try_cast(substr(trim(m.date), 1, 10) AS DATE)) AS INTEGER) AS y, count(DISTINCT i.dish_id) "
        "FROM menu_item i JOIN menu_page p ON p.id = i.menu_page_id JOIN menu m ON m.id = p.menu_id "
        "WHERE i.dish_id IS NOT NULL AND regexp_full_match(trim(m.date), '\\d{4}-\\d{2}-\\d{2}(T\\d{2}:\\d{2}:\\d{2}Z?)?') "
        "AND try_cast(substr(trim(m.date), 1, 10) AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' "
        "GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[y] - exact[y]) <= 0.1 * exact[y] for y in exact)


def test_learned_prices_beat_midpoint_and_global_median_on_held_out_items(spark, sf001):
    t = read_menu_tables(spark, sf001)
    fold = F.abs(F.xxhash64("id", "menu_page_id", "dish_id")) % 5
    items = t.menu_item.withColumn("_fold", fold)
    held = items.filter((F.col("_fold") == 0) & (F.col("price") > 0)).select(
        "id", "menu_page_id", "dish_id", F.col("price").alias("truth")).dropDuplicates(["id", "menu_page_id", "dish_id"])
    hidden = items.withColumn("price", F.when(F.col("_fold") == 0, None).otherwise(F.col("price"))).drop("_fold")
    training = t._replace(menu_item=hidden)
    keys = ["id", "menu_page_id", "dish_id"]
    learned = qq.learn_prices(training).select(*keys, "predicted_price").dropDuplicates(keys)
    midpoint = menus.completed_prices(hidden, t.dish).select(*keys, F.col("_p").alias("mid")).dropDuplicates(keys)
    median = hidden.filter(F.col("price") > 0).agg(F.percentile_approx("price", 0.5)).first()[0]
    scored = held.join(learned, keys).join(midpoint, keys, "left")
    err = lambda c: F.avg(F.abs(F.log(F.greatest(c, F.lit(1e-6))) - F.log("truth")))
    r = scored.agg(err(F.col("predicted_price")).alias("learned"), err(F.col("mid")).alias("midpoint"),
                   err(F.lit(median)).alias("median"), F.count(F.lit(1)).alias("n")).first()
    assert r["n"] > 1000
    assert r["learned"] < r["median"] < r["midpoint"]
    assert r["learned"] < 0.7 * r["median"]


def test_price_outliers_against_exact_medians(spark, sf001):
    got = {r["id"]: r["ratio"] for r in qq.check_price_outliers(spark, sf001).collect()}
    rows = duck(sf001).execute(
        "WITH p AS (SELECT id, dish_id, price FROM menu_item WHERE dish_id IS NOT NULL AND price IS NOT NULL "
        "AND NOT isnan(price)), m AS (SELECT dish_id, quantile_disc(price, 0.5) AS med FROM p "
        "GROUP BY dish_id) SELECT p.id, p.price, m.med FROM p JOIN m USING (dish_id)").fetchall()
    assert got, "the tables hold typo prices, so some items must be flagged"
    for item, price, med in rows:
        if med <= 0:
            assert (item in got) == (price > 0), item
            continue
        exact = price / med
        if exact >= 12 or exact <= 1 / 12:
            assert item in got, (item, exact)
        if 1 / 8 < exact < 8:
            assert item not in got, (item, exact)
