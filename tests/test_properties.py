"""Properties of the operators on the odd tables and on small rows built here."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from sanitas.operators import audit, checks, repairs
from sanitas.plans import menus
from sanitas.sources import schemas
from sanitas.sources.csv import read_csv_table, write_csv_table
from sanitas.sources.tables import read_menu_tables

from conftest import rows_of


def test_semi_and_anti_join_partition_the_child(spark, odd):
    t = read_menu_tables(spark, odd)
    kept = repairs.drop_orphans(t.menu_item, "dish_id", t.dish, "id")
    orphans = checks.orphan_rows(t.menu_item, "dish_id", t.dish, "id")
    assert audit.multiset_equal(kept.unionByName(orphans), t.menu_item)


def test_results_do_not_depend_on_partitioning(spark, odd):
    t = read_menu_tables(spark, odd)
    shuffled = t._replace(menu_item=t.menu_item.repartition(13, "price"), dish=t.dish.repartition(3))
    steps, shuffled_steps = menus.cleaning_steps(t), menus.cleaning_steps(shuffled)
    assert audit.multiset_equal(steps.F, shuffled_steps.F)
    assert audit.multiset_equal(menus.violation_counts(t), menus.violation_counts(shuffled))


def test_extra_columns_pass_through(spark, odd):
    t = read_menu_tables(spark, odd)
    tagged = t.menu_item.withColumn("source_file", F.lit("export-7"))
    steps = menus.cleaning_steps(t._replace(menu_item=tagged))
    assert "source_file" in steps.F.columns
    assert steps.F.filter(F.col("source_file") != "export-7").isEmpty()


def test_cleaning_postconditions(spark, odd):
    t = read_menu_tables(spark, odd)
    cleaned = menus.clean(t)
    counts = {r["check_name"]: r["violations"] for r in menus.violation_counts(cleaned).collect()}
    for name in ("check_duplicate_keys", "check_fk_page_menu", "check_fk_item_page", "check_fk_item_dish"):
        assert counts[name] == 0, name
    assert cleaned.menu_item.groupBy("dish_id", "menu_page_id").count().filter("count > 1").isEmpty()


def test_position_matches_brute_force(spark):
    rows = [(i % 7, None if i % 5 == 0 else (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = sorted((r["pos"], r["v"], r["id"]) for r in audit.with_position(spark, df, order, "pos").collect())
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(v, i) for _, v, i in got] == [(v, i) for i, v in want]


def test_multiset_equality_counts_repeats(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k long, s string")
    b = spark.createDataFrame([(1, None), (2, "x")], "k long, s string")
    assert audit.multiset_equal(a, a.orderBy("k"))
    assert not audit.multiset_equal(a, b)


def test_csv_round_trip_of_awkward_text(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    # Made-up menu rows with commas, doubled quotes, line breaks, padding and missing-value words.
    rows = [(1, 'Dinner, "gala"', "line one\nline two", "  padded  ", "NA", None, "", "1900-01-01", "n/a",
             "Dollars", "complete"),
            (12, "Café", "a\r\nb", None, "null", "None", "x", None, "#N/A", "", "under review")]
    df = spark.createDataFrame(rows, schemas.MENU)
    path = os.path.join(folder, "menu.csv")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, schemas.MENU)
    tokens = {"NA", "n/a", "null", "None", "#N/A", ""}
    want = [tuple(None if v in tokens else v for v in r) for r in rows]
    assert rows_of(back) == sorted(want, key=lambda r: r[0])


def test_csv_reader_drops_row_number_column_and_reads_float_ids(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    path = os.path.join(folder, "menu_page.csv")
    with open(path, "w") as f:
        f.write(",id,menu_id,page_number,image_id,full_height,full_width,uuid\n"
                "0,10,12.0,1,ps_1,,,u-1\n1,11,NaN,2.0,123,10,20,u-2\n")
    got = read_csv_table(spark, path, schemas.MENU_PAGE).collect()
    assert [tuple(r) for r in got] == [(10, 12, 1, "ps_1", None, None, "u-1"), (11, None, 2, "123", 10, 20, "u-2")]


def test_removed_rows_spreads_a_heavily_removed_key(spark):
    before = spark.createDataFrame([(1,)] * 25 + [(2,)] * 3 + [(3,)], "id long")
    after = spark.createDataFrame([(1,)] * 2 + [(2,)] * 3, "id long")
    got = sorted(r["id"] for r in audit.removed_rows(before, after, "id", chunk_rows=4).collect())
    want = sorted(r["id"] for r in before.exceptAll(after).collect())
    assert got == want == [1] * 23 + [3]
