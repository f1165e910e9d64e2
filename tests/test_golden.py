"""A small hand-made dataset whose checks and cleaning results were worked out by hand.

It covers the rules that plausible-looking wrong answers get wrong: a NULL
foreign key is an orphan, a NULL update time wins keep-latest, inverted
bounds make the upper cap win, filling one bound can invert the bounds, and
years outside 1800-2024 survive cleaning.
"""

from __future__ import annotations

import datetime as dt

import pytest

from sanitas.plans import cleaning, menus
from sanitas.sources import csv, schemas
from sanitas.sources.tables import MenuTables, table_path
from sanitas.sources.versions import current_folder


def _d(text):
    return None if text is None else dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def golden(spark):
    menu = spark.createDataFrame(
        [(1, "1900-04-15"), (2, "1950-06-01"), (3, "unknown"), (4, "1750-01-01"), (5, "2928-03-26")],
        "id long, date string")
    page = spark.createDataFrame([(10, 1), (20, 2), (30, 3), (40, 4), (50, 5), (60, 99), (70, None)],
                                 "id long, menu_id long")
    dish = spark.createDataFrame(
        [(1, "soup", 1900, 1950, 1.0, 3.0), (2, "roast", 0, 2928, None, None), (3, "tea", 1900, 1900, 5.0, None),
         (4, "pie", 1950, 1950, None, 2.0), (5, "ale", 1900, 1900, None, None), (6, "eel", 1900, 1900, 1.0, 2.0),
         (7, "jam", 1750, 1750, 1.0, 2.0), (8, "fig", 1950, 1900, 1.0, 2.0)],
        "id long, name string, first_appeared int, last_appeared int, lowest_price double, highest_price double")
    a, b, c = "2011-01-01", "2011-01-02", "2011-01-03"
    rows = [(101, 10, 1, 2.0, None, a, a), (102, 10, 1, 9.0, 12.0, a, b), (103, 20, 1, None, None, b, a),
            (104, 10, 2, 4.0, None, a, c), (105, 10, 2, 6.0, None, None, b), (106, 20, 2, 5.0, None, a, None),
            (107, 10, 3, 3.0, None, a, a), (108, 20, 4, None, None, a, a), (109, 10, 5, None, None, a, a),
            (110, 30, 6, 1.5, None, a, a), (111, 50, 6, 1.5, None, a, a), (112, 40, 7, 0.5, None, a, a),
            (113, 60, 1, 2.0, None, a, a), (114, 99, 1, 2.0, None, a, a), (115, 10, None, 1.0, None, a, a),
            (116, 10, None, 1.0, None, a, a), (117, 10, 99, 1.0, None, a, a), (118, 20, 3, None, None, a, a)]
    item = spark.createDataFrame(
        [(i, p, d, pr, hp, _d(cr), _d(up)) for i, p, d, pr, hp, cr, up in rows],
        "id long, menu_page_id long, dish_id long, price double, high_price double, "
        "created_at timestamp_ntz, updated_at timestamp_ntz")
    return MenuTables(menu, page, item, dish)


def _ids(df):
    return sorted(r[0] for r in df.select("id").collect())


def _check_ids(t: MenuTables) -> dict:
    out = {}
    for r in menus.violations_by_check(t).collect():
        out.setdefault(r["check_name"], []).append(r["id"])
    return {k: sorted(v) for k, v in out.items()}


def test_violations_before_cleaning(golden):
    assert _check_ids(golden) == {
        "check_duplicate_keys": [101, 102, 104, 105, 115, 116],
        "check_timestamp_order": [103, 105, 106],
        "check_fk_page_menu": [60, 70],
        "check_fk_item_page": [114],
        "check_fk_item_dish": [115, 116, 117],
        "check_year_span": [2, 3, 6, 7, 8],
        "check_price_bounds": [102, 103, 104, 105, 106, 107, 108, 109, 112, 118],
    }


def test_cleaned_tables(spark, golden, tmp_path):
    cleaned = cleaning.clean_tables(golden, str(tmp_path / "clean"))
    assert _ids(cleaned.menu) == [1, 2, 3, 4, 5]
    assert _ids(cleaned.menu_page) == [10, 20, 30, 40, 50]
    dishes = {r["id"]: tuple(r)[2:] for r in cleaned.dish.collect()}
    assert dishes == {1: (1900, 1950, 1.0, 3.0), 2: (1900, 1950, 4.0, 6.0), 3: (1900, 1950, 5.0, 3.0),
                      4: (1950, 1950, None, 2.0), 7: (1750, 1750, 1.0, 2.0)}
    items = {r["id"]: (r["menu_page_id"], r["dish_id"], r["price"], r["created_at"], r["updated_at"])
             for r in cleaned.menu_item.collect()}
    a, b = _d("2011-01-01"), _d("2011-01-02")
    assert items == {102: (10, 1, 3.0, a, b), 103: (20, 1, 2.0, b, b), 105: (10, 2, 6.0, None, None),
                     106: (20, 2, 5.0, a, a), 107: (10, 3, 5.0, a, a), 108: (20, 4, 2.0, a, a),
                     112: (40, 7, 1.0, a, a), 118: (20, 3, 3.0, a, a)}
    assert "high_price" not in cleaned.menu_item.columns
    assert _check_ids(cleaned) == {"check_timestamp_order": [105], "check_year_span": [7],
                                   "check_price_bounds": [107, 108, 118]}


def test_step_by_step_matches_fused_job(golden):
    steps = menus.cleaning_steps(golden)
    fused = menus.cleaned_items(steps.I, steps.B)
    assert sorted(map(tuple, steps.F.collect())) == sorted(map(tuple, fused.collect()))
    counts = [r["row_count"] for r in menus.step_counts(golden).orderBy("step_no").collect()]
    assert counts == [18, 5, 16, 6, 5, 15, 12, 8]


def test_drop_audit_lists_removed_rows(golden):
    audit = {}
    for r in menus.drop_audit(golden).collect():
        audit.setdefault(r["step_no"], []).append(r["id"])
    assert {k: sorted(v) for k, v in audit.items()} == {
        2: [60, 70], 3: [113, 114], 4: [6, 8], 5: [5], 6: [109], 7: [101, 104, 115], 8: [110, 111, 116, 117]}


def test_report_counts_every_check_with_zeros(golden):
    counts = {r["check_name"]: r["violations"] for r in menus.violation_counts(golden).collect()}
    assert counts == {"check_duplicate_keys": 6, "check_timestamp_order": 3, "check_fk_page_menu": 2,
                      "check_fk_item_page": 1, "check_fk_item_dish": 3, "check_year_span": 5,
                      "check_price_bounds": 10}
    empty = MenuTables(*(df.limit(0) for df in golden))
    zeros = {r["check_name"]: r["violations"] for r in menus.violation_counts(empty).collect()}
    assert zeros == dict.fromkeys(menus.CHECK_NAMES, 0)


def test_item_checks_do_not_shuffle_audit_times(golden, capsys):
    menus.item_flags(golden.menu_item, golden.menu_page, golden.dish).explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    shuffled = [step for step in steps if "Exchange\n" in step]
    assert shuffled and not any("created_at" in step or "updated_at" in step for step in shuffled)


def test_keep_latest_null_time_wins_then_highest_id(spark):
    t1, t2 = _d("2011-01-01"), _d("2011-01-02")
    df = spark.createDataFrame([(1, 5, 5, t2), (2, 5, 5, None), (3, 6, None, t1), (4, 6, None, t1),
                                (5, None, None, t1), (6, None, None, t2)],
                               "id long, dish_id long, menu_page_id long, updated_at timestamp_ntz")
    kept = sorted(r["id"] for r in menus.repair_keep_latest(df).collect())
    assert kept == [2, 4, 6]


def test_repeated_cleaning_stops_when_stable(spark, golden, tmp_path):
    # Without dish 3 (inverted bounds flip its item prices every round) the job settles: round 2
    # fills dish 4's missing low bound from the price round 1 imputed for item 108, round 3 changes nothing.
    stable = golden._replace(dish=golden.dish.filter("id != 3"))
    out = cleaning.clean_repeatedly(stable, str(tmp_path / "stable"), max_rounds=10)
    assert {r["rounds"] for r in out.collect()} == {3}
    once = cleaning.clean_tables(stable, str(tmp_path / "once")).menu_item
    assert sorted(map(tuple, out.drop("rounds").collect())) == sorted(map(tuple, once.collect()))


def test_repeated_cleaning_stops_at_the_round_limit(spark, golden, tmp_path):
    out = cleaning.clean_repeatedly(golden, str(tmp_path / "flip"), max_rounds=3)
    prices = {r["id"]: r["price"] for r in out.collect()}
    assert {r["rounds"] for r in out.collect()} == {3}
    # Dish 3 has bounds [5, 3]: each round moves items 107 and 118 to the other bound.
    assert (prices[107], prices[118]) == (5.0, 3.0)


def test_repeated_cleaning_leaves_settled_dishes_alone(spark, golden, tmp_path, monkeypatch):
    cleaned, clean = [], cleaning.clean_tables

    def noted(tables, *args):
        cleaned.append({r["id"] for r in tables.dish.collect()})
        return clean(tables, *args)

    monkeypatch.setattr(cleaning, "clean_tables", noted)
    out = cleaning.clean_repeatedly(golden, str(tmp_path / "rounds"), max_rounds=4)
    expected = golden
    for r in range(4):
        expected = clean(expected, str(tmp_path / f"all-{r}"))
    assert sorted(map(tuple, out.drop("rounds").collect())) == sorted(map(tuple, expected.menu_item.collect()))
    assert len(cleaned) == 4 and 3 in cleaned[1] and cleaned[1] < {r["id"] for r in expected.dish.collect()}
    last = current_folder(spark, str(tmp_path / "rounds" / "round=4"))
    assert _rows(spark.read.parquet(table_path(last, n)) for n in MenuTables._fields) == _rows(expected)


def test_csv_input_is_parsed_once(spark, golden, tmp_path, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    items = golden.menu_item.mapInArrow(counted, golden.menu_item.schema)
    cleaning.clean_tables(golden._replace(menu_item=items), str(tmp_path / "csv"), schemas.CSV_FILES)
    assert parsed.value == golden.menu_item.count()


def test_cleaning_empty_tables(spark, golden, tmp_path):
    empty = MenuTables(*(df.limit(0) for df in golden))
    cleaned = cleaning.clean_tables(empty, str(tmp_path / "empty"))
    assert all(df.count() == 0 for df in cleaned)
    assert menus.step_counts(empty).filter("row_count != 0").isEmpty()
    assert menus.drop_audit(empty).isEmpty()


def _rows(tables) -> list:
    return [sorted(map(tuple, df.collect()), key=str) for df in tables]


@pytest.mark.parametrize("csv_files", [None, schemas.CSV_FILES])
def test_cleaning_again_replaces_the_tables(spark, golden, tmp_path, monkeypatch, csv_files):
    folder = str(tmp_path / "out")
    expected = _rows(cleaning.clean_tables(golden, str(tmp_path / "once")))

    def read() -> list:
        now, kinds = current_folder(spark, folder), {name: df.schema for name, df in cleaned._asdict().items()}
        return _rows(csv.read_csv_table(spark, f"{now}/{csv_files[name]}", kind) if csv_files
                     else spark.read.schema(kind).parquet(table_path(now, name)) for name, kind in kinds.items())

    def stop(*args):
        raise KeyboardInterrupt

    # The first run ever stops before it writes the items, then one runs through.
    with monkeypatch.context() as stopped:
        stopped.setattr(cleaning.menus, "cleaned_items", stop)
        with pytest.raises(KeyboardInterrupt):
            cleaning.clean_tables(golden, folder, csv_files)
    cleaned = cleaning.clean_tables(golden, folder, csv_files)
    assert _rows(cleaned) == expected == read()
    # A stopped run with other input leaves what readers see; a finished one replaces all of it.
    fewer = golden._replace(menu_item=golden.menu_item.limit(0))
    with monkeypatch.context() as stopped:
        stopped.setattr(cleaning.menus, "cleaned_items", stop)
        with pytest.raises(KeyboardInterrupt):
            cleaning.clean_tables(fewer, folder, csv_files)
    assert read() == expected
    cleaning.clean_tables(fewer, folder, csv_files)
    assert read()[1] == expected[1] and read()[2:] == [[], []]
    cleaning.clean_tables(golden, folder, csv_files)
    assert read() == expected


def test_csv_tables_are_replaced(spark, golden, tmp_path):
    tables, declared = golden._asdict(), {name: df.schema for name, df in golden._asdict().items()}
    folder = str(tmp_path / "csv")
    csv.write_csv_tables({"dish": golden.dish.limit(1), "menu": golden.menu}, folder)
    for _ in range(2):
        csv.write_csv_tables(tables, folder)
        assert _rows(csv.read_csv_tables(spark, folder, declared).values()) == _rows(golden)
