"""The command-line entry points run end to end in the current session."""

from __future__ import annotations

import json
import os

import pytest

from sanitas.operators import rules
from sanitas.plans import cleaning, report
from sanitas.sources import schemas
from sanitas.sources.tables import MenuTables, read_menu_tables, write_table
from sanitas.sources.versions import current_folder


def test_cleaning_command(spark, sf0001, tmp_path, capsys):
    cleaning.main(["--input", sf0001, "--output", str(tmp_path / "clean")])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == ["menu", "menu_page", "menu_item", "dish"]
    assert sorted(os.listdir(current_folder(spark, str(tmp_path / "clean")))) == [
        "dish.parquet", "menu.parquet", "menu_item.parquet", "menu_page.parquet"]
    cleaning.main(["--input", sf0001, "--output", str(tmp_path / "clean")])
    assert capsys.readouterr().out.splitlines() == lines


def test_report_command(spark, sf0001, tmp_path, capsys):
    report.main(["--input", sf0001, "--output", str(tmp_path / "clean")])
    rows = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [r[0] for r in rows] == ["check_duplicate_keys", "check_timestamp_order", "check_fk_page_menu",
                                    "check_fk_item_page", "check_fk_item_dish", "check_year_span",
                                    "check_price_bounds"]
    assert all(r[1].isdigit() and r[2].isdigit() for r in rows)


def _counts(text: str) -> list[list[str]]:
    return [line.split()[1:] for line in text.splitlines()]


@pytest.mark.parametrize("as_csv", [False, True])
def test_reports_on_stored_datasets(spark, sf0001, tmp_path, capsys, as_csv):
    raw, clean, option = sf0001, str(tmp_path / "clean"), []
    if as_csv:
        raw, option = str(tmp_path / "raw"), ["--csv"]
        for name, table in zip(MenuTables._fields, read_menu_tables(spark, sf0001)):
            write_table(table, raw, name, schemas.CSV_FILES)
    report.main(["--input", raw, "--output", clean, *option])
    both = _counts(capsys.readouterr().out)
    report.main(["--input", clean, *option])
    assert _counts(capsys.readouterr().out) == [[after] for _, after in both]
    report.main(["--input", raw, "--compare", clean, *option])
    assert [row[:2] for row in _counts(capsys.readouterr().out)] == both
    report.main(["--input", clean, "--compare", clean, *option])
    assert all(row[2:] == ["0", "0"] for row in _counts(capsys.readouterr().out))


def test_rules_command(spark, tmp_path, capsys):
    spark.createDataFrame([(1, 1, 5), (1, 1, 9), (2, None, 3)], "id int, parent int, at int").write.parquet(str(tmp_path / "a.parquet"))
    spark.createDataFrame([(1, 7)], "id int, at int").write.parquet(str(tmp_path / "b.parquet"))
    (tmp_path / "rules.json").write_text(json.dumps([
        {"name": "unique", "table": "a", "unique": ["id"]}, {"name": "small", "table": "a", "holds": "at < 9"},
        {"name": "parent", "table": "a", "column": "parent", "references": "b.id"},
        {"name": "order", "table": "a", "column": "parent", "references": "b.id", "holds": "b.at <= a.at"}]))
    rules.main(["--tables", str(tmp_path), "--rules", str(tmp_path / "rules.json")])
    assert [line.split() for line in capsys.readouterr().out.splitlines()] == [
        ["unique", "2"], ["small", "1"], ["parent", "1"], ["order", "1"]]


def test_cleaning_refuses_overlapping_folders(spark, tmp_path):
    for source, target in (("a", "a"), ("a", "a/b/../"), ("a/b", "a"), ("a", "a/b")):
        with pytest.raises(ValueError, match="overlaps"):
            cleaning.run(spark, str(tmp_path / source), f"file://{tmp_path}/{target}")
    assert not os.listdir(tmp_path)
