"""Repairs by declared rules, against brute force on made-up rows and reference SQL on stored ones."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from sanitas.operators import rule_repairs
from sanitas.operators.rules import Rule, count_violations
from sanitas.plans import sales

from conftest import duck, rows_of, sql_rows

RULES = [
    Rule("boss", "staff", column="boss", references="staff.id"),
    Rule("home", "staff", column="office", references="offices.id"),
    Rule("head", "offices", column="head", references="staff.id"),
    Rule("visit", "visits", column="office", references="offices.id"),
    Rule("opened", "visits", column="office", references="offices.id", holds="offices.since <= visits.day"),
    Rule("once", "visits", unique=("office", "guest"), newest_by="day"),
    Rule("first_visit", "gifts", column="day", references="visits.day"),
]


def _greatest_sound_subset(staff, offices, visits):
    """Drop broken rows one at a time until none is left."""
    staff, offices, visits = list(staff), list(offices), list(visits)
    while True:
        people, places = {s[0] for s in staff}, {o[0]: o for o in offices}
        for rows, sound in [(staff, lambda s: s[1] in people and s[2] in places), (offices, lambda o: o[1] in people),
                            (visits, lambda v: v[0] in places and None not in (v[2], places[v[0]][2]) and places[v[0]][2] <= v[2])]:
            broken = next((r for r in rows if not sound(r)), None)
            if broken:
                rows.remove(broken)
                break
        else:
            return staff, offices, visits


@pytest.mark.parametrize("seed", [1, 2])
def test_tables_that_refer_to_themselves_and_each_other(spark, seed):
    draw = random.Random(seed)
    staff = [(i, draw.choice([i, max(i - 1, 0), draw.randrange(45), None if i % 9 == 0 else 0]), draw.randrange(12)) for i in range(40)]
    offices = [(i, draw.randrange(44), draw.choice([None, 1, 2, 3])) for i in range(11)]
    visits = [(draw.choice([None, *range(13)]), draw.choice([None, "a", "b"]), draw.choice([None, 1, 2, 3, 4]), draw.choice([None, "x", "y"]))
              for _ in range(150)]
    visits += visits[:30]
    gifts = [(d,) for d in (None, 1, 2, 3, 4, 9)]
    frames = {"staff": spark.createDataFrame(staff, "id long, boss long, office long"),
              "offices": spark.createDataFrame(offices, "id long, head long, since int"),
              "visits": spark.createDataFrame(visits, "office long, guest string, day int, note string"),
              "gifts": spark.createDataFrame(gifts, "day int")}
    expected = _greatest_sound_subset(staff, offices, visits)
    newest = {}
    for v in expected[2]:
        order = lambda r: [(x is not None, x or 0) for x in (r[2], r[0])] + [(x is not None, x or "") for x in (r[1], r[3])]
        if v[:2] not in newest or order(v) > order(newest[v[:2]]):
            newest[v[:2]] = v
    shuffled = draw.sample(RULES, len(RULES))
    found = rule_repairs.repair(spark, shuffled, frames)
    left = {name: Counter(map(tuple, df.collect())) for name, df in found.remaining.items()}
    assert left["staff"] == Counter(expected[0]) and left["offices"] == Counter(expected[1])
    assert left["visits"] == Counter(newest.values())
    assert set(left["gifts"]) == {(d,) for d in {v[2] for v in newest.values()}}
    assert {r["violations"] for r in count_violations(RULES, found.remaining).collect()} == {0}
    assert not rule_repairs.repair(spark, RULES, found.remaining).removed
    for name, rows in frames.items():
        gone = Counter(map(tuple, rows.collect())) - left[name]
        listed = {tuple(r)[:-1] for r in found.removed[name].collect()} if name in found.removed else set()
        assert set(gone) == listed


def test_whole_rows_are_shuffled_once_for_all_references(spark, monkeypatch, capsys):
    write = rule_repairs.write_table

    def explained(df, *args):
        df.explain("formatted")
        return write(df, *args)

    monkeypatch.setattr(rule_repairs, "write_table", explained)
    frames = {"offices": spark.range(5000).selectExpr("id", "id % 7 as since"), "guests": spark.range(5000),
              "visits": spark.range(6000).selectExpr("if(id % 10 = 0, null, id % 5001) as office", "id % 4999 as guest",
                                                     "id % 5 as day", "string(id) as note")}
    rules = [RULES[3], RULES[4], Rule("guest", "visits", column="guest", references="guests.id")]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "20000", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = rule_repairs.repair(spark, rules, frames)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    steps = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange\n" in step and "note" in step.partition("Arguments")[0] for step in steps) == 1
    sound = [i for i in range(6000) if i % 10 and i % 5001 < 5000 and i % 5001 % 7 <= i % 5]
    assert sorted(int(r["note"]) for r in found.remaining["visits"].collect()) == sound


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_sales(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = sales.repair_sales(spark, data_dir)
    columns, expected = sql_rows(duck(data_dir), sales.REPAIRED_LINES_SQL)
    assert found.columns == columns and rows_of(found) == expected


def test_empty_tables_and_command(spark, tmp_path, capsys):
    spark.createDataFrame([], "id long, up long").write.parquet(str(tmp_path / "a.parquet"))
    spark.createDataFrame([(1, 1), (2, 7), (2, 1)], "id long, up long").write.parquet(str(tmp_path / "b.parquet"))
    (tmp_path / "rules.json").write_text(json.dumps([
        {"name": "up", "table": "b", "column": "up", "references": "b.id"},
        {"name": "none", "table": "a", "column": "up", "references": "b.id"}]))
    rule_repairs.main(["--tables", str(tmp_path), "--rules", str(tmp_path / "rules.json"), "--output", str(tmp_path / "out")])
    assert capsys.readouterr().out.split() == ["b", "up", "1"]
