"""Analyses of edits, prices, violations and distributions against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from sanitas.operators import distributions, explanations, level_shifts
from sanitas.plans import insights
from sanitas.sources import schemas
from sanitas.sources.tables import read_menu_tables


@pytest.fixture(scope="module")
def edits(spark):
    draw = random.Random(1)
    rows = []
    for i in range(600):
        at = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=draw.randrange(0, 400, 7))
        op = draw.choice(["insert", "update", "update", "delete"])
        price = None if op == "delete" else draw.choice([None, math.nan, 1.0, 1.0, 2.0, 3.5])
        rows.append((i, draw.choice([1, *range(40)]), op, 1, 1, price, None, draw.choice([None, *"aAbcdefgh"]), at, at))
    return rows + rows[50:90]


def _edits(spark, rows):
    return spark.createDataFrame(random.Random(2).sample(rows, len(rows)), schemas.ITEM_EDITS).repartition(5)


def test_edits_that_do_not_fit_their_moment(spark, edits):
    exists, before, expected = {i: i % 2 == 0 for i in range(40)}, {}, set()
    for edit, item, op, *_, at in sorted(set(edits), key=lambda r: (r[8], r[0])):
        if (op == "insert") == exists[item]:
            expected.add((edit, item, op, before.get(item)))
        exists[item], before[item] = op != "delete", edit
    items = spark.createDataFrame([(i,) for i in range(0, 40, 2)] * 2, "id long")
    found = insights.misplaced_edits(items, _edits(spark, edits)).collect()
    assert {(r["edit_id"], r["item_id"], r["op"], r["previous_edit_id"]) for r in found} == expected
    assert len(found) == len(expected) > 100


def test_trust_and_credible_prices(spark, edits):
    last = {}
    for edit, item, _, _, _, price, _, editor, at, _ in sorted(set(edits), key=lambda r: (r[8], r[0])):
        if editor is not None and price is not None and not math.isnan(price):
            last[item, editor] = price
    items = defaultdict(dict)
    for (item, editor), price in last.items():
        items[item][editor] = price
    items = {i: c for i, c in items.items() if len(c) > 1}
    trust = {e: 1.0 for c in items.values() for e in c}
    for _ in range(20):
        credible = {(i, p): sum(trust[e] for e, q in c.items() if q == p) / sum(trust[e] for e in c) for i, c in items.items() for p in c.values()}
        own = {e: [credible[i, c[e]] for i, c in items.items() if e in c] for e in trust}
        trust = {e: sum(x) / len(x) for e, x in own.items()}
    judged = insights.judge_editors(_edits(spark, edits))
    assert {r["source"]: (r["claims"], pytest.approx(r["trust"])) for r in judged.sources.collect()} == {e: (len(own[e]), t) for e, t in trust.items()}
    found = {r["item"]: r for r in judged.values.collect()}
    assert found.keys() == items.keys()
    for item, row in found.items():
        assert row["credibility"] == pytest.approx(max(v for (i, _), v in credible.items() if i == item))
        assert row["credibility"] == pytest.approx(credible[item, row["value"]])
    assert insights.judge_editors(_edits(spark, edits).limit(0)).sources.isEmpty()


def _cost(values, cuts, penalty):
    runs = [values[a:b] for a, b in zip([0, *cuts], [*cuts, len(values)])]
    return penalty * len(cuts) + sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs)


def test_level_shifts_cost_the_least(spark):
    draw = random.Random(3)
    series = {(k, draw.choice([None, "x"])): [draw.choice([1.0, 1.2, 3.0, 3.3, 9.0]) for _ in range(draw.randrange(1, 9))] for k in range(40)}
    points = [(*key, 1900 + 2 * i, v) for key, values in series.items() for i, v in enumerate(values)] + [(0, "y", 1950, 0.0), (1, "y", 1950, None)]
    frame = spark.createDataFrame(random.Random(4).sample(points, len(points)), "k long, c string, year int, v double").repartition(3)
    found = defaultdict(list)
    for r in level_shifts.level_shifts(frame, ("k", "c"), "year", "v").orderBy("shift_year").collect():
        found[r["k"], r["c"]].append(r)
    assert found.keys() <= series.keys() and len(found) > 10
    for key, values in series.items():
        logs = [math.log(v) for v in values]
        cuts = [(r["shift_year"] - 1900) // 2 for r in found[key]]
        best = min(_cost(logs, c, 0.5) for n in range(len(logs)) for c in combinations(range(1, len(logs)), n))
        assert _cost(logs, cuts, 0.5) == pytest.approx(best)
        bounds = [0, *cuts, len(logs)]
        levels = [math.exp(sum(logs[a:b]) / (b - a)) for a, b in zip(bounds, bounds[1:])]
        assert [(r["v_before"], r["v_after"]) for r in found[key]] == [pytest.approx(p) for p in zip(levels, levels[1:])]


def test_explaining_groups_equal_trying_all(spark):
    draw = random.Random(5)
    names, flags = ("a", "b", "c"), ("f", "g", "never")
    rows = []
    for _ in range(900):
        a, b, c = draw.choice([None, 1, 1, 2, 3, *range(50)]), draw.choice([True, False]), draw.choice([None, "", "x", "y", "y"])
        rows.append((a, b, c, draw.random() < (0.9 if a == 1 and b else 0.1), draw.random() < (0.5 if c is None else 0.2), False))
    expected = set()
    for f, flag in enumerate(flags[:2]):
        total, explained = sum(r[3 + f] for r in rows), []
        for size in (1, 2, 3):
            for given in combinations(range(3), size):
                for key, n in Counter(tuple(r[i] for i in given) for r in rows).items():
                    bad = sum(r[3 + f] for r in rows if tuple(r[i] for i in given) == key)
                    values = set(zip(given, key))
                    if bad >= 0.05 * total and bad / n >= 1.5 * total / len(rows) and not any(e < values for e in explained):
                        explained.append(values)
                        by = dict(values)
                        expected.add((flag, ", ".join(names[i] for i in given), by.get(0), by.get(1), by.get(2), n, bad))
    frame = spark.createDataFrame(rows, "a long, b boolean, c string, f boolean, g boolean, never boolean").repartition(4)
    found = explanations.explain(frame, flags, names)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 3
    assert found.schema["a"].dataType == frame.schema["a"].dataType
    assert explanations.explain(frame.limit(0), flags, names).isEmpty()


def test_distances_between_distributions(spark):
    draw = random.Random(6)
    first = [(draw.choice([None, math.nan, 5.0, draw.gauss(5, 2)]), draw.randrange(100), None) for _ in range(20_000)]
    second = [(draw.choice([5.0, 5.0, draw.gauss(6, 2)]), draw.randrange(100), 1) for _ in range(9_000)]
    a, b = (spark.createDataFrame(rows, "x double, y int, z int").repartition(6) for rows in (first, second))
    found = {r["column_name"]: r for r in distributions.compare(a, b, "xyz").collect()}
    for i, name in enumerate("xy"):
        one, two = ([r[i] for r in rows if r[i] is not None and not math.isnan(r[i])] for rows in (first, second))
        steps = defaultdict(float)
        for values, sign in ((one, 1), (two, -1)):
            for v in values:
                steps[v] += sign / len(values)
        total, most = 0.0, 0.0
        for v in sorted(steps):
            total += steps[v]
            most = max(most, abs(total))
        assert found[name]["distance"] == pytest.approx(most, abs=0.01)
        assert found[name]["missing_first"] == pytest.approx(1 - len(one) / len(first))
    assert found["z"]["distance"] is None and (found["z"]["missing_first"], found["z"]["missing_second"]) == (1, 0)
    assert all(r["distance"] <= 0.01 for r in distributions.compare(a, a.repartition(3), "xy").collect())
    assert distributions.compare(a.limit(0), b, "x").first()["missing_first"] is None


def test_datasets_compared_with_themselves(spark, odd):
    t = read_menu_tables(spark, odd)
    rows = insights.compare_values(t, t).collect()
    assert len(rows) == 12 and all(r["distance"] <= 0.01 and r["missing_first"] == r["missing_second"] for r in rows)
