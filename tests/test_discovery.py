"""Dependencies and references found in tables, against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from sanitas.operators import references, rules
from sanitas.plans import discovery


def smallest_sets(rows: list[tuple], names: list[str], share: float) -> set:
    found = []
    for size in range(1, len(names)):
        for s in combinations(range(len(names)), size):
            for a in set(range(len(names))) - set(s):
                counts = {}
                for row in rows:
                    counts.setdefault(tuple(row[i] for i in s), Counter())[row[a]] += 1
                broken = sum(sum(c.values()) - max(c.values()) for c in counts.values())
                if broken <= share * len(rows) and not any(set(t) < set(s) and b == a for t, b, _ in found):
                    found.append((s, a, broken))
    return {(", ".join(names[i] for i in s), names[a], n) for s, a, n in found}


def references_by_comparing(tables: dict[str, dict[str, list]], least: float) -> set:
    columns = {(t, c): values for t, table in tables.items() for c, values in table.items()}
    found = set()
    for (t, c), values in columns.items():
        present = [v for v in values if v is not None]
        for (kt, kc), keys in columns.items():
            kinds = {type(v) for v in present + keys if v is not None}
            if (t, c) != (kt, kc) and present and len(kinds) == 1 and None not in keys and len(set(keys)) == len(keys):
                n = sum(v in keys for v in present)
                if n and n >= least * len(present):
                    found.add((t, c, kt, kc, n / len(present), len(set(present) & set(keys)) / len(keys), len(present) - n))
    return found


def test_references_equal_comparing_all_columns(spark):
    draw = random.Random(8)
    n = 60
    tables = {
        "a": {"id": list(range(n)), "name": [f"n{i}" for i in range(n)], "b": [draw.choice([None, *range(100, 130)]) for _ in range(n)],
              "empty": [None] * n, "value": [draw.randrange(n + 3) for _ in range(n)]},
        "b": {"id": list(range(100, 130)), "a b": [draw.choice(["n1", "n2", "N2", "n2 "]) for _ in range(30)]},
        "none": {"id": []}}
    schemas = {"a": "id bigint, name string, b int, empty int, value smallint", "b": "id int, `a b` string", "none": "id int"}
    frames = {t: spark.createDataFrame(list(zip(*c.values())), schemas[t]).repartition(3) for t, c in tables.items()}
    for least in (0.9, 0.4):
        found = references.discover(frames, least)
        assert {tuple(r) for r in found.collect()} == references_by_comparing(tables, least)
    rules_found = references.as_rules(found)
    counts = {r["rule"]: r["violations"] for r in rules.count_violations(rules_found, frames).collect()}
    missing = sum(v is None for v in tables["a"]["b"])
    assert counts["a.b->b.id"] == missing and len(counts) == len(rules_found)


def test_references_of_the_menu_tables(spark, sf001):
    found = {tuple(r)[:4]: r for r in discovery.discover_references(spark, sf001).collect()}
    for reference in (("menu_page", "menu_id", "menu", "id"), ("menu_item", "menu_page_id", "menu_page", "id"),
                      ("menu_item", "dish_id", "dish", "id"), ("item_edits", "dish_id", "dish", "id")):
        assert found[reference]["matching_share"] > 0.95 and found[reference]["violations"] > 0
