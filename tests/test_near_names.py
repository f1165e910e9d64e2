"""Nearest texts against comparing every pair, with texts made up for the test."""

from __future__ import annotations

import random

from sanitas.functions.names import plain_name
from sanitas.operators.near_names import nearest_texts


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(draw: random.Random, text: str) -> str:
    for _ in range(draw.randrange(4)):
        at = draw.randrange(len(text) + 1)
        text = text[:at] + draw.choice(["", "a", "é", "😀"]) + text[at + draw.randrange(2):]
    return text


def test_finds_exactly_the_nearest(spark):
    draw = random.Random(5)
    sizes = [0, 1, 2, 3, 5, 12, *range(28, 37), 80]
    others = {"".join(draw.choices("abé ", k=n)) for n in sizes for _ in range(6)}
    texts = {_edited(draw, t) for t in sorted(others) for _ in range(2)}
    expected = set()
    for t in texts:
        found = {o: _distance(t, o) for o in others}
        expected |= {(t, o, d) for o, d in found.items() if d == min(found.values()) <= 2}
    table = lambda values: spark.createDataFrame([(v,) for v in sorted(values)], "name string")
    got = nearest_texts(table(texts), table(others)).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_keys_are_never_broadcast(spark):
    table = spark.createDataFrame([("pea soup",), ("tea",)], "name string")
    plan = nearest_texts(table, table)._jdf.queryExecution().sparkPlan().toString()
    on_keys = [line for line in plan.splitlines() if "Join" in line and "key#" in line]
    assert on_keys and all("SortMergeJoin" in line for line in on_keys)


def test_plain_name():
    assert [plain_name(n) for n in (None, "", "  Caf\u00e9\t\u00a0AU  lait ", "Cafe\u0301 au lait", "Sm\u00f8rrebr\u00f8d")] == [
        None, "", "cafe au lait", "cafe au lait", "sm\u00f8rrebr\u00f8d"]
