"""Filter interactions against applying the filters in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from sanitas.llm import filter_audit, queries

LABELS = "id long, good boolean, toxic boolean"


def brute_force(docs: list[tuple], good: set, toxic: set) -> dict:
    """Counts per part, order and step; ``docs`` holds (id, text, part)."""

    def failed(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {f for f, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": any((other or "") == text and j < i for j, other, _ in docs)}.items() if fails}

    found, shapley = {}, Counter()
    rows = [(i, part or "", failed(i, text or "")) for i, text, part in docs]
    for order in map("".join, permutations("ABCDE")):
        for part in {p for _, p, _ in rows}:
            left = [(i, f) for i, p, f in rows if p == part]
            every = left
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(gone)
                found[part, order, step] = (len(left), len(gone), sum(name in f for _, f in every) - len(gone),
                                            sum(f == {name} for _, f in every), sum(i in good for i in gone),
                                            sum(i in toxic for i in gone))
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def result(df) -> dict:
    rows = df.collect()
    found = {(r["part"], r["filter_order"], r["step"]): (
        r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["good_lost"], r["toxic_lost"], r["shapley"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_every_order_equals_applying_the_filters(spark):
    draw = random.Random(5)
    texts = [None, "", "a b", "x" * 5000, " ".join(f"w{i}" for i in range(30_000)), "W " * 300, "é\x0b|　b \x1c"]
    for _ in range(120):
        words = [draw.choice("abcdefgh") * draw.randrange(1, 40) for _ in range(draw.choice([3, 199, 200, 260]))]
        texts.append(" ".join(words) + draw.choice(["", "", " $", " " + "A" * draw.randrange(30)]))
    texts += draw.sample(texts, 40)
    docs = [(i * 3, t, draw.choice([None, "", "a", "b"])) for i, t in enumerate(texts)]
    docs += docs[20:25]  # repeated rows
    draw.shuffle(docs)
    labels = [(i * 3, draw.random() < 0.5, draw.random() < 0.2) for i in range(0, len(texts), 2)] + [(0, None, None), (999_999, True, True)]
    frame = spark.createDataFrame([(*d, "x", 1, 2) for d in docs],
                                  "doc_id long, text string, source string, part string, id int, good int").repartition(4)
    failures = filter_audit.corpus_failures(frame, spark.createDataFrame(labels + labels[:3], LABELS))
    good, toxic = ({i for i, *flags in labels if flags[k]} for k in (0, 1))
    assert result(filter_audit.audit(spark, failures)) == brute_force(docs, good, toxic)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    failures = filter_audit.corpus_failures(docs, spark.createDataFrame([], LABELS))
    assert filter_audit.audit(spark, failures).count() == 0


def test_orders_are_counted_by_paths():
    passing = filter_audit.edges(3)
    assert len(passing) == 12 and sum(n for before, _, n in passing if before == 0) == 6
    assert {(before, f): n for before, f, n in passing}[0b011, 2] == 2


def test_query_covers_all_sources(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").collect()
    expected = brute_force([tuple(r) for r in docs.select("doc_id", "text", "source").collect()],
                           {r["doc_id"] for r in labels if r["quality"] == 1}, {r["doc_id"] for r in labels if r["toxic"] == 1})
    assert result(queries.filter_interactions(spark, sf0001)) == expected
