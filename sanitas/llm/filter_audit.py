"""Show what each of several filters removes, whatever order they are applied in.

Filters overlap: a short text often has few different words too, so what a filter
removes depends on those before it.  The sets of filters applied so far form a
lattice whose edges each add one filter.  Counting the paths that reach an edge
forward from the empty set, and those that leave it backward from the full one,
gives the number of orders that pass it.  What an edge removes, weighted by that
number, is a filter's Shapley share; the steps of single orders are read from the
same edges.

The documents are reduced to one row per part and set of failed filters, so their
number only matters to one scan and one aggregate.
"""

from __future__ import annotations

from itertools import permutations
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
NAMES = "ABCDE"
COUNTS = ("removed", "kept", "redundant", "unique_fails", "good_lost", "toxic_lost")


def edges(filters: int) -> list[tuple[int, int, int]]:
    """Edges of the lattice: filters applied before (bits), the filter added, and the orders that pass."""
    states = range(1 << filters)
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    steps = [(s, f) for s in states for f in range(filters) if not s >> f & 1]
    for s, f in steps:
        reaching[s | 1 << f] += reaching[s]
    for s, f in reversed(steps):
        leaving[s] += leaving[s | 1 << f]
    return [(s, f, reaching[s] * leaving[s | 1 << f]) for s, f in steps]


def audit(spark: SparkSession, failures: DataFrame, names: str = NAMES) -> DataFrame:
    """What every filter removes at every step of every order.

    ``failures`` has one row per document or group of documents: part, failed (bit
    i is set if filter i fails), documents, good and toxic (how many of them are).
    Each filter has a letter of ``names``.  Columns: part, filter_order, step,
    kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley.  A part
    without failures has zeros; an empty table gives no rows.
    """
    n = len(names)
    if not 0 < n <= 7:
        raise ValueError("the orders of more than 7 filters are too many to list")
    lattice = edges(n)
    # What an edge does to documents that fail a given set of filters.
    effects = spark.createDataFrame(
        [(failed, s, f, orders, int(fails and not failed & s), int(not failed & (s | 1 << f)), int(fails and failed & s > 0),
          int(failed == 1 << f)) for failed in range(1 << n) for s, f, orders in lattice for fails in [failed >> f & 1]],
        "failed int, before int, filter int, orders long, removes int, keeps int, repeats int, alone int")
    orders = spark.createDataFrame(
        [("".join(names[f] for f in order), step + 1, sum(1 << f for f in order[:step]), order[step])
         for order in permutations(range(n)) for step in range(n)],
        "filter_order string, step int, before int, filter int")

    counted = failures.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("documents", "good", "toxic")))
    amount = {"removed": "documents * removes", "kept": "documents * keeps", "redundant": "documents * repeats",
              "unique_fails": "documents * alone", "good_lost": "good * removes", "toxic_lost": "toxic * removes"}
    by_edge = counted.join(F.broadcast(effects), "failed").groupBy("part", "before", "filter", "orders") \
                     .agg(*(F.sum(F.expr(e)).alias(c) for c, e in amount.items()))
    # A part has one row per edge, so the arrays that carry them past the Shapley sum are short.
    shares = by_edge.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"),
                                                   F.collect_list(F.struct("before", *COUNTS)).alias("edge")) \
                    .select("part", "filter", "shapley", F.inline("edge"))
    return shares.join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself.

    A: fewer than 200 words.  B: fewer than half of the words are different ones.
    C: more than 2 % of the characters are A-Z.  D: one of the characters #$%&*| occurs.
    """
    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " ", -1), "")
    capitals = F.length(text) - F.length(F.translate(text, ascii_uppercase, ""))
    failed = [F.size(words) < 200, 2 * F.size(F.array_distinct(words)) < F.size(words), 100 * capitals > 2 * F.length(text),
              text.rlike("[#$%&*|]")]
    return sum(((f.cast("int") * (1 << i)) for i, f in enumerate(failed)), F.lit(0))


def corpus_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    part_col: str = "source") -> DataFrame:
    """Failed filters of every document, as ``audit`` takes them: those of ``text_failures`` and E.

    E: a document of a smaller id has the same text.  ``labels`` (id, good,
    toxic: booleans) may cover some documents and repeat ids; one true label is
    enough.  A null text is an empty one, a null part belongs to '', and a null id
    comes before all others.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"),
                       F.sha2(text, 256).alias("digest"), text_failures(text).alias("failed"))
    first = F.min(F.struct("id"))
    repeated = rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = labels.groupBy(F.col("id").alias("labelled")).agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    is_true = lambda c: F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c)
    return rows.join(repeated, "digest", "left").join(known, F.col("id") == F.col("labelled"), "left").select(
        "part", (F.col("failed") + 16 * F.coalesce(F.col("first") < F.struct("id"), F.lit(False)).cast("int")).alias("failed"),
        F.lit(1).alias("documents"), is_true("good"), is_true("toxic"))
