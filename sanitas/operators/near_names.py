"""Find, for each of many short texts, the nearest among many others by edit distance.

No text is compared with all others.  The others are cut into ``PARTS`` parts each.
Up to ``most`` edits change at most ``most`` of them; the rest stay whole and only
move by a few places.  So for every choice of parts that may have changed, texts are
joined on a hash of all that lies outside them.  This finds every pair, and few
that are further apart, as most of a text has to agree.
"""

from __future__ import annotations

from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 8  # more parts give more keys, of which each leaves out less of the text


def _changes(most: int, moves: bool) -> list[tuple[int, ...]]:
    """The parts that may have changed, and by how many places the text after each of them moved."""
    shifts = [s for s in product(range(-most, most + 1), repeat=most) if sum(abs(b - a) for a, b in pairwise((0, *s))) <= most]
    return [(*parts, *s) for parts in combinations(range(PARTS), most) for s in (shifts if moves else [(0,) * most])]


def _with_keys(df: DataFrame, most: int, moves: bool) -> DataFrame:
    """A row with a ``key`` for each of ``_changes``; the text is read as one whose length was changed by the last move."""
    name = df.columns[0]
    change, text = F.col("change"), F.col(name)
    length = F.char_length(text) - change[2 * most - 1]
    border = lambda part: F.floor(length * part / PARTS).cast("int")
    starts = [F.lit(0), *[border(change[i] + 1) for i in range(most)]]
    ends = [*[border(change[i]) for i in range(most)], length]
    moved = [F.lit(0), *[change[most + i] for i in range(most)]]
    kept = [F.substring(text, start + by + 1, end - start) for start, end, by in zip(starts, ends, moved)]
    changes = F.array(*[F.array(*map(F.lit, c)) for c in _changes(most, moves)])
    return df.select(name, F.explode(changes).alias("change")).where(length >= 0) \
             .select(name, F.xxhash64(length, *[change[i] for i in range(most)], *kept).alias("key"))


def nearest_texts(texts: DataFrame, others: DataFrame, most: int = 2) -> DataFrame:
    """Per text, the others at the least distance any of them has from it, if that is at most ``most``.

    Both tables have one column of distinct texts.  Returns text, other and
    distance, the number of characters to insert, delete or replace.
    """
    # The keys are many times larger than the tables, from whose size Spark would conclude that they can be broadcast.
    keys = _with_keys(texts.toDF("text"), most, True).hint("merge")
    near = keys.join(_with_keys(others.toDF("other"), most, False), "key") \
               .select("text", "other", F.levenshtein("text", "other", most).alias("distance")).where("distance >= 0").distinct()
    least = near.groupBy("text").agg(F.min("distance").alias("distance"))
    return near.join(least, ["text", "distance"]).select("text", "other", "distance")
