"""Group documents that share most of their word shingles, with b-bit MinHash.

Each text's set of shingles is summed up by the minima of many hash functions.
Bands of minima propose candidates; of each minimum only the low bits are kept,
packed into a few integers, from which counting equal bits, corrected for bits
that agree by chance, estimates how similar two sets are.  Pairs that may be
similar enough are then confirmed on the full sets.

Texts with equal sets are one class from the start, and a class is represented
by its smallest id.  Within a band's bucket, members are compared with a centre
first.  Members that stay apart are compared with each other in small buckets,
and in large ones only if they differ from the centre in much the same way.  So
large groups of copies take about as many comparisons as members.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.llm.common import map_rows, stored
from sanitas.llm.components import connected

BANDS, ROWS = 30, 5
KEPT_BITS, KEPT = 4, 128  # of each of the first KEPT minima
MARGIN = 0.17  # five standard deviations of the estimate from KEPT minima
SMALL_BUCKET = 32  # members that are compared with each other; larger buckets go by their centre
MOST_BROADCAST_IDS = 5_000_000  # 40 MB

PROFILE = "id long, n_shingles long, set_a long, set_b long, bands array<long>, signature array<long>"


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20_240_501)
    n = BANDS * ROWS
    return (draw.integers(0, 1 << 32, (n, 1), "u4"), draw.integers(0, 1 << 31, (n, 1), "u4") * np.uint32(2) + np.uint32(1),
            draw.integers(0, 1 << 63, ROWS, "u8") * np.uint64(2) + np.uint64(1))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words is one shingle; a text without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), "u8", len(parts))
    runs = max(1, len(parts) - words + 1) if parts else 0
    joined = np.full(runs, min(words, len(parts)), "u8")
    for i in range(min(words, len(parts))):
        joined = _mixed(joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + runs])
    return np.unique(joined)


def _minima(found: np.ndarray) -> np.ndarray:
    flips, factors, _ = _functions()
    values = (found >> np.uint64(32)).astype("u4")
    return np.min([((values[i:i + 2048] ^ flips) * factors).min(axis=1) for i in range(0, len(values), 2048)], axis=0)


def _profile(words: int):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = shingles(text, words)
            if not len(found):
                rows.append((doc, 0, None, None, [], []))
                continue
            minima = _minima(found)
            bands = _mixed((minima.reshape(BANDS, ROWS) * _functions()[2]).sum(axis=1, dtype="u8") + np.arange(BANDS, dtype="u8"))
            low = (minima[:KEPT] & ((1 << KEPT_BITS) - 1)).astype("u8").reshape(-1, 64 // KEPT_BITS)
            signature = (low << np.arange(0, 64, KEPT_BITS, dtype="u8")).sum(axis=1, dtype="u8")
            set_a, set_b = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), "i8").tolist()
            rows.append((doc, len(found), set_a, set_b, bands.view("i8").tolist(), signature.view("i8").tolist()))
        many = pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [many] * 2)],
                                          names=["id", "n_shingles", "set_a", "set_b", "bands", "signature"])
    return run


def _sets(words: int):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingles(text, words).view("i8") for text in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                          names=["id", "shingles"])
    return run


def estimated_similarity(a, b):
    """Share of equal minima, from the kept bits of two signatures, less what agrees by chance."""
    ones = sum(1 << i for i in range(0, 64, KEPT_BITS))
    ones = ones - (1 << 64) if ones >> 63 else ones

    def differing(x, y):
        z = x.bitwiseXOR(y)
        folded = z
        for i in range(1, KEPT_BITS):
            folded = folded.bitwiseOR(F.shiftrightunsigned(z, i))
        return F.bit_count(folded.bitwiseAND(F.lit(ones)))

    unequal = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 2.0 ** -KEPT_BITS
    return (1 - unequal / KEPT - chance) / (1 - chance)


def _full_sets(spark: SparkSession, ids: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """id and shingles of the texts that ``ids`` names."""
    needed = stored(spark, ids.distinct(), "needed-ids")
    # A short list goes to the texts; a long one makes them move.
    needed = F.broadcast(needed) if needed.count() <= MOST_BROADCAST_IDS else needed.hint("merge")
    return stored(spark, map_rows(texts.join(needed, "id", "semi").select("id", "text"), _sets(words),
                                  "id long, shingles array<long>"), "shingle-sets")


def _confirmed(spark: SparkSession, pairs: DataFrame, representatives: DataFrame, texts: DataFrame, words: int,
               percent: int) -> DataFrame:
    """Of ``pairs`` (a, b), those whose full sets are similar enough."""
    side = lambda x: representatives.select(F.col("id").alias(x), F.col("signature").alias(f"signature_{x}"),
                                            F.col("n_shingles").alias(f"n_{x}"))
    likely = stored(spark, pairs.distinct().join(side("a"), "a").join(side("b"), "b")
                    .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                    .where(estimated_similarity(F.col("signature_a"), F.col("signature_b")) >= percent / 100 - MARGIN)
                    .select("a", "b"), "likely-pairs")
    sets = _full_sets(spark, likely.select(F.explode(F.array("a", "b")).alias("id")), texts, words)
    both = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.withColumn("shared", shared).where(
        100 * F.col("shared") >= percent * (F.size("set_a") + F.size("set_b") - F.col("shared"))).select("a", "b")


def _pairs_around_centres(spark: SparkSession, members: DataFrame, texts: DataFrame, words: int,
                          percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (id, component, centre) whose links join all that are similar enough.

    A member's changes are the shingles that either it or its centre lacks.  Two
    members differ by the changes that only one of them has.  So if they are
    similar and have no change in common, both are similar to the centre, and
    pairs with it join them.  All other pairs share changes, and are found by the
    rarest one they share: in the order of frequency they have in common at most
    the changes from there on, and are left out if those are too few.  Changes
    that many members took up thus propose no pairs unless they can suffice.
    """
    sets = _full_sets(spark, members.select(F.explode(F.array("id", "centre")).alias("id")), texts, words)
    same, other = 100 + percent, 100 - percent  # similar: same * differing shingles <= other * sum of both sizes
    near = stored(spark, members.join(sets.toDF("id", "own"), "id").join(sets.toDF("centre", "central"), "centre").select(
        "id", "component", "centre", F.size("own").alias("n"), F.size("central").alias("n_centre"),
        F.concat(F.array_except("own", "central"), F.array_except("central", "own")).alias("changes"))
        .withColumn("size", F.size("changes")).withColumn("close", F.expr(f"{same} * size <= {other} * (n + n_centre)")),
        "around-centres")

    changes = near.withColumn("shingle", F.explode("changes")).drop("changes")
    frequency = stored(spark, changes.groupBy("centre", "shingle").agg(F.count("*").alias("members")).where("members > 1"),
                       "shared-changes")
    onward = F.row_number().over(Window.partitionBy("centre", "id").orderBy(F.desc("members"), F.desc("shingle")))
    # A similar text lacks few of a member's changes, and one that is not close to the centre shares over half of them.
    changes = stored(spark, changes.join(frequency, ["centre", "shingle"]).withColumn("onward", onward)
                     .where(f"{percent} * (size - onward) <= {other} * n").drop("members"), "ordered-changes")
    either = changes.where(f"2 * {same} * onward > {same} * size + {other} * (n_centre - n)")
    far = changes.where("not close").select("centre", "shingle", *(F.col(c).alias(f"{c}_b") for c in (
        "id", "component", "n", "size", "onward")))
    sharing = either.join(far, ["centre", "shingle"]).where(
        f"component != component_b and (close or id < id_b) and "
        f"{same} * (size + size_b - 2 * least(onward, onward_b)) <= {other} * (n + n_b)")
    return near.where("close and id != centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")) \
               .unionAll(sharing.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")))


def group(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
          percent: int = 80) -> DataFrame:
    """One row per input row: id, n_shingles, component (the smallest id its links reach, itself included).

    Two texts are linked if their sets of ``words``-word shingles have at least
    ``percent`` % of their union in common.  Null texts and texts without words
    are linked with nothing.  Rows of equal id should not differ in text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = stored(spark, map_rows(texts, _profile(words), PROFILE), "shingle-profiles")
    classes = stored(spark, profiles.where("n_shingles > 0").groupBy("set_a", "set_b")
                     .agg(F.min("id").alias("first"), F.count("*").alias("copies")), "equal-sets")
    representatives = profiles.join(classes.select(F.col("first").alias("id")), "id", "semi")

    banded = representatives.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(spark, banded.join(shared, "band"), "band-members")
    # The text that most others were made from shares the most bands with them, and becomes the centre.
    reach = members.groupBy("id").agg(F.sum("n").alias("reach"))
    members = stored(spark, members.join(reach, "id"), "ranked-members")
    centres = members.groupBy("band").agg(F.max_by("id", F.struct("reach", "id")).alias("centre"))
    members = stored(spark, members.drop("reach").join(centres, "band"), "centred-members")

    pairs = members.where("id != centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
    links = stored(spark, _confirmed(spark, pairs, representatives, texts, words, percent), "similar-pairs")
    placed = members.join(connected(spark, links), F.col("id") == F.col("node"), "left") \
                    .withColumn("component", F.coalesce("component", "id")).drop("node")
    apart = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")) \
                  .where("least < most").select("band")
    left = stored(spark, placed.join(apart, "band"), "apart-members")
    small = left.where(F.col("n") <= SMALL_BUCKET)
    other = small.select("band", F.col("id").alias("other"), F.col("component").alias("other_component"))
    pairs = small.join(other, "band").where("id < other and component != other_component") \
                 .select(F.col("id").alias("a"), F.col("other").alias("b"))
    large = left.where(F.col("n") > SMALL_BUCKET).select("id", "component", "centre").distinct()
    # Buckets of one group overlap.  Any text can be the centre, so each centre gives way to the one it shares most bands with.
    bands = members.join(large.select(F.col("centre").alias("id")).distinct(), "id", "semi") \
                   .groupBy("id", "centre").agg(F.struct(F.count("*"), F.max("n"), "centre").alias("bands"))
    nearest = bands.groupBy(F.col("id").alias("centre")).agg(F.max_by("centre", "bands").alias("nearest"))
    large = large.join(nearest, "centre").select("id", "component", F.col("nearest").alias("centre")).distinct()
    pairs = pairs.unionAll(_pairs_around_centres(spark, large, texts, words, percent))
    links = links.unionAll(_confirmed(spark, pairs, representatives, texts, words, percent))
    groups = connected(spark, links)

    grouped = classes.join(groups, F.col("first") == F.col("node"), "left") \
                     .select("set_a", "set_b", F.coalesce("component", "first").alias("component"), "first", "copies") \
                     .where("copies > 1 or component != first").select("set_a", "set_b", "component")
    return profiles.select("id", "n_shingles", "set_a", "set_b").join(grouped, ["set_a", "set_b"], "left") \
                   .select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
