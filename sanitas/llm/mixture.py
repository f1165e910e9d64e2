"""Mix sources to target weights with a low-discrepancy schedule of equal blocks.

Each source's documents are shuffled by a hash and laid end to end; the stream
is cut into blocks of equal word counts.  The mix is a sequence of slots, one
block each.  Slot number i stands at the van der Corput point of i (its bits
reversed, as a fraction), and the cumulative shares of the sources say whose
slot that point is, so that every stretch of the mix has nearly the target
shares.  Bit reversal is its own inverse: the slot of rank r of a source whose
share begins at point b stands at position reverse(b + r), which places all
slots without sorting or counting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
SLOTS_PER_CHUNK = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """The words each source contributes: source, documents, source_size, target (double).

    ``sizes`` has source and size.  Sources in code point order (null last) take
    the weights in turn and share the total size; none gets more than
    ``most_repeats`` times its own size, and what that leaves over is shared by
    weight among the others.  With q = most_repeats * size / weight ascending,
    the sources below some q are full and the others get weight * level; the
    level is found from running sums over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = (per_source
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
                .withColumn("most", F.col("source_size") * most_repeats)
                .withColumn("fullness", F.col("most") / F.col("weight")))
    by_fullness = Window.orderBy("fullness", F.col("source").asc_nulls_last())
    before = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fullness.rowsBetween(0, Window.unboundedFollowing)
    everything = by_fullness.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onward))
    reached = F.max(F.when(F.col("level") <= F.col("fullness"), F.col("level"))).over(everything)
    return levels.select("source", "documents", "source_size",
                         F.least(F.col("most").cast("double"), F.coalesce(reached, F.lit(0.0)) * F.col("weight"))
                         .alias("target"))


def slot_plan(targets: DataFrame, block_words: int) -> DataFrame:
    """Per source: its blocks, its slots, where its slots begin among all, and the bits of a slot number."""
    words = F.round("target").cast("long")
    blocks = F.ceil(F.col("source_size") / block_words)
    rest = words % F.col("source_size")
    plan = (targets.withColumn("words", words).withColumn("blocks", blocks)
            .withColumn("slots", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size")) * blocks
                                        + F.ceil(rest / block_words)).otherwise(0)))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("slots").over(by_name.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("slots").over(by_name.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return plan.withColumn("first_slot", before).withColumn("bits", F.length(F.bin(F.greatest(total - 1, F.lit(1)))))


def schedule(plan: DataFrame, block_words: int) -> DataFrame:
    """One row per slot: position, source, block, its repeat (from 1) and how many of the block's words it takes."""
    chunks = (plan.where("slots > 0")
              .select("*", F.explode(F.expr(f"sequence(0, (slots - 1) div {SLOTS_PER_CHUNK})")).alias("chunk"))
              .repartition("source", "chunk"))
    slots = chunks.select("*", F.explode(F.expr(
        f"sequence(chunk * {SLOTS_PER_CHUNK}, least((chunk + 1) * {SLOTS_PER_CHUNK}, slots) - 1)")).alias("rank"))
    block = F.col("rank") % F.col("blocks")
    epoch = F.floor(F.col("rank") / F.col("blocks"))
    return slots.select(
        F.expr("cast(conv(reverse(lpad(bin(first_slot + rank), bits, '0')), 2, 10) as bigint)").alias("position"),
        "source", block.alias("block"), (epoch + 1).cast("int").alias("repeat"),
        F.least(F.lit(block_words), F.col("words") - epoch * F.col("source_size") - block * block_words)
        .cast("long").alias("quota"))


def mix(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3,
        block_words: int = 1024, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Plan the mix; returns (pieces, documents).

    pieces: position in the mix, id, size, repeat (from 1), first_word and words:
    what to read, in order.  documents: one row per input row with id, size,
    source_size, target, taken (words the mix takes of it, repeats counted) and
    position (its first one in the mix, null if it is not taken).  A null text has
    size 0; a document of size 0 is taken 0 times; null is a source of its own.
    An empty table gives empty results.  Rows that repeat are documents of
    their own.  Reruns on the same rows and seed give the same mix.
    """
    sizes = stored(spark, docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    plan = stored(spark, slot_plan(source_targets(sizes, weights, most_repeats), block_words), "mix-plan")

    # A running sum in two levels: a source of n documents falls into about sqrt(n) parts.
    named = plan.select(F.col("source").alias("of"), "documents", "source_size", "target")
    order = F.xxhash64(F.lit(seed), "id")
    dealt = (sizes.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("order", order).withColumn("part", F.pmod("order", F.ceil(F.sqrt("documents")))))
    parts = dealt.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    offsets = parts.select(
        F.col("source").alias("of"), F.col("part").alias("of_part"),
        (F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")).alias("offset"))
    within = Window.partitionBy("source", "part").orderBy("order", "id", "size")
    placed = stored(spark, dealt
                    .withColumn("nth", F.row_number().over(within))
                    .withColumn("ahead", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
                                - F.col("size"))
                    .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
                    .select("id", "source", "part", "nth", "size", "source_size", "target",
                            (F.col("offset") + F.col("ahead")).alias("start")), "mix-order")

    end = F.col("start") + F.col("size")
    cut = placed.select("*", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))).alias("in_block"))
    begins = F.greatest(F.col("start") - F.col("in_block") * block_words, F.lit(0))
    ends = F.least(end - F.col("in_block") * block_words, F.lit(block_words))
    # The schedule grows with the corpus, though the table it is made from is small; it must not be broadcast.
    slots = schedule(plan, block_words).withColumnRenamed("source", "of").hint("merge")
    taken = (cut.withColumn("begins", begins).withColumn("ends", ends)
             .join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("in_block") == F.col("block")), "left")
             # Blocks without a slot are not taken; least() would pass over their missing quota.
             .withColumn("words", F.when(F.col("quota").isNotNull(), F.greatest(
                 F.least("ends", "quota") - F.col("begins"), F.lit(0))).otherwise(0)))
    pieces = taken.where("words > 0").select(
        "position", "id", "size", "repeat", (F.col("in_block") * block_words + F.col("begins") - F.col("start")).alias("first_word"),
        "words")
    documents = (taken.groupBy("source", "part", "nth", "id", "size", "source_size", "target")
                 .agg(F.sum("words").alias("taken"), F.min(F.when(F.col("words") > 0, F.col("position"))).alias("position"))
                 .select("id", "size", "source_size", "target", "taken", "position"))
    return pieces, documents
