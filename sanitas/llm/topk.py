"""Exact best matches by inner product, located with global score histograms.

Every query is scored against every candidate, block by block.  Counting the
scores in wide bins, over all blocks, tells in which bin a query's k-th best
score lies; counting within that bin in narrower ones gives it exactly after a
few rounds.  Then only scores above it are returned, and as many equal ones as
are missing, smaller ids first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.llm.common import stored

BINS = 256
EXACT = 2.0 ** 53  # doubles hold every integer up to here
LOWEST = -(1 << 62)


def whole_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x, or null if one is missing or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _pack(rows: DataFrame, size: int, dim: int) -> DataFrame:
    """Blocks of up to ``size`` vectors: block, ids, vectors (binary; shorter vectors end in zeros).

    A block's number plus a vector's place in it is a number of its own for every row.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                chunk = batch.slice(at, size)
                vectors = np.zeros((chunk.num_rows, dim))
                lengths = np.diff(chunk.column(1).offsets.to_numpy())
                vectors[np.arange(dim) < lengths[:, None]] = chunk.column(1).flatten().to_numpy()
                ids = chunk.column(0).to_numpy(zero_copy_only=False).astype("i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part + block]), pa.array([ids.tobytes()], pa.binary()),
                     pa.array([vectors.tobytes()], pa.binary())], names=["block", "ids", "vectors"])
                block += chunk.num_rows

    return rows.mapInArrow(pack, "block long, ids binary, vectors binary")


def _scores(row: dict, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of queries and candidates and their scores; a query's own score is the lowest."""
    queries, candidates = (np.frombuffer(row[c], "i8") for c in ("query_ids", "ids"))
    a, b = (np.frombuffer(row[c]).reshape(-1, dim) for c in ("query_vectors", "vectors"))
    scores = (a @ b.T).astype("i8")
    scores[queries[:, None] == candidates] = LOWEST
    return queries, candidates, scores


def _count(pairs: DataFrame, k: int, dim: int, width: int, within: int | None) -> DataFrame:
    """How many scores fall in each bin of ``width``: query_row, bin, scores.

    ``within`` is the width of the bin located before.  Bins below a block's own
    k best cannot hold the k-th best of all, and are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, candidates, scores = _scores(row, dim)
                least = np.full(len(queries), LOWEST + 1)
                if len(candidates) > k:
                    least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
                chosen = scores >= least[:, None]
                if within:
                    low = np.array(row["lows"])[:, None]
                    chosen &= (scores >= low) & (scores < low + within)
                which, where = np.nonzero(chosen)
                found, n = np.unique(np.stack([which, scores[which, where] // width]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(row["query_block"] + found[0]), pa.array(found[1]), pa.array(n)],
                                                 names=["query_row", "bin", "scores"])

    return pairs.mapInArrow(count, "query_row long, bin long, scores long")


def _choose(pairs: DataFrame, dim: int) -> DataFrame:
    """Scores above each query's k-th best, and of each block as many equal ones as may be missing."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, candidates, scores = _scores(row, dim)
                order = np.argsort(candidates, kind="stable")
                candidates, scores = candidates[order], scores[:, order]
                low, missing = (np.array(row[c])[:, None] for c in ("lows", "missing"))
                equal = scores == low
                chosen = ((scores > low) | (equal & (np.cumsum(equal, axis=1) <= missing))) & (scores > LOWEST)
                which, where = np.nonzero(chosen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["query_block"] + which), pa.array(queries[which]), pa.array(candidates[where]),
                     pa.array(scores[which, where])], names=["query_row", "query_id", "vec_id", "score"])

    return pairs.mapInArrow(choose, "query_row long, query_id long, vec_id long, score long")


def best_matches(spark: SparkSession, queries: DataFrame, candidates: DataFrame, k: int = 20, scale: int = 64,
                 id_col: str = "vec_id", vector_col: str = "embedding", query_block: int = 512,
                 candidate_block: int = 2048) -> DataFrame:
    """The ``k`` best candidates of every query: query_id, rank (from 1), vec_id, score.

    The score is the inner product of the vectors floor(scale * x); a query never
    matches the candidate of its own id; equal scores go to the smaller id; with
    fewer candidates all are returned.  Every row of ``queries`` gets its own
    matches, also if its id occurs in others.  Rows without an id and vectors
    that are null or hold a null or non-finite component take no part; a shorter
    vector counts as ending in zeros.  Fails if a score could exceed 2^53.
    """
    whole = lambda df: df.select(F.col(id_col).alias("id"), whole_vector(F.col(vector_col), scale).alias("vector")) \
                         .where("id is not null and vector is not null")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    bounds = whole(candidates.select(id_col, vector_col).unionAll(queries.select(id_col, vector_col))) \
        .agg(F.max(F.size("vector")), F.max(squares)).first()
    dim, largest = max(bounds[0] or 0, 1), int(bounds[1] or 0) + 1
    if largest >= EXACT:
        raise ValueError("the vectors are too long for exact scores")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = stored(spark, _pack(whole(queries).coalesce(tasks), query_block, dim), "topk-queries")
    asked = asked.withColumnsRenamed({"block": "query_block", "ids": "query_ids", "vectors": "query_vectors"})
    given = stored(spark, _pack(whole(candidates), candidate_block, dim), "topk-candidates").drop("block")
    # Blocks of the stated queries meet blocks of candidates; no pair of single rows is made.
    pairs = lambda state: given.repartition(tasks).crossJoin(asked if state is None else asked.join(state, "query_block"))

    state, width, within = None, max(1, -(-2 * largest // BINS)), None
    while True:
        counts = _count(pairs(state), k, dim, width, within).groupBy("query_row", "bin").agg(F.sum("scores").alias("scores"))
        state, located = _locate(spark, counts, asked, located if within else None, k, width)
        if width == 1:
            break
        width, within = max(1, -(-width // BINS)), width
    best = _choose(pairs(state), dim)
    by_score = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _locate(spark: SparkSession, counts: DataFrame, asked: DataFrame, before: DataFrame | None, k: int,
            width: int) -> tuple[DataFrame, DataFrame]:
    """Find each query's bin that holds its k-th best score, and how many of its scores are still missing there."""
    missing = counts.withColumn("missing", F.lit(k)) if before is None else counts.join(before.drop("low"), "query_row")
    downward = Window.partitionBy("query_row").orderBy(F.desc("bin"))
    summed = missing.withColumn("above", F.sum("scores").over(downward) - F.col("scores"))
    found = stored(spark, summed.where("above < missing and above + scores >= missing").select(
        "query_row", (F.col("bin") * width).alias("low"), (F.col("missing") - F.col("above")).alias("missing")),
        "topk-located")
    # Back into the order of the packed ids; a query with fewer than k candidates takes all.
    ids = asked.select("query_block", "query_ids").mapInArrow(_unpack, "query_block long, nth int, query_row long")
    state = (ids.join(found, "query_row", "left").groupBy("query_block").agg(F.array_sort(F.collect_list(F.struct(
        "nth", F.coalesce("low", F.lit(LOWEST)).alias("low"), F.coalesce("missing", F.lit(k)).alias("missing")))).alias("s"))
        .select("query_block", F.col("s.low").alias("lows"), F.col("s.missing").alias("missing")))
    return stored(spark, state, "topk-state"), found


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, ids in zip(*(c.to_pylist() for c in batch.columns)):
            ids = np.frombuffer(ids, "i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), block)), pa.array(np.arange(len(ids), dtype="i4")),
                 pa.array(block + np.arange(len(ids)))],
                names=["query_block", "nth", "query_row"])
