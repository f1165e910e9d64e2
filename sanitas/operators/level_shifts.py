"""Find where a series moves to a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cheapest_runs(values: np.ndarray, penalty: float) -> list[int]:
    """Where the runs after the first one begin, if the squared distances to each run's mean plus ``penalty`` per such run are least."""
    centred = values - values.mean()
    sums, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred ** 2)]
    best, begins = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    best[0] = -penalty
    for end in range(1, len(values) + 1):
        begin = np.arange(end)
        cost = best[:end] + penalty + squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        begins[end] = np.argmin(cost)
        best[end] = cost[begins[end]]
    found, end = [], len(values)
    while begins[end]:
        end = begins[end]
        found.append(int(end))
    return found[::-1]


def level_shifts(points: DataFrame, keys: tuple[str, ...], time: str, value: str, penalty: float = 0.5) -> DataFrame:
    """One row per move to a new level: the keys, shift_<time>, <value>_before and <value>_after.

    The logarithms of ``value`` are divided into runs at the least cost (see
    ``cheapest_runs``); before and after are the runs' geometric means.  ``points``
    has one row per series and time.  Values that are missing or not above 0 are
    left out.  A series must fit a task, so use it for yearly or daily values.
    """
    series = points.where(F.col(value) > 0).where(~F.isnan(value)).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"), F.log(value).alias("x")))).alias("points")).where("size(points) > 1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, points in enumerate(batch.column(0).to_pylist()):
                x = np.array([p["x"] for p in points])
                cuts = cheapest_runs(x, penalty)
                levels = np.exp([part.mean() for part in np.split(x, cuts)]).tolist()
                found += [(row, points[cut]["t"], *levels[i:i + 2]) for i, cut in enumerate(cuts)]
            rows, *columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(rows, pa.int64())) for c in batch.columns[1:]), pa.array(columns[0], pa.int64()),
                 *(pa.array(c, pa.float64()) for c in columns[1:])], names=[f.name for f in kinds])

    kept = series.select("points", *keys)
    kinds = kept.select(*keys, F.lit(0).cast("long").alias("shift"), F.lit(0.0).alias("before"), F.lit(0.0).alias("after")).schema
    return kept.mapInArrow(run, kinds).select(
        *keys, F.col("shift").cast(points.schema[time].dataType).alias(f"shift_{time}"),
        F.col("before").alias(f"{value}_before"), F.col("after").alias(f"{value}_after"))
