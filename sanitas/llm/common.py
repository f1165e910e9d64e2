"""Helpers shared by the corpus operators: stored intermediate tables and ASCII lower-casing."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sanitas.session import work_dir

SLICE_ROWS = 256  # rows handled at once inside a Python task, so that long texts stay within its memory


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The written table cuts the lineage (a lost executor costs one task, not the
    job) and has a known size, from which Spark decides about broadcasts.
    """
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


_operator, _caches = [""], []


def kept_between_tasks(fn: Callable) -> Callable:
    """Remember the last results of ``fn`` in a Python worker until it goes on to another operator.

    Workers outlive the tasks of a step, and what one step remembers would else
    take memory from all later ones.
    """
    cached = lru_cache(maxsize=2)(fn)
    _caches.append(cached)
    return cached


def _begin(operator: str) -> None:
    if _operator[0] != operator:
        _operator[0] = operator
        for cached in _caches:
            cached.cache_clear()


def map_rows(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to slices of Arrow batches; the result has the columns of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _begin(fn.__module__)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                yield fn(batch.slice(at, SLICE_ROWS))

    return df.mapInArrow(run, schema)
