"""Output folders that a job can write again and again.

Every run writes its tables to a version folder of its own and then adds a row to
the folder's list of versions.  Readers take the newest version listed, so they
see either all tables of a run or none, also while the next run is writing or
after one was stopped.  No earlier table is changed or deleted; versions that are
no longer wanted can be removed by hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTED = "version string, finished_at timestamp"


def listed_versions(spark: SparkSession, folder: str) -> DataFrame | None:
    """The finished versions in ``folder``, or None if no job has finished one there."""
    try:
        return spark.read.schema(LISTED).parquet(f"{folder.rstrip('/')}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_folder(spark: SparkSession, folder: str) -> str:
    """Where the tables of ``folder`` are: its newest finished version, or the folder itself if it has none."""
    versions = listed_versions(spark, folder)
    newest = versions and versions.agg(F.max_by("version", F.struct("finished_at", "version"))).first()[0]
    return f"{folder.rstrip('/')}/{newest}" if newest else folder


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """A new folder to write tables to; they become the current ones of ``folder`` when the block ends without an error."""
    version = f"version-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    yield f"{folder.rstrip('/')}/{version}"
    row = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("finished_at"))
    row.coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/versions")
