"""Session helpers: a tuned local session and shared work folders.

Jobs that persist intermediate tables (the cleaning job's output, streaming
sinks and their checkpoints, lineage cuts) write below the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is shared storage on a
cluster, so any executor can read what another one wrote and a lost executor
costs only a task retry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: AQE re-plans joins from measured sizes
# (broadcasting only sides that measured small) and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app_name: str = "sanitas", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session for tests, benchmarks and small runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is set."""
    current = checkpoint_root(spark)
    if current:
        return current
    if not fallback:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when it has none."""
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions expose only the configuration
        current = None
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors")
    return f"{root.rstrip('/')}/sanitas-{purpose}-{uuid.uuid4().hex[:12]}"
