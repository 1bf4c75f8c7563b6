"""Session helpers: a local session for development and the shared work folder.

Jobs that persist intermediate tables (splits, caches, models, decision records)
write below the folder the cluster names in ``spark.checkpoint.dir``.  That
setting is read from the session; only a local session without it gets a fresh
private folder, which is what tests and laptop runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "newsframe") -> SparkSession:
    """Build (or reuse) a local session tuned for small test data."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one locally.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a
    machine-local temporary folder would not be visible to other executors, so
    a non-local master without the setting is an error.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if root and not context_dir:
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/rdd")
    root = root or context_dir
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; jobs that store tables need a shared folder")
    root = tempfile.mkdtemp(prefix="newsframe-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint root for the named job or store."""
    return "/".join([checkpoint_root(spark), "newsframe", *parts])


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below :func:`workspace` for one run."""
    return workspace(spark, *parts, uuid.uuid4().hex)
