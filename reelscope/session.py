"""Session helpers: where jobs keep intermediate and output tables.

Jobs that must materialise data (CSV exports, streaming sinks, checkpoints
that cut lineage) write below the shared folder named by the session's
``spark.checkpoint.dir``.  A cluster sets that folder to shared storage; the
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder configured as ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call SparkContext.setCheckpointDir) before running this job"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/reelscope/{name}-{uuid.uuid4().hex}"


def local_session(cores: int = 4, shuffle_partitions: int = 4) -> SparkSession:
    """A local session for development and tests (UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("reelscope")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
