"""Size-checked broadcasting and scratch locations taken from the session."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reference lists broadcast only up to this many rows; beyond it the join shuffles.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only after counting it to at most ``max_rows`` rows.

    The count is a cheap job over a small lookup; a larger input is returned
    unhinted so the planner shuffles it instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer partitions.

    Inputs stored as one large row group read as a single partition, which would
    run per-row work (JSON parsing, hashing) on one core.  Inputs that already
    have enough splits are returned unchanged, so large tables are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session.

    Vault tables, checkpoints and stream progress live below it.  A session that runs in one
    process (a ``local`` master) and names no folder gets a temporary one, once; on a cluster a
    missing setting is an error, since executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vaultline-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")
