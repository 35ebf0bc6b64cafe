"""Session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "loadshape") -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, Arrow, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir``). Only in local mode, when it is
    unset, a fresh scratch folder is made and registered; on a cluster an unset
    folder is an error, since a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach (shared storage)")
        root = tempfile.mkdtemp(prefix="loadshape-")
        spark.sparkContext.setCheckpointDir(root)
    return str(root)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder: the session's checkpoint root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root, for job outputs whose location is not given."""
    return os.path.join(checkpoint_root(spark), *parts)


def job_folder(spark: SparkSession, name: str) -> str:
    """A new output folder for one run of a job whose caller names none.

    Jobs that keep tables or stream checkpoints resume only where the caller names the
    folder: a folder found by name alone could hold the state of other inputs.
    """
    return scratch_path(spark, "loadshape", f"{name}-{uuid.uuid4().hex[:12]}")


def remove_made_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate data that the caller itself has made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
