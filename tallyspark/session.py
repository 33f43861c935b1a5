"""Session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "tallyspark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting covers hot keys such as placeholder listing ids.
    The UI stays off. Time zone is pinned to UTC because the tables store
    zone-less times.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    Only a local-mode session (tests, a laptop) may fall back to a folder
    under the system temporary directory; on a cluster the folder must be
    shared, so an unset setting is an error rather than a silent local path.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    return os.path.join(os.environ.get("TMPDIR", "/tmp"), "tallyspark-checkpoints")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for one run's outputs."""
    return "/".join([_checkpoint_base(spark).rstrip("/"), *parts, uuid.uuid4().hex])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_checkpoint_base(spark))
