"""Session helpers: where jobs keep their outputs, and a session for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, side outputs and streaming checkpoints below it, so
    every executor can read them back and a lost executor loses nothing.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session may use a fresh local folder; a cluster may not.
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def local_session(app: str = "tidemark", cores: int = 8, checkpoint_dir: str | None = None,
                  event_log_dir: str | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no UI).

    ``checkpoint_dir`` is only applied when the session has none yet.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.parquet.aggregatePushdown", "true")
        .config("spark.driver.memory", "8g")
    )
    if event_log_dir:
        builder = builder.config("spark.eventLog.enabled", "true").config(
            "spark.eventLog.dir", event_log_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_KEY, None):
        spark.conf.set(CHECKPOINT_KEY, checkpoint_dir)
    if spark.conf.get(CHECKPOINT_KEY, None):
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark
