"""Session helpers: configuration defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Decoded images are large per row; keep Arrow batches modest.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "lumicat", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the defaults the library expects (for tests and tools)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder must be a shared location named by
    ``spark.checkpoint.dir``. Only a local-mode session without one gets a
    fresh folder of its own, so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="lumicat-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, staged images and stream checkpoints.

    It lies beside the session's checkpoint folder, so every executor sees it.
    """
    ckpt = ensure_checkpoint_dir(spark)
    root = ckpt.rstrip("/").rsplit("/", 1)[0] if "/" in ckpt.rstrip("/") else ckpt
    return root.rstrip("/") + "/lumicat-work"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the work root for one run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 256, size: str = "8m"):
    """Actions inside pass at most ``rows`` rows to a Python function at once, and about ``size`` bytes.

    Images are large, and by default Python would hold some thousand of them for each task.
    """
    names = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows), "spark.sql.execution.arrow.maxBytesPerBatch": size}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
