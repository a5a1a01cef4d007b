"""Spark session helpers.

The library never hard-codes cluster settings; these helpers only fill in
values that are unset, so a cluster's own configuration always wins.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Applied only when the session has no value.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Tile tables have wide rows; smaller vectorised batches keep memory flat.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Texts and tiles are wide too when they go to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the library's preferred SQL options where the session left them unset."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Every job computes in UTC; timestamps in the tables are UTC instants.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def bound_batches(spark: SparkSession) -> SparkSession:
    """Limit the bytes of rows sent to Python at once, unless the session has a limit of its own."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, DEFAULTS[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  Raises when neither is set: a machine-local temporary folder
    is not safe on a cluster, so callers (tests, local runs) must set it.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and intermediate tables"
        )
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        os.makedirs(fallback, exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
        d = fallback
    return d


def local_session(app: str = "voxsky", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, AQE on)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return apply_defaults(spark)


def output_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for files a job writes when the caller named none.

    Under the shared checkpoint folder when one is configured; in local mode
    without one, under a new temporary folder (the files stay on this host).
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return f"{d.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        return tempfile.mkdtemp(prefix=f"voxsky-{name}-")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass an output folder")
