"""Session helpers: a local session for trying the library, and the shared
checkpoint folder that iterative jobs use to cut lineage."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with AQE on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("statframe")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Return the session's checkpoint folder, naming one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used
    as it is.  When it is unset (a local trial run) a fresh folder is made
    under ``default`` or the system temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    base = default or tempfile.gettempdir()
    os.makedirs(base, exist_ok=True)
    path = tempfile.mkdtemp(prefix="statframe-ckpt-", dir=base)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session; raises when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
            return spark.sparkContext.getCheckpointDir()
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder shared by the cluster) before "
            "running jobs that checkpoint"
        )
    return current
