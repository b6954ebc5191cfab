"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "burnscape") -> SparkSession:
    """A session with adaptive execution and skew-join handling switched on.

    On a cluster the session is normally created by the platform; this helper is
    for local runs and tests.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("BURNSCAPE_DRIVER_MEMORY", "16g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_DIRS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without that setting (tests, laptops) gets a fresh
    folder of its own under the system temporary directory; a cluster session
    must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        current = _LOCAL_DIRS.get(sc.applicationId)
        if current is None:
            current = tempfile.mkdtemp(prefix="burnscape-ckpt-")
            _LOCAL_DIRS[sc.applicationId] = current
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def new_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder that nothing else uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/burnscape-{name}-{uuid.uuid4().hex}"


def materialize(df, name: str = "stage"):
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Used where one intermediate table feeds several branches of a plan: it is
    computed once, its lineage is cut, and a lost executor re-reads the files
    instead of recomputing the upstream joins.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
