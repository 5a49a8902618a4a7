"""Session helpers: the shared scratch folder and sensible local defaults."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SCRATCH: dict[int, str] = {}


def scratch_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so
    checkpoints and intermediate tables survive the loss of an executor.
    Only when the setting is absent (local runs and tests) a fresh private
    folder is created once per session and registered as the checkpoint dir.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    key = id(sc)
    if key not in _LOCAL_SCRATCH:
        path = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(path)
        _LOCAL_SCRATCH[key] = path
    return _LOCAL_SCRATCH[key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-path of the shared scratch folder for one output."""
    return os.path.join(scratch_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def local_session(cores: int = 8, app: str = "tessera") -> SparkSession:
    """A local session configured like the production defaults, for tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
