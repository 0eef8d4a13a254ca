"""Where jobs keep outputs and state when the caller names no folder.

The shared folder is the one the cluster configures as ``spark.checkpoint.dir``
(it must be reachable from every executor). Only a local-mode session without
that setting gets a fresh folder of its own, which is then also registered as
the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tidyfeed-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tidyfeed/{job}/{uuid.uuid4().hex}"
