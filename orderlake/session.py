"""Session settings and the shared working folder.

Jobs that stage data or cut lineage write under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so staged
files survive the loss of any one machine. Only a local-mode session without a
configured folder gets a private one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# sizes at run time and splits skewed join partitions; dynamic partition
# overwrite replaces only the day folders a write touches.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "orderlake", **conf: str) -> SparkSession:
    """Return a session with the package's recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder set on the SparkContext). A
    local-mode session without one gets a fresh private folder; a cluster
    session without one is refused, since a machine-local folder would vanish
    with its executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="orderlake-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/orderlake/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
