"""Session settings and the shared work folder.

Jobs that write tables, stream checkpoints or text files put them under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster), one fresh sub-folder per run.  In local mode with no such setting a
temporary folder is taken and registered as the checkpoint folder, which is the
shared folder of a one-machine cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for large inputs.  Shuffles start with many partitions, and adaptive
# execution coalesces them to about the advisory size at run time, so the same
# setting serves a small day and a 100 TB back-fill.  Adaptive execution also
# re-plans joins by measured size and splits skewed join partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "actionlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`SCALE_CONF` and any extra ``conf`` settings.

    If a session is already running in this process, it is returned with these
    settings applied to it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="actionlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
