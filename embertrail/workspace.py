"""Where jobs write the tables, offsets and checkpoints they own.

Every job that writes takes a fresh directory under the shared folder the
cluster names in ``spark.checkpoint.dir``, so that executors on any host can
read what another wrote and a lost executor's work can be recomputed from
durable files.  Only a local session without that setting gets a folder of
its own, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for durable job output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and the master is local, a folder is created and
    registered as the checkpoint directory; on a cluster the setting is
    required.
    """
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF_KEY} to a shared folder; jobs write their tables there"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="embertrail-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a new, unused directory path under the shared folder."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
