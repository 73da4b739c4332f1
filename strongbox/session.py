"""Session helpers: reading a data folder and finding shared scratch space."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

from strongbox.sources.tables import ParquetSource

CHECKPOINT_CONF = "spark.checkpoint.dir"


def parquet_source(spark: SparkSession, data_dir: str) -> ParquetSource:
    return ParquetSource(spark, data_dir)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    It is read from ``spark.checkpoint.dir``. Only a session that runs on this
    machine alone may do without that setting: it gets a temporary folder,
    which stays its checkpoint folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="strongbox-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
