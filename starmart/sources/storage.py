"""Where jobs keep state that must survive a lost executor or a restart.

Checkpoints, streaming state and incremental batch logs go under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster).
When a session has none configured, a folder under the session's warehouse
directory is used, which is shared storage as well.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, configuring Spark's checkpoint dir if unset."""
    ensure_checkpoint_dir(spark)
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path for named job state below the checkpoint folder."""
    return "/".join([checkpoint_root(spark).rstrip("/"), *parts])
