"""Column expressions shared by the operators and plans."""

from __future__ import annotations

from pyspark import SparkContext


def application_key() -> str:
    """Identifies the running Spark application, for caches of Column objects.

    Classic Columns hold handles into the application's JVM, so a cache must
    not outlive it; Spark Connect has no local SparkContext and its Columns
    are plain descriptions, safe to share.
    """
    sc = SparkContext._active_spark_context
    return sc.applicationId if sc is not None else "connect"
