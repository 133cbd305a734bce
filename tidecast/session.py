"""SparkSession setup for the CLI and tests. The library itself accepts any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feature tables have hundreds of expressions. Recording the Python call site of each one,
    # and evicting their generated classes between tasks, would take longer than running them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Inputs are small in local mode. These settings still parallelize them across all cores and keep
# the memory footprint low.
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -Xms3g -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
_LOCAL_SPARK_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    local_cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or locally with ``local_cores`` cores."""
    builder = SparkSession.builder.appName("tidecast").config(map=_DEFAULT_SPARK_CONF)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_SPARK_CONF)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(extra_conf or {})).getOrCreate()
