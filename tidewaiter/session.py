"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Manifests compress about 20x, so even small files benefit from multiple partitions.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A job runs hundreds of small plans; the default cache size would cause repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, defer to `spark-submit`."""
    builder = SparkSession.builder.appName("tidewaiter").config(
        map=DEFAULT_SPARK_CONF | dict(extra_conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
