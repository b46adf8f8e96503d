"""SparkSession factory with default settings tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with an external session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Log records compress well and are costly to parse, so use all cores even for small inputs.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Result directories hold few files, so one listing task per directory is mostly overhead.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each micro-batch reruns the same plans, which exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A long-running stream would otherwise retain every intermediate checkpoint indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master and resources via ``spark-submit`` or ``overrides``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
