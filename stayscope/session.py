"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# RocksDB keeps per-row and per-customer state off the executor heap, and each batch checkpoints only its changes.
ROCKSDB_STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All state stores on an executor share one memory limit, regardless of partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, a cached batch keeps all shuffle partitions and writes one small file per partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Every micro-batch runs the same plans; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Long-running streams checkpoint small tables in every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **ROCKSDB_STATE_SETTINGS,
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "stayscope", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. The master, memory and `spark.checkpoint.dir` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
