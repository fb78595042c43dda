"""Spark session configuration tuned for the jobs. None of these settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Ledger rows compress to a few dozen bytes but are expensive to process, and rows with a hot key
    # compress best, so split partitions well below Spark's default size thresholds.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition's runtime size is within this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    # The JVM does not JIT-compile methods above this size, which generated code for many money columns exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming aggregations keep one state row per invoice or receipt, which is too much state for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Only for sessions built by this library: these are fixed at startup or would affect a caller's other queries.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Filters inferred across a join would normalise every join key a second time.
    "spark.sql.constraintPropagation.enabled": "false",
    # Only codes are upper-cased, and loading the ICU case tables takes seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every sort, aggregate and broadcast allocates at least one memory page, regardless of row count.
    "spark.buffer.pageSize": "4m",
    # The jobs reuse many generated classes and add no JARs, so they can share a class loader and codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The query plan is rendered for the event log after every stage, which is slow for wide rows.
    "spark.sql.ui.explainMode": "simple",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_DEFAULTS`` without overriding values set by the cluster or the caller."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("cashloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
