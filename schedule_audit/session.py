"""Build a SparkSession tuned for this library's workloads.

Results do not depend on these settings, so any other session also works. Configure the cluster
master and resources through `spark-submit`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single audit generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # `lookup_join` relies on adaptive query execution (AQE) to handle skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each `export_files` row holds a whole document, so the default batch of 4096 is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The JVM does not JIT-compile larger methods, which wide rows with many rules would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let a task write to several run partitions concurrently instead of sorting its rows by run.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Streaming state is never evicted, so use RocksDB to let it grow beyond memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. `overrides` and `spark-submit` take precedence over `SQL_DEFAULTS`."""
    config = {**_STARTUP_CONFIG, **(overrides or {})}
    spark = (
        SparkSession.builder.appName("schedule-audit").config(map=config).getOrCreate()
    )
    for key in SQL_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, SQL_DEFAULTS[key])
    return spark
