"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A sync generates more classes than the default cache size of 100, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own classes, so streaming and batch jobs can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# These defaults do not affect results. Values set by the cluster or the caller take precedence.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods over 8,000 bytes, a limit that the wide record projections exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use a shuffled hash join to avoid sorting wide rows when every build-side partition fits this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution size the partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A raw API page can be hundreds of kilobytes, so the default batch of 4,096 rows could take a gigabyte.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A pull spans only a few months, so keep one writer open per month partition instead of sorting by month.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # JVM case mapping is sufficient for labels; ICU's tables take seconds to load on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streaming state is retained indefinitely, so store it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit applies."""
    builder = SparkSession.builder.appName("worklens").config(
        map={**STARTUP_OPTIONS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
