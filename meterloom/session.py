"""Spark session setup with recommended settings for these jobs. None of the settings affect results."""

import os

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

RECOMMENDED_SETTINGS = {
    "spark.app.name": "meterloom",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a high-volume meter, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late readings are never dropped, so streaming state is unbounded and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streaming and iterative jobs rerun the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows the building of large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the recommended settings."""
    # SparkConf only picks up spark-submit options once the JVM gateway is connected.
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        SparkContext._ensure_initialized()
    conf = SparkConf().setAll(list((settings or {}).items()))
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE from coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
