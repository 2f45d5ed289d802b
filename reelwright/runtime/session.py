"""Recommended Spark performance settings. Job results do not depend on them."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions at runtime; see operators.keyed.lookup.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Both thresholds apply to sizes measured at runtime; larger inputs use a sort-merge join.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state grows with the catalog, so keep it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Micro-batches and graph iterations reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Each sort and aggregation in a task first zeroes a full page (up to 64 MB by default), regardless of row count.
    "spark.buffer.pageSize": "2m",
    # The jobs add no custom classes, so executors can skip class lookups on the driver during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid revalidating the plan after every optimizer rule.
    "spark.sql.lightweightPlanChangeValidation": "false",
    # Recording a Python call site per expression costs more than planning a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "reelwright") -> SparkSession.Builder:
    """Return a builder with the recommended settings; master and resources are left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
