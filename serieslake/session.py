"""SparkSession setup for the CLI. Library functions work with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs repeat the same steps across hot keys, batches and passes, so enlarge the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master URL and cluster sizing are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_SETTINGS, **(overrides or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local or local-cluster mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")
