"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Skewed joins are structured so that adaptive query execution can split their partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Reuse generated code across job iterations and related queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("bidlens").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
