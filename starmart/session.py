"""Default Spark session settings. They do not affect results, so any session can be used."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Master, memory, shuffle partitions and spark.checkpoint.dir come from the cluster config.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default Spark runs one listing task per file, which is slower than reading small files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the CLI and tests."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(overrides or {})}).getOrCreate()
