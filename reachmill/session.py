"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reachmill") -> SparkSession:
    """Get or start a session; master, memory and `spark.checkpoint.dir` come from `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()
