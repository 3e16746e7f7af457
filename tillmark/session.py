"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession


def build_session(app_name: str = "tillmark") -> SparkSession:
    """Get or create a session; ``spark-submit`` sets its master, memory and checkpoint folder."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .getOrCreate()
    )
