"""SparkSession setup with the default configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

# Bestsellers and shared accounts are skewed join keys, so splitting them is worth an extra shuffle.
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job runs dozens of queries, and the default codegen cache evicts entries before reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    FORCE_SKEW_JOIN_KEY: "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    name: str = "basketloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    ``settings`` can override any default; spark-submit options override only the SQL defaults.
    """
    settings = STARTUP_DEFAULTS | (settings or {})
    spark = SparkSession.builder.appName(name).config(map=settings).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an existing session, unless it is explicitly configured."""
    if spark.conf.get(FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_KEY, "true")
