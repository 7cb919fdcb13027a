"""Session settings the library is designed for.

The operators work with any session; these settings make them run well:
adaptive execution re-plans joins and partition counts at run time and
splits skewed join partitions, the session time zone is pinned so dates
never shift, and upper/lower case mapping uses the JVM's Unicode tables
instead of loading the ICU data set, which costs tens of seconds on the
first call in every executor JVM.
"""

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.icu.caseMappings.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to ``spark``."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rupeelens") -> SparkSession:
    """A local-mode session for development and tests (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
