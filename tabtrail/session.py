"""SparkSession setup and default configuration for tabtrail jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_DEFAULT_CONFIG = {
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch or topic run has more stages than fit in the default 100-class codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No JARs are added per session, so sessions can share a class loader and reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tabtrail").config(
        map={**_DEFAULT_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # In local mode, Spark's default of 200 shuffle partitions would only produce many small files.
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same catalog and shuffle partition count but no cached metadata."""
    new_session = spark.newSession()
    new_session.conf.set(
        _SHUFFLE_PARTITIONS_KEY, spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )
    return new_session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.split("[")[0] == "local"
