"""Default Spark session tuned for these jobs. The jobs also run in any other session."""

from pyspark.sql import SparkSession

from docketlens.sources.workspace import is_local

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_LOCAL_PARTITIONS_PER_CORE = 2


def get_session() -> SparkSession:
    """Return the active session, or create one with the Spark UI disabled."""
    if active := SparkSession.getActiveSession():
        return active
    builder = SparkSession.builder.appName("docketlens").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    context = spark.sparkContext
    if is_local(spark) and not context.getConf().contains(_PARTITIONS_SETTING):
        spark.conf.set(
            _PARTITIONS_SETTING, _LOCAL_PARTITIONS_PER_CORE * context.defaultParallelism
        )
    return spark
