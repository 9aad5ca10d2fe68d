"""Shared scratch storage for intermediate tables.

Results that are expensive and reused, or that end an iteration, are materialized as Parquet and
read back. This truncates their lineage, makes them resilient to executor loss and gives the planner
accurate size statistics.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import spark_partition_id

from docketlens.sources.files import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
HOME = "_home"

# Paths of the scratch tables written by this process, keyed by folder name.
_scratch_folders: dict[str, str] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def clone_session_with(
    spark: SparkSession, conf_key: str, value: int | bool
) -> SparkSession:
    """Clone the session and override one config value."""
    # Unlike ``newSession``, cloning preserves config values set at runtime.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(conf_key, value)
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It is required except in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="docketlens-")
    _remove_at_exit(spark, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def _remove_at_exit(spark: SparkSession, folder: str) -> None:
    fs, path = hadoop_path(spark, folder)
    fs.deleteOnExit(path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _register_scratch_folder(spark: SparkSession, folder: str) -> None:
    _remove_at_exit(spark, folder)
    _scratch_folders[folder.rpartition("/")[2]] = folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. It is deleted on application exit."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "scratch")
    rows.write.mode("errorifexists").parquet(folder)
    _register_scratch_folder(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)


def park(rows: DataFrame) -> DataFrame:
    """Materialize wide rows in buckets so joins whose keys include ``HOME`` do not shuffle them.

    ``HOME`` is the partition ID of the task that wrote the row. Bucketing by it needs no shuffle,
    since each task writes one file to one bucket. Only catalog tables support bucketing, so the
    table is registered in the catalog just long enough to reopen it.
    """
    spark = rows.sparkSession
    table_name = f"docketlens_{uuid.uuid4().hex}"
    folder = new_scratch_path(spark, "scratch")
    n_target = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), len(rows._jdf.inputFiles())
    )
    n_buckets = min(
        n_target, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = rows.withColumn(HOME, spark_partition_id()).write.bucketBy(n_buckets, HOME)
    writer.saveAsTable(table_name, "parquet", path=folder)
    _register_scratch_folder(spark, folder)
    # By default, Spark uses bucketing only when the join keys exactly match the bucket columns.
    session = clone_session_with(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", False
    )
    try:
        return session.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass.

    The metrics are collected in the write tasks. Spark counts only one attempt per write task, so
    they remain exact under task retries.
    """
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables written by ``materialize``. They must not be read afterwards.

    Each argument can be any DataFrame derived from one scratch table. Other tables are ignored.
    """
    for df in dfs:
        uris = df._jdf.inputFiles()
        if len(uris) and (folder := _scratch_folders.pop(uris[0].split("/")[-2], None)):
            fs, path = hadoop_path(df.sparkSession, folder)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)
