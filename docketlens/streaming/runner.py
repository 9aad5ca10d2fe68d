"""Helpers for reading a table as a file stream and running it with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docketlens.schemas import TABLES
from docketlens.sources.snapshots import find_version
from docketlens.sources.tables import get_declared_types, get_table_path
from docketlens.sources.workspace import materialize, clone_session_with

FILES_PER_BATCH_SETTING = "spark.docketlens.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

_MAX_STATE_PARTITIONS = 64


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a declared table as a file stream, limiting the number of files per micro-batch."""
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    # The file source requires a folder or a glob. Using a glob also supports single-file tables.
    glob = get_table_path(
        find_version(spark, folder).folder_of(folder, name), f"{{{name}}}"
    )
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob).select(*get_declared_types(name))


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Clone the session with capped shuffle partitions, for streams with little state.

    A stream writes one state file per shuffle partition in every batch. The usual partition count
    is tuned for the largest tables, and adaptive query execution cannot reduce it for a stream.
    """
    n_partitions = min(spark.sparkContext.defaultParallelism, _MAX_STATE_PARTITIONS)
    return clone_session_with(spark, "spark.sql.shuffle.partitions", n_partitions)


def run_available_now(
    stream: DataFrame,
    out_dir: str,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all available data in micro-batches with ``write_batch``, then stop.

    The checkpoint is stored in ``out_dir`` under the stream's name. An interrupted batch is
    replayed with the same ID and rows, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating an aggregation's output commits its state. That must happen exactly once,
        # even for a replayed batch that the writer skips.
        write_batch(
            batch_df if output_mode == "append" else materialize(batch_df), batch_id
        )

    (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/{name}.checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
