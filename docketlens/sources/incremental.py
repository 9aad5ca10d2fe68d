"""Incrementally updated Parquet tables whose batches can be safely retried after a failure."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from docketlens.sources import files
from docketlens.sources.tables import conform_to_schema, get_table_path
from docketlens.sources.workspace import materialize, materialize_with_metrics

Merge = Callable[[DataFrame, DataFrame], DataFrame]


class AppendTable:
    """A table partitioned by batch, so a retried batch overwrites only its own partition."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str, schema: str):
        self.spark = spark
        self.path = get_table_path(base_dir, name)
        self.schema = schema

    def _begun(self) -> list[str]:
        children = files.list_child_names(self.spark, self.path)
        return [
            child.removeprefix("batch=")
            for child in children
            if child.startswith("batch=")
        ]

    def batches(self) -> list[str]:
        """Return the IDs of all committed batches."""
        return [
            b
            for b in self._begun()
            if files.is_write_complete(self.spark, f"{self.path}/batch={b}")
        ]

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        """Write ``df`` as the given batch, overwriting any previous attempt."""
        conform_to_schema(df, self.schema).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def withdraw_after(self, batch_id: int) -> None:
        """Roll back to ``batch_id`` by truncating all later batches, newest first."""
        for existing_id in sorted(map(int, self._begun()), reverse=True):
            if existing_id > batch_id:
                self.append(self.spark.read.schema(self.schema).parquet(), existing_id)

    def read(self) -> DataFrame:
        """Read all committed batches, including the ``batch`` partition column."""
        reader = self.spark.read.schema(f"{self.schema}, batch string")
        paths = [f"{self.path}/batch={batch_id}" for batch_id in self.batches()]
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths)


class MergeOnReadTable:
    """A table that ingests each input row exactly once and merges its batches on read.

    A batch only appends its own rows, so write cost scales with batch size. It is committed once
    its input row IDs are recorded in the companion *ledger* table; until then, the next batch
    overwrites it. Concurrent writers are not supported.
    """

    _COMPACTED = "-compacted"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._rows = AppendTable(spark, base_dir, name, schema)
        self._ledger = AppendTable(
            spark, base_dir, f"{name}_ledger", "input string, row_id bigint"
        )
        self._merge = merge

    def next_batch(self) -> int:
        """Return the next batch ID, starting at 0."""
        return len(self._ledger.batches())

    def taken_ids(self, input_name: str) -> DataFrame:
        """Return the ``row_id`` of every row already ingested from the given input."""
        return self._ledger.read().filter(col("input") == input_name).select("row_id")

    def add(self, df: DataFrame, input_name: str, row_ids: DataFrame) -> None:
        """Append ``df`` as a batch and commit it by recording its input row IDs in the ledger."""
        batch_id = self.next_batch()
        self._rows.append(df, batch_id)
        self._ledger.append(
            row_ids.toDF("row_id").withColumn("input", lit(input_name)), batch_id
        )

    def read(self) -> DataFrame:
        """Read and merge the committed batches, starting from the latest compaction."""
        batch_ids = self._ledger.batches()
        compacted_ids = (
            int(b.partition("-")[0]) for b in batch_ids if b.endswith(self._COMPACTED)
        )
        is_active = (
            col("batch")
            .cast("int")
            .between(max(compacted_ids, default=0), len(batch_ids) - 1)
        )
        return self._merge(self._rows.read().filter(is_active).drop("batch"))

    def history(self) -> DataFrame:
        """Return every row ever added, unmerged, with its ``batch`` ID."""
        appended_ids = [
            b for b in self._ledger.batches() if not b.endswith(self._COMPACTED)
        ]
        df = self._rows.read().filter(col("batch").isin(appended_ids))
        return df.withColumn("batch", col("batch").cast("int"))

    def compact(self) -> None:
        """Write the merged rows as a single batch that supersedes all earlier batches."""
        batch_id = self.next_batch()
        self._rows.append(materialize(self.read()), batch_id)
        self._ledger.append(
            self._ledger.read().limit(0), f"{batch_id}{self._COMPACTED}"
        )


class UpsertTable:
    """A partitioned table in which each batch rewrites only the affected partitions.

    A key's partition must never change. Partition overwrites are not atomic, so the new contents
    are first staged in a journal directory next to the table. A failure before staging completes
    leaves the table unchanged; after that, retrying the batch commits the staged data. An
    interrupted batch must be retried before any other, as in Structured Streaming, and committed
    batches are skipped. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        schema: str,
        partition_col: str,
    ):
        self.spark = spark
        self.path = get_table_path(base_dir, name)
        self.journal = f"{base_dir.rstrip('/')}/{name}.journal"
        self.schema = schema
        self.partition = partition_col

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty until the first batch is committed."""
        paths = (
            [self.path] if files.exists(self.spark, f"{self.journal}/finished") else []
        )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def upsert(self, updates: DataFrame, batch_id: int | str, merge: Merge) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge(existing, updates)``."""
        if self.finish(batch_id):
            return
        updates = conform_to_schema(updates, self.schema)
        if not files.exists(self.spark, f"{self.journal}/finished"):
            self._publish(updates, batch_id, overwrite="static")
            return
        updates, metrics = materialize_with_metrics(
            updates, partitions=collect_set(self.partition)
        )
        existing = self.read().filter(
            col(self.partition).isin(list(metrics["partitions"]))
        )
        merge(existing, updates).write.mode("overwrite").parquet(f"{self.journal}/rows")
        files.touch(self.spark, f"{self.journal}/staged/{batch_id}")
        self.finish(batch_id)

    def finish(self, batch_id: int | str) -> bool:
        """Commit the batch if it is staged but uncommitted, and return whether it is committed."""
        if files.exists(self.spark, f"{self.journal}/finished/{batch_id}"):
            return True
        is_staged = files.exists(self.spark, f"{self.journal}/staged/{batch_id}")
        if is_staged:
            staged_rows = self.spark.read.schema(self.schema).parquet(
                f"{self.journal}/rows"
            )
            self._publish(staged_rows, batch_id, overwrite="dynamic")
        return is_staged

    def _publish(self, df: DataFrame, batch_id: int | str, overwrite: str) -> None:
        (
            df.hint("rebalance", self.partition)
            .write.partitionBy(self.partition)
            .option("partitionOverwriteMode", overwrite)
            .mode("overwrite")
            .parquet(self.path)
        )
        files.touch(self.spark, f"{self.journal}/finished/{batch_id}")


def upsert_by(*keys: str) -> Merge:
    """Return a merge function that upserts rows, replacing existing rows with matching keys."""

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        join_condition = [existing[key].eqNullSafe(updates[key]) for key in keys]
        return (
            existing.hint("merge")
            .join(updates, join_condition, "left_anti")
            .unionByName(updates)
        )

    return merge
