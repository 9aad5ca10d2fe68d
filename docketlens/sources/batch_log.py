"""Append-only tables with one numbered batch per run, compacted to limit read overhead."""

import math
from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from docketlens.sources import files
from docketlens.sources.tables import conform_to_schema, get_table_path

FULL_BATCH_BYTES = 128 << 20


class _BatchRange(NamedTuple):
    """A directory holding batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    folder: str


class BatchLog:
    """A table of immutable batches, each visible only once it is fully written.

    Compaction rewrites adjacent batches into one directory under ``<name>_merged``, named after
    their batch range. Once that write completes, it supersedes the original batches. A crash
    therefore cannot lose or duplicate rows, and in-flight readers keep their files. Nothing is
    deleted; ``unread_folders`` lists cleanup candidates. Concurrent writers are not supported.

    Batches numbered ``before`` or higher are ignored. This ties their visibility to the batches of
    another table that is written afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        schema: str,
        before: float = math.inf,
    ):
        self._spark = spark
        self._schema = schema
        self._before = before
        self._added, self._merged = (
            get_table_path(base_dir, n) for n in (name, f"{name}_merged")
        )

    def _begun(self) -> list[_BatchRange]:
        """List batch ranges, including incomplete ones, by first batch and then widest first."""
        spans = []
        for table_path in (self._added, self._merged):
            for child in files.list_child_names(self._spark, table_path):
                if child.startswith("batch="):
                    first, _, last = child.removeprefix("batch=").partition("-")
                    spans.append(
                        _BatchRange(
                            int(first), int(last or first), f"{table_path}/{child}"
                        )
                    )
        eligible = (span for span in spans if span.last < self._before)
        return sorted(eligible, key=lambda span: (span.first, -span.last))

    def _current(self) -> list[_BatchRange]:
        spans = []
        for span in self._begun():
            is_superseded = spans and span.first <= spans[-1].last
            if not is_superseded and files.is_write_complete(self._spark, span.folder):
                spans.append(span)
        return spans

    def _read(self, spans: Sequence[_BatchRange]) -> DataFrame:
        # Recursive lookup stops Spark from inferring a partition column from directory names.
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(span.folder for span in spans))

    def _write(self, df: DataFrame, path: str) -> None:
        conform_to_schema(df, self._schema).write.mode("overwrite").parquet(path)

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return max((span.last + 1 for span in self._current()), default=0)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` as the given batch, defaulting to the next batch ID."""
        self._write(
            df,
            f"{self._added}/batch={self.next_batch() if batch_id is None else batch_id}",
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self._current())

    def compact(self, target_bytes: int = FULL_BATCH_BYTES) -> None:
        """Compact adjacent batches smaller than ``target_bytes`` into files of about that size.

        Larger batches are never rewritten, and no shuffle is needed.
        """
        sizes = {
            span: files.folder_bytes(self._spark, span.folder)
            for span in self._current()
        }
        for is_full, group in groupby(
            sizes, key=lambda span: sizes[span] >= target_bytes
        ):
            if not is_full and len(spans := list(group)) > 1:
                df = self._read(spans).coalesce(
                    max(sum(map(sizes.get, spans)) // target_bytes, 1)
                )
                self._write(
                    df, f"{self._merged}/batch={spans[0].first}-{spans[-1].last}"
                )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all batches with ``transform`` applied to the full table. Consumes a batch ID."""
        if spans := self._current():
            self._write(
                transform(self._read(spans)),
                f"{self._merged}/batch=0-{spans[-1].last + 1}",
            )

    def unread_folders(self) -> list[str]:
        """List superseded or incomplete directories, which new readers never open."""
        return [span.folder for span in sorted({*self._begun()} - {*self._current()})]
