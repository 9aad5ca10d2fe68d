"""Fault injection helpers that simulate an application crash during a write."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_in(table: str, after: int = 0):
    """Allow ``after`` writes to ``table``, then crash the next, leaving no ``_SUCCESS`` marker."""
    original_write, n_writes = DataFrameWriter.parquet, 0

    def write_and_crash(writer, path):
        nonlocal n_writes
        original_write(writer, path)
        if (
            f"{table}.parquet" in Path(path).parts
            and (n_writes := n_writes + 1) > after
        ):
            Path(path, "_SUCCESS").unlink()
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DataFrameWriter, "parquet", write_and_crash)
        yield
