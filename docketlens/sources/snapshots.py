"""Versioned snapshots of a directory's tables, providing atomic multi-table commits.

Each new table is written to a *slot*, a subdirectory that no retained version uses for that table.
A small manifest file maps each table to its slot, and creating it commits the version. Until then,
readers see the previous version regardless of write progress. Tables not listed in a manifest are
stored directly in the base directory, and a directory without a manifest is at version 0.

Slots of expired versions are reused, so a table's storage is bounded by the retained versions plus
one pending version. Concurrent writers to a directory are not supported.
"""

import json
from bisect import bisect_left
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

from docketlens.sources import files

RETAINED_VERSIONS_SETTING = "spark.docketlens.keptVersions"
DEFAULT_RETAINED_VERSIONS = 2


class Version(NamedTuple):
    """A snapshot's version number, table-to-slot mapping and writer-supplied metadata."""

    number: int
    slots: dict[str, int]
    notes: dict

    def folder_of(self, base_dir: str, name: str) -> str:
        """Return the directory that holds this version of a table."""
        return (
            f"{base_dir.rstrip('/')}/slot-{self.slots[name]}"
            if name in self.slots
            else base_dir
        )


def _manifest_path(base_dir: str, number: int) -> str:
    return f"{base_dir.rstrip('/')}/manifests/{number}.json"


def _find_current_version_number(spark: SparkSession, base_dir: str) -> int:
    """Find the latest version number by exponential search.

    Manifests are numbered consecutively from 1, so no directory listing is needed.
    """

    def is_missing(number: int) -> bool:
        return not files.exists(spark, _manifest_path(base_dir, number))

    upper_bound = next(filter(is_missing, (2**power for power in count())))
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def list_retained_versions(spark: SparkSession, base_dir: str) -> list[Version]:
    """List the versions that are still readable, newest first."""
    if not (number := _find_current_version_number(spark, base_dir)):
        return [Version(0, {}, {})]
    manifest = json.loads(files.read_text(spark, _manifest_path(base_dir, number)))
    return [Version(**version) for version in manifest]


def find_version(
    spark: SparkSession, base_dir: str, number: int | None = None
) -> Version:
    """Return the retained version with the given number, defaulting to the current version."""
    retained = list_retained_versions(spark, base_dir)
    for version in retained:
        if number in (None, version.number):
            return version
    raise ValueError(
        f"Version {number} is not among those kept: {[v.number for v in retained]}"
    )


class PendingVersion:
    """An uncommitted version that inherits the current tables until they are assigned new slots."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._folder = spark, base_dir
        self._kept = list_retained_versions(spark, base_dir)
        number, slots, metadata = self._kept[0]
        self.version = Version(number + 1, dict(slots), dict(metadata))

    def new_folder_of(self, name: str) -> str:
        """Allocate a free slot for a table and return the directory to write it to."""
        used_slots = {version.slots.get(name) for version in self._kept}
        self.version.slots[name] = next(
            slot for slot in count() if slot not in used_slots
        )
        return self.version.folder_of(self._folder, name)

    def publish(self) -> None:
        """Commit this version by writing its manifest, making it the current version."""
        n_retained = int(
            self._spark.conf.get(
                RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS)
            )
        )
        retained = [self.version, *self._kept][: max(n_retained, 1)]
        path = _manifest_path(self._folder, self.version.number)
        files.create_text_file(
            self._spark, path, json.dumps([v._asdict() for v in retained], indent=2)
        )


def restore(spark: SparkSession, base_dir: str, number: int) -> None:
    """Restore a retained version by publishing it as a new version, without copying data."""
    pending = PendingVersion(spark, base_dir)
    pending.version = find_version(spark, base_dir, number)._replace(
        number=pending.version.number
    )
    pending.publish()
