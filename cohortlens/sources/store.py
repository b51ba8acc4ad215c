"""Versioned tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a job that fails midway leaves nothing to read.
Instead, each write goes to a new folder under ``data/`` and is committed by a numbered manifest
under ``versions/`` that lists the table's current folders. Nothing is overwritten, and a job only
deletes superseded folders that it wrote itself. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.sources import files
from cohortlens.sources.readers import create_literal_df

_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""

# Jobs are expected to expire their data at least once per this many versions.
_MAX_EXPIRED_PER_WRITE = 2

# Partition name -> folders, relative to the table path.
PartitionPaths = dict[str, list[str]]

# A partition expression, or the name of a partition column that is left out of the stored data.
Partitioner = Column | str


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table, with the writer's commit metadata in ``notes``."""

    number: int
    schema: dict[str, Any]
    parts: PartitionPaths
    notes: dict[str, Any]

    @property
    def is_partitioned(self) -> bool:
        """Whether partitions of this version can be replaced individually."""
        return _UNPARTITIONED not in self.parts


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``. Partition names are short plain strings, such as months.

    Write methods store ``notes`` as commit metadata. A callable value is evaluated after the data
    is written, and its result is stored.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"

    def versions(self) -> Iterator[Version]:
        """Yield all versions, newest first."""
        for number in range(self._newest_number(), 0, -1):
            yield Version(
                **json.loads(files.read_text(self.spark, self._version_file(number)))
            )

    def latest(self, **notes: Any) -> Version | None:
        """Return the latest version whose commit metadata includes ``notes``, or None."""
        return next(
            (v for v in self.versions() if notes.items() <= v.notes.items()), None
        )

    def current(self) -> Version:
        """Return the latest version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return version

    def folders(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a version's data folders, optionally restricted to the given partitions."""
        return [
            f"{self.path}/{folder}"
            for name, folders in sorted(version.parts.items())
            if partitions is None or name in partitions
            for folder in folders
        ]

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a version, by default the current one. The result is isolated from later writes."""
        version = version or self.current()
        schema = StructType.fromJson(version.schema)
        folders = self.folders(version, partitions)
        if not folders:
            return create_literal_df(self.spark, schema, [])
        return self.spark.read.load(folders, self.format, schema)

    def replace(
        self, rows: DataFrame, partition: Partitioner | None = None, **notes: Any
    ) -> Version:
        """Create the table, or replace all of its rows."""
        return self._write(self.latest(), {}, rows, partition, notes)

    def append(
        self,
        rows: DataFrame,
        partition: Partitioner | None = None,
        superseded: PartitionPaths | None = None,
        **notes: Any,
    ) -> Version:
        """Append rows, creating the table if needed and dropping any ``superseded`` folders."""
        previous = self.latest()
        retained = dict(previous.parts) if previous else {}
        for name, folders in (superseded or {}).items():
            retained[name] = [
                folder for folder in retained[name] if folder not in folders
            ]
        return self._write(previous, retained, rows, partition, notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition: Partitioner,
        affected: Collection[str],
        **notes: Any,
    ) -> Version:
        """Replace the ``affected`` partitions, dropping those that have no data in ``rows``."""
        previous = self.latest()
        if previous and not previous.is_partitioned:
            raise ValueError(f"the table at {self.path} is not partitioned")
        existing = previous.parts if previous else {}
        retained = {
            name: folders for name, folders in existing.items() if name not in affected
        }
        return self._write(previous, retained, rows, partition, notes)

    def stage(
        self, rows: DataFrame, partition: Partitioner | None = None
    ) -> PartitionPaths:
        """Write data files that stay invisible to readers until a version commits them."""
        location = files.allocate_folder(f"{self.path}/data")
        folder = location.removeprefix(f"{self.path}/")
        if partition is None:
            rows.write.save(location, self.format)
            return {_UNPARTITIONED: [folder]}
        if isinstance(partition, str):
            rows = rows.withColumnRenamed(partition, _PARTITION_COLUMN)
        else:
            rows = rows.withColumn(_PARTITION_COLUMN, partition)
        rows.write.save(location, self.format, partitionBy=_PARTITION_COLUMN)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{folder}/{name}"]
            for name in files.list_names(self.spark, location)
        }

    def register(self, view: str) -> None:
        """Register the table as a view in the session catalog, refreshed on every later write."""
        folder = f"{self.path}/views"
        name = view.encode().hex()
        self._point(view, self.current())
        if name not in files.list_names(self.spark, folder):
            files.create_text_file(self.spark, folder, name, view)

    def expire(self, keep: int = 2) -> None:
        """Delete data written by this process that the latest ``keep`` versions do not use."""
        recent = list(islice(self.versions(), max(keep, 1) + _MAX_EXPIRED_PER_WRITE))
        retained = {
            folder
            for version in recent[: max(keep, 1)]
            for folder in self.folders(version)
        }
        owned = files.list_owned_folders(f"{self.path}/data")
        in_use = set(map(self._write_of, retained))
        for folder in owned - in_use:
            files.remove_owned_folder(self.spark, folder)
        # A write that is still in use may contain individual partitions that were superseded.
        for folder in {
            f for version in recent for f in self.folders(version)
        } - retained:
            write_root, _, partition = folder.rpartition("/")
            if (
                write_root in owned
                and write_root in in_use
                and files.exists(self.spark, folder)
            ):
                files.remove_owned_folder(self.spark, write_root, partition)

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List data folders that the latest ``keep`` versions do not use, for a retention job.

        In-progress writes are listed too, so only call this while no job is writing.
        """
        in_use = {
            self._write_of(f)
            for v in islice(self.versions(), keep)
            for f in self.folders(v)
        }
        names = files.list_names(self.spark, f"{self.path}/data")
        return sorted({f"{self.path}/data/{name}" for name in names} - in_use)

    def _write_of(self, folder: str) -> str:
        """Return the root folder of the write that produced a data folder."""
        parent, _, name = folder.rpartition("/")
        return parent if name.startswith(f"{_PARTITION_COLUMN}=") else folder

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _newest_number(self) -> int:
        """Binary search for the latest version number. Numbers have no gaps, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _point(self, view: str, version: Version) -> None:
        schema = StructType.fromJson(version.schema)
        columns = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`" for f in schema
        )
        selects = [f"SELECT {columns} WHERE false"]
        if folders := ",".join(
            folder for paths in version.parts.values() for folder in paths
        ):
            location = (
                f"{files.qualify_path(self.spark, self.path)}/{{{folders}}}".replace(
                    "`", "``"
                )
            )
            selects.append(f"SELECT * FROM {self.format}.`{location}`")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(selects)}"
        )

    def _write(
        self,
        previous: Version | None,
        retained: PartitionPaths,
        rows: DataFrame,
        partition: Partitioner | None,
        notes: dict[str, Any],
    ) -> Version:
        staged = self.stage(rows, partition)
        parts = {
            name: retained.get(name, []) + staged.get(name, [])
            for name in sorted(retained | staged)
        }
        schema = (
            rows.drop(partition).schema if isinstance(partition, str) else rows.schema
        )
        notes = {
            name: value() if callable(value) else value for name, value in notes.items()
        }
        version = Version(
            previous.number + 1 if previous else 1, schema.jsonValue(), parts, notes
        )
        folder, _, name = self._version_file(version.number).rpartition("/")
        files.create_text_file(self.spark, folder, name, json.dumps(asdict(version)))
        for encoded_view in files.list_names(self.spark, f"{self.path}/views"):
            self._point(bytes.fromhex(encoded_view).decode(), version)
        return version
