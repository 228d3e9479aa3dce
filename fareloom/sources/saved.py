"""Versioned tables that jobs can safely overwrite."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom.sources.files import glob_paths, delete_run_folder

_VERSION_DIGITS = 8
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS
# Retain the previous version too, since a reader may still be using it.
_RETAINED_VERSIONS = 2
# Spark's readers ignore names that start with an underscore.
_ATTACHMENT = "_attachment"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with matching write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True)
class VersionedTable:
    """A table at `<folder>/<name>` that resolves to its latest committed version.

    Each write goes to a new subdirectory (`v00000001`, `v00000002`, ...), so a job can overwrite
    the table it is reading, an interrupted write leaves the previous version readable, and a rerun
    never duplicates rows. An instance deletes all but the last two versions that it wrote; versions
    from earlier runs are left to the storage retention policy. Concurrent writers are not
    supported. Formats that do not store types require `schema` for reading.
    """

    spark: SparkSession
    folder: str
    name: str
    file_format: FileFormat = PARQUET
    schema: StructType | None = None
    _written: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def current_path(self) -> str | None:
        """Return the directory of the latest committed version, or None if there is none."""
        version = self._last_version("/_SUCCESS")
        return self._version_path(version) if version else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame:
        return self._load(self._existing_path(), self.schema)

    def attachment_path(self) -> str:
        """Return the path of the current version's sidecar files."""
        return posixpath.join(self._existing_path(), _ATTACHMENT)

    def replace(
        self, df: DataFrame, write_attachment: Callable[[str], None] | None = None
    ) -> DataFrame:
        """Write `df` as a new version and return a DataFrame backed by the new files.

        `write_attachment` is called with the path at which to write this version's sidecar files.
        """
        path = self._version_path(self._last_version() + 1)
        if write_attachment:
            write_attachment(posixpath.join(path, _ATTACHMENT))
        (
            df.write.format(self.file_format.name)
            .mode("append" if write_attachment else "error")
            .options(**self.file_format.write_options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .save(path)
        )
        self._written.append(path)
        if len(self._written) > _RETAINED_VERSIONS:
            delete_run_folder(self.spark, self._written.pop(0))
        return self._load(path, df.schema)

    def _existing_path(self) -> str:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"No table {self.name} is saved in {self.folder}.")
        return path

    def _load(self, path: str, schema: StructType | None) -> DataFrame:
        options = self.file_format.read_options
        return self.spark.read.load(path, self.file_format.name, schema, **options)

    def _version_path(self, version: int) -> str:
        return posixpath.join(self.folder, self.name, f"v{version:0{_VERSION_DIGITS}d}")

    def _last_version(self, marker: str = "") -> int:
        """Return the highest version number (among those with `marker`, if given), or 0 if none."""
        table_dir = posixpath.join(self.folder, self.name)
        matches = glob_paths(self.spark, table_dir, _VERSION_GLOB + marker)
        version_dirs = (path.removesuffix(marker) for path in matches)
        return max((int(path[-_VERSION_DIGITS:]) for path in version_dirs), default=0)
