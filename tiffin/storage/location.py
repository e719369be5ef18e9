"""Path operations for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from os import PathLike
from typing import Any

from pyspark.sql import SparkSession


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


class Location:
    """A file or directory, accessed through the session's Hadoop configuration.

    This class only handles paths and small JSON metadata files; Spark reads and writes all table data.
    Output is committed by rename, so the file system must support atomic renames, as Structured Streaming
    checkpoints also require.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike[str]) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def scheme(self) -> str:
        return self._file_system.getUri().getScheme()

    def absolute(self) -> Location:
        """Return the fully qualified location (scheme and absolute path), as required by a catalog."""
        return Location(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def hidden_names(self) -> list[str]:
        """Return the sorted names of entries that Spark readers ignore, excluding _SUCCESS and checksum files."""
        statuses = (
            self._file_system.globStatus((self / "{_*,.*,*._COPYING_}")._hadoop_path)
            or []
        )
        entries = {status.getPath().getName() for status in statuses}
        return sorted(
            name for name in entries if name != "_SUCCESS" and not name.endswith(".crc")
        )

    def file_count(self) -> int:
        """Count the files under this directory recursively."""
        return self._file_system.getContentSummary(self._hadoop_path).getFileCount()

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def remove(self) -> None:
        """Delete this directory recursively. Only use this on directories written by the current job."""
        self._file_system.delete(self._hadoop_path, True)

    def publish_as(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target} exists already; is another writer active?")
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    def write_json(self, value: Any) -> None:
        """Atomically create this file with ``value`` serialized as JSON."""
        parent_dir, _, name = self.path.rpartition("/")
        staging_file = Location(self.spark, f"{parent_dir}/_{name}.{unique_name()}")
        output_stream = self._file_system.create(staging_file._hadoop_path, False)
        try:
            output_stream.write(json.dumps(value).encode())
        finally:
            output_stream.close()
        staging_file.publish_as(self)

    def read_json(self) -> Any:
        input_stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(input_stream.readAllBytes()))
        finally:
            input_stream.close()

    def remember(self, default: Any) -> Any:
        """Return the stored JSON value, initializing the file with ``default`` if it does not exist."""
        if self.exists():
            return self.read_json()
        self.write_json(default)
        return default

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
