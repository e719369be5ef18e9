"""A versioned Parquet table with atomic partition overwrites and snapshot isolation for readers."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tiffin.storage.loads import LoadId
from tiffin.storage.location import Location, unique_name
from tiffin.storage.workspace import no_rows

# Spark's placeholder for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A Hive-style ``name=value`` partition spec, where a SQL expression computes the date or integer value."""

    name: str
    expression: str


UNPARTITIONED = Partitioning("part", "0")
BY_ORDER_DAY = Partitioning("order_day", "CAST(order_date AS DATE)")


@dataclass(frozen=True)
class _Version:
    """A version manifest recording each partition's directory and each writer's last committed load."""

    number: int
    partitioned_by: str
    folders: dict[str, str] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    def includes(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None and self.loads.get(load_id.writer, -1) >= load_id.number
        )


class VersionedTable:
    """A copy-on-write table for jobs that update existing rows. Supports one writer at a time.

    Overwriting Parquet in place loses data if the job fails mid-write, and cannot detect whether a replayed
    micro-batch was already applied. Instead, each commit writes its partitions to a new directory, then writes
    a manifest of all partition locations. Readers see the previous version until the manifest exists.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        partitioning: Partitioning = UNPARTITIONED,
    ) -> None:
        self.location = location
        self.schema = schema
        self.partitioning = partitioning
        self._columns = StructType.fromDDL(schema).names
        self._known = _Version(0, partitioning.expression)
        if manifests := (location / "_versions").names():
            self._known = _Version(
                **(location / "_versions" / manifests[-1]).read_json()
            )
        if self._known.partitioned_by != partitioning.expression:
            raise ValueError(
                f"{location} is partitioned by {self._known.partitioned_by}"
            )

    def version(self) -> int:
        """Return the current version number, or 0 if the table has never been written."""
        return self._current().number

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions."""
        return set(self._current().folders)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later commits do not affect the result."""
        partition_dirs = self._current().folders
        selected = (
            partition_dirs.keys()
            if partitions is None
            else partition_dirs.keys() & partitions
        )
        if not selected:
            return no_rows(self.location.spark, self.schema)
        paths = [
            f"{self.location}/{partition_dirs[value]}" for value in sorted(selected)
        ]
        return self.location.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def replace(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the given partitions (all by default) with ``df``, unless this load is already committed."""
        current = self._current()
        if current.includes(load_id):
            return
        unchanged = set() if partitions is None else current.folders.keys() - partitions
        written_dirs = self._write(df, f"v{current.number + 1}-{unique_name()}")
        if conflicts := unchanged & written_dirs.keys():
            raise ValueError(
                f"rows fall into partitions that are not being replaced: {sorted(conflicts)}"
            )
        partition_dirs = {
            value: current.folders[value] for value in unchanged
        } | written_dirs
        committed_loads = current.loads | (
            {load_id.writer: load_id.number} if load_id else {}
        )
        version = _Version(
            current.number + 1, current.partitioned_by, partition_dirs, committed_loads
        )
        self._note(version.number).write_json(asdict(version))
        self._known = version

    def superseded_folders(self) -> list[str]:
        """List the directories not referenced by the current version, for a retention job to clean up."""
        referenced_dirs = set(self._current().folders.values())
        all_dirs = (
            f"{parent}/{name}"
            for parent in self.location.names()
            for name in (self.location / parent).names()
        )
        return [
            f"{self.location}/{directory}"
            for directory in all_dirs
            if directory not in referenced_dirs
        ]

    def _write(self, df: DataFrame, version_dir: str) -> dict[str, str]:
        """Write ``df`` under ``version_dir`` and return a mapping of partition values to directories.

        The rebalance hint writes a small partition as one file while splitting a large one across tasks.
        """
        partition_col = self.partitioning.name
        df = df.select(
            *self._columns, expr(self.partitioning.expression).alias(partition_col)
        )
        if self.partitioning != UNPARTITIONED:
            df = df.hint("rebalance", partition_col)
        df.write.partitionBy(partition_col).parquet(f"{self.location}/{version_dir}")
        return {
            child.partition("=")[2]: f"{version_dir}/{child}"
            for child in (self.location / version_dir).names()
        }

    def _note(self, version_no: int) -> Location:
        return self.location / "_versions" / f"{version_no:012d}.json"

    def _current(self) -> _Version:
        while (manifest := self._note(self._known.number + 1)).exists():
            self._known = _Version(**manifest.read_json())
        return self._known
