"""An append-only Parquet table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tiffin.storage.loads import STAGING_WRITE_OPTIONS, LoadId
from tiffin.storage.location import Location, unique_name
from tiffin.storage.workspace import no_rows


class AppendTable:
    """An append-only table with one directory per load, compatible with any Parquet reader.

    Each load is written to a hidden staging directory and committed by atomic rename, so readers never see
    a partial load. A load retried after a crash is skipped if its directory exists. ``folders`` maps derived
    partition column names to the expressions used to partition each load.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        folders: Mapping[str, Column] | None = None,
    ) -> None:
        self.location = location
        self.schema = schema
        self._folders = dict(folders or {})
        self._columns = StructType.fromDDL(schema).names
        location.create_folder()

    def __str__(self) -> str:
        return self.location.path

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``df``, projected to the table's columns, unless this load is already committed."""
        target = self.location / f"load={load_id or LoadId()}"
        if target.exists():
            return
        df = df.select(
            *self._columns,
            *(column.alias(name) for name, column in self._folders.items()),
        )
        staging_dir = self.location / f"_draft-{unique_name()}"
        df.write.options(**STAGING_WRITE_OPTIONS).partitionBy(*self._folders).parquet(
            staging_dir.path
        )
        staging_dir.publish_as(target)

    def read(self) -> DataFrame:
        """Read all committed loads."""
        return self._scan(self.location)

    def read_where(self, condition: Column) -> DataFrame:
        """Read the rows matching ``condition``, with partition pruning on the ``folders`` columns."""
        spark = self.location.spark
        schema = no_rows(spark, self.schema).withColumns(self._folders).schema
        return (
            spark.read.schema(schema)
            .parquet(self.location.path)
            .filter(condition)
            .select(*self._columns)
        )

    def read_load(self, load_id: LoadId) -> DataFrame:
        """Read a single committed load."""
        return self._scan(self.location / f"load={load_id}")

    def load_count(self) -> int:
        return len(self.location.names())

    def _scan(self, directory: Location) -> DataFrame:
        return directory.spark.read.schema(self.schema).parquet(
            directory.path, recursiveFileLookup=True
        )
