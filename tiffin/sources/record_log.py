"""A Parquet-backed record log for deployments and replays without a message broker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    current_timestamp,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    substring,
)

from tiffin.functions.times import from_instant
from tiffin.schema import RECORDS
from tiffin.session import temporary_settings
from tiffin.storage.location import Location, unique_name

DEFAULT_SHARD_COUNT = 16

# Memory budget shared by all open Parquet row groups in a write task.
_WRITE_BUFFER_BYTES = 64 * 2**20
# Each open file adds its own buffer overhead. With more shards than this, Spark falls back to a sort-based write.
_MAX_OPEN_FILES = 64


def shard_of(partition_key: Column | str, shard_count: int) -> Column:
    """Return the shard for a partition key: the first 32 bits of its MD5 hash, modulo ``shard_count``."""
    return (
        conv(substring(md5(partition_key), 1, 8), 16, 10).cast("bigint") % shard_count
    ).cast("int")


class RecordLog:
    """A directory of numbered, immutable segments, each committed atomically. Supports one writer at a time."""

    def __init__(
        self, location: Location, shard_count: int = DEFAULT_SHARD_COUNT
    ) -> None:
        if not location.exists():
            raise FileNotFoundError(f"no record log at {location}")
        self.location = location
        self.shard_count = shard_count
        self._known_end = max(
            (int(name.removeprefix("segment=")) + 1 for name in location.names()),
            default=0,
        )

    @classmethod
    def create(
        cls, location: Location, shard_count: int = DEFAULT_SHARD_COUNT
    ) -> RecordLog:
        """Open a log, creating an empty one if it does not exist."""
        location.create_folder()
        return cls(location, shard_count)

    def end(self) -> int:
        """Return the next segment number."""
        while self._segment(self._known_end).exists():
            self._known_end += 1
        return self._known_end

    def publish(self, messages: DataFrame) -> None:
        """Append messages (partition_key, payload) as one segment, partitioned by shard.

        Sequence numbers follow message order and exceed all earlier ones, but are not consecutive. There is no
        shuffle: each task writes its own file per shard, so a hot shard does not cause stragglers. Tasks use
        concurrent output writers to avoid buffering and sorting their records, regardless of volume.
        """
        staging_dir = self.new_draft()
        records = messages.withColumn(
            "shard", shard_of("partition_key", self.shard_count)
        ).select(
            (monotonically_increasing_id() + self._last_sequence_number() + 1).alias(
                "sequence_number"
            ),
            col("shard").alias("shard_no"),
            "partition_key",
            from_instant(current_timestamp()).alias("arrived_at"),
            "payload",
            "shard",
        )
        open_files = min(self.shard_count, _MAX_OPEN_FILES)
        writer = records.write.option(
            "parquet.block.size", _WRITE_BUFFER_BYTES // open_files
        ).partitionBy("shard")
        # Add one because Spark falls back to sorting when this limit is reached, not when it is exceeded.
        settings = {"spark.sql.maxConcurrentOutputFileWriters": str(open_files + 1)}
        with temporary_settings(messages.sparkSession, settings):
            writer.parquet(staging_dir.path)
        self.add_segment(staging_dir)

    def new_draft(self) -> Location:
        """Return a unique, hidden staging location for a new segment."""
        return self.location / f"_draft-{unique_name()}"

    def add_segment(self, staging_dir: Location) -> None:
        """Commit a staging directory as the next segment, unless it is empty."""
        if staging_dir.names():
            staging_dir.publish_as(self._segment(self.end()))

    def read(self) -> DataFrame:
        """Read all committed records as a batch DataFrame."""
        return self._read(self.location)

    def read_shard(self, shard_no: int) -> DataFrame:
        """Read one shard's records, pruning files in other shards' directories."""
        path_shard = _partition_value_from_path("shard")
        return (
            self.read()
            .filter(path_shard.isNull() | (path_shard == shard_no))
            .filter(col("shard_no") == shard_no)
        )

    def stream(
        self, max_files: int | None = None, max_bytes: int | None = None
    ) -> DataFrame:
        """Stream all records from the start of the log. Either limit caps the micro-batch size."""
        limits = {"maxFilesPerTrigger": max_files, "maxBytesPerTrigger": max_bytes}
        return (
            self.location.spark.readStream.schema(RECORDS.schema)
            .options(
                **{name: limit for name, limit in limits.items() if limit is not None}
            )
            .parquet(self.location.path, recursiveFileLookup=True)
        )

    def subscribe(
        self,
        checkpoint_dir: Location,
        max_files: int | None = None,
        max_bytes: int | None = None,
    ) -> DataFrame:
        """Stream the records appended since this subscription first started.

        The starting segment is saved in ``checkpoint_dir`` on the first run and reused on restart, so records
        that arrive during downtime are delivered. Earlier segments are pruned by path without being read.
        """
        start_segment = (checkpoint_dir / "first_segment.json").remember(self.end())
        return self.stream(max_files, max_bytes).filter(
            _partition_value_from_path("segment") >= start_segment
        )

    def _segment(self, segment_no: int) -> Location:
        return self.location / f"segment={segment_no}"

    def _read(self, directory: Location) -> DataFrame:
        return directory.spark.read.schema(RECORDS.schema).parquet(
            directory.path, recursiveFileLookup=True
        )

    def _last_sequence_number(self) -> int:
        next_segment = self.end()
        return (
            self._read(self._segment(next_segment - 1))
            .agg(F.max("sequence_number"))
            .first()[0]
            if next_segment
            else 0
        )


def _partition_value_from_path(name: str) -> Column:
    """Extract the value of the innermost ``name=<number>`` directory in a record's file path, or null if absent."""
    return regexp_extract("_metadata.file_path", rf".*/{name}=(\d+)/", 1).try_cast(
        "bigint"
    )
