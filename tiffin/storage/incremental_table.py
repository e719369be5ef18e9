"""A Parquet table for aggregates and state that a stream updates in every micro-batch."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright
from pyspark.sql.types import StructType

from tiffin.session import get_setting_bytes
from tiffin.storage.loads import STAGING_WRITE_OPTIONS, LoadId
from tiffin.storage.location import Location, unique_name
from tiffin.storage.workspace import no_rows

COMPACTION_FACTOR = 8

_RANGE_BITS = 20
_MAX_RANGES = 64


class _DeltaFolder(NamedTuple):
    """A delta directory covering versions ``first`` to ``last``. Version 0 is the seed; load n is version n + 1."""

    first: int
    last: int

    @property
    def tier(self) -> int:
        return ((self.last - self.first + 1).bit_length() - 1) // (
            COMPACTION_FACTOR.bit_length() - 1
        )


class IncrementalTable:
    """A merge-on-read table that stores each load as a small delta and merges the deltas with ``combine``.

    Each load writes roughly as many rows as it contains. Tiered compaction merges eight deltas of a tier into one,
    so write amplification is logarithmic and reads scan at most a few dozen directories.
    ``combine`` must be an aggregation that gives the same result when reapplied to its partial results. Files are
    sorted by ``key`` to enable data skipping. Only one stream may write to a table.

    The writer deletes its own deltas once ``retention`` has elapsed since they were compacted. The retention
    period must cover the longest-running read.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        key: str,
        retention: timedelta = timedelta(minutes=30),
    ) -> None:
        self.location = location
        self.schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._combine = combine
        self._key = key
        self._retention = retention
        self._written: set[_DeltaFolder] = set()
        self._folded_at: dict[_DeltaFolder, float] = {}

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless it has already been written."""
        if not self._runs():
            self._write(self._combine(df), _DeltaFolder(0, 0))

    def append(
        self, changes: DataFrame, load_id: LoadId, keep: Column | None = None
    ) -> None:
        """Append a load, unless it is already committed.

        If ``keep`` is given and there are multiple deltas, compact them first, retaining only matching rows.
        """
        if (self.location / "_writer.json").remember(load_id.writer) != load_id.writer:
            raise ValueError(
                f"{self.location} belongs to a stream with another progress folder"
            )
        deltas, version = self._runs(), load_id.number + 1
        if deltas and deltas[-1].last >= version:
            return
        self._remove_expired()
        if keep is not None and len(deltas) > 1:
            deltas = [self._fold(deltas, keep)]
        while (
            len(deltas) >= COMPACTION_FACTOR
            and deltas[-COMPACTION_FACTOR].tier <= deltas[-1].tier
        ):
            deltas[-COMPACTION_FACTOR:] = [
                self._fold(deltas[-COMPACTION_FACTOR:], lit(True))
            ]
        self._write(self._combine(changes), _DeltaFolder(version, version))

    def read(self) -> DataFrame:
        """Merge the active deltas and return the current rows."""
        return self._combine(self._scan(self._runs())).select(*self._columns)

    def changes_before(self, load_id: LoadId, near: DataFrame) -> DataFrame:
        """Return the unmerged rows committed before ``load_id``, so a retried load sees the same state.

        ``load_id`` must be the latest or next load. The result includes at least the rows whose BIGINT key occurs
        in ``near``. If the table exceeds the broadcast threshold, only ranges covering those keys are scanned.
        """
        deltas = [delta for delta in self._runs() if delta.last <= load_id.number]
        broadcast_threshold = get_setting_bytes(
            self.location.spark, "spark.sql.autoBroadcastJoinThreshold"
        )
        if (
            not deltas
            or sum(self._folder(delta).size() for delta in deltas)
            <= broadcast_threshold
        ):
            return self._scan(deltas)
        return self._scan(deltas).filter(_build_key_range_predicate(near, self._key))

    def _runs(self) -> list[_DeltaFolder]:
        """List the deltas not superseded by compaction, oldest first."""
        all_deltas = (
            _DeltaFolder(*map(int, name.split("-")[1:]))
            for name in self.location.names()
        )
        active_deltas: list[_DeltaFolder] = []
        for delta in sorted(all_deltas, key=lambda delta: (delta.first, -delta.last)):
            if not active_deltas or delta.first > active_deltas[-1].last:
                active_deltas.append(delta)
        return active_deltas

    def _folder(self, delta: _DeltaFolder) -> Location:
        return self.location / f"changes-{delta.first}-{delta.last}"

    def _scan(self, deltas: Sequence[_DeltaFolder]) -> DataFrame:
        if not deltas:
            return no_rows(self.location.spark, self.schema)
        return self.location.spark.read.schema(self.schema).parquet(
            *(self._folder(delta).path for delta in deltas)
        )

    def _write(self, df: DataFrame, delta: _DeltaFolder) -> None:
        staging_dir = self.location / f"_draft-{unique_name()}"
        df.select(*self._columns).sortWithinPartitions(self._key).write.options(
            **STAGING_WRITE_OPTIONS
        ).parquet(staging_dir.path)
        staging_dir.publish_as(self._folder(delta))
        self._written.add(delta)

    def _fold(self, deltas: Sequence[_DeltaFolder], keep: Column) -> _DeltaFolder:
        compacted = _DeltaFolder(deltas[0].first, deltas[-1].last)
        self._write(
            self._combine(self._scan(deltas).filter(keep)).repartitionByRange(
                self._key
            ),
            compacted,
        )
        self._folded_at |= dict.fromkeys(
            self._written.intersection(deltas), time.monotonic()
        )
        self._written.difference_update(deltas)
        return compacted

    def _remove_expired(self) -> None:
        for delta, compacted_at in list(self._folded_at.items()):
            if time.monotonic() - compacted_at >= self._retention.total_seconds():
                self._folder(delta).remove()
                del self._folded_at[delta]


def _build_key_range_predicate(df: DataFrame, key: str) -> str:
    """Build a range predicate covering all keys in ``df`` for Parquet filter pushdown. Keys must not be null."""
    ranges = (
        df.groupBy(shiftright(key, _RANGE_BITS))
        .agg(F.min(key), F.max(key))
        .limit(_MAX_RANGES + 1)
        .collect()
    )
    if len(ranges) > _MAX_RANGES:
        return "true"
    return (
        " OR ".join(
            f"{key} BETWEEN {min_key}L AND {max_key}L" for _, min_key, max_key in ranges
        )
        or "false"
    )
