"""Replay stored records through a streaming job in their original arrival order."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.times import EPOCH, day_of
from tiffin.sources.record_log import RecordLog
from tiffin.sources.tables import read_records
from tiffin.storage.location import Location
from tiffin.storage.workspace import create_workspace
from tiffin.streaming.run import StreamRunConfig

DEFAULT_BATCH_COUNT = 3

# A micro-batch covers only a subset of the days but should still have enough splits to use every core.
_MIN_SPLITS_PER_CORE = 8


class Replay:
    """Publishes stored records to a log day by day, so a job reading the log receives them chronologically.

    The records are partitioned by arrival day in one parallel pass. Releasing days only renames their partition
    directories, so a micro-batch always contains whole days, regardless of file count. Start a job on
    ``stream()`` with ``run``, keep its tables in ``workspace`` and pass its query to ``feed``.
    """

    def __init__(self, records: DataFrame, workspace: Location) -> None:
        self.workspace = workspace
        self.log = RecordLog.create(workspace / "log")
        self.run = StreamRunConfig(workspace / "progress", interval=timedelta(0))
        self._waiting = workspace / "waiting"
        records_with_day = records.withColumn("day", unix_date(day_of("arrived_at")))
        records_with_day.write.partitionBy("day").parquet(self._waiting.path)
        self._days = sorted(
            int(name.removeprefix("day=")) for name in self._waiting.names()
        )

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, job_name: str) -> Replay:
        """Create a replay of the records in ``data_dir``, in a new workspace named after the job."""
        return cls(
            read_records(spark, data_dir, _MIN_SPLITS_PER_CORE),
            create_workspace(spark, job_name),
        )

    @property
    def waiting_days(self) -> int:
        return len(self._days)

    def stream(self) -> DataFrame:
        return self.log.stream()

    def release(self, before: date | None = None) -> None:
        """Publish the pending days earlier than ``before`` (by default, all of them) to the log as one segment."""
        cutoff_day = math.inf if before is None else (before - EPOCH.date()).days
        self.release_days(sum(day < cutoff_day for day in self._days))

    def release_days(self, count: int) -> None:
        """Publish the next ``count`` pending days to the log as one segment."""
        days, self._days = self._days[:count], self._days[count:]
        segment = self.log.new_draft()
        segment.create_folder()
        for day in days:
            (self._waiting / f"day={day}").publish_as(segment / f"day={day}")
        self.log.add_segment(segment)

    def feed(self, query: StreamingQuery, days_per_batch: int | None = None) -> None:
        """Release the pending days to a running query one micro-batch at a time, then stop the query.

        By default the days are split into a few large micro-batches, which suits jobs whose result does not depend
        on batch boundaries. If the query fails, the remaining days stay pending and can be fed to it after a restart.
        """
        days_per_batch = days_per_batch or math.ceil(
            len(self._days) / DEFAULT_BATCH_COUNT
        )
        try:
            query.processAllAvailable()
            while self._days:
                self.release_days(days_per_batch)
                query.processAllAvailable()
        finally:
            query.stop()
