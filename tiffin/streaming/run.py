"""Trigger, checkpoint and state store configuration for starting streaming jobs."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.session import temporary_settings
from tiffin.storage.loads import LoadId
from tiffin.storage.location import Location, unique_name
from tiffin.storage.workspace import materialize

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, LoadId], None]

DEFAULT_INTERVAL = timedelta(seconds=5)

# Starting a query temporarily overrides the session config, so starts are serialized across threads.
_QUERY_START_LOCK = threading.Lock()

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ADAPTIVE_EXECUTION = "spark.sql.adaptive.enabled"
# Without this setting, a small cached batch would be written as one file per shuffle partition.
_COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Order state outgrows the heap, so use RocksDB. With changelog checkpointing, each batch uploads only its changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, Hadoop already writes checksums, and its default rename spawns several processes.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamRunConfig:
    """Run configuration for a streaming job.

    ``progress`` stores the job's checkpoint and state; restarting with the same directory resumes the job.
    ``interval`` is the trigger interval, or None to process all available data and then stop.
    ``state_partitions`` applies to jobs that use Spark's state store. It cannot change after the first start and
    defaults to one partition per core.
    """

    progress: Location
    interval: timedelta | None = DEFAULT_INTERVAL
    state_partitions: int | None = None

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, *, single_use: bool = False
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its load id.

        After a crash, the last micro-batch is replayed with the same id. Batches are materialized before
        they are handled, and empty ones are skipped. Caching is not enough: Spark misses the cache when a plan
        uses the batch twice, and reruns the stateful operators. A handler that reads every row exactly once
        can set ``single_use`` to skip materialization and the empty check.
        """
        spark, writer_id_file = stream_df.sparkSession, self.progress / "writer.json"
        may_be_replay = writer_id_file.exists()
        writer_id = writer_id_file.remember(unique_name())
        # Stateful queries pin the shuffle partition count and disable AQE; handlers need neither restriction.
        batch_settings = {
            key: spark.conf.get(key)
            for key in (_SHUFFLE_PARTITIONS, _ADAPTIVE_EXECUTION)
        }
        batch_settings[_COALESCE_CACHED_PLANS] = "true"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Sinks skip a replayed batch without reading it, but its state is only saved if its rows are computed.
            nonlocal may_be_replay
            is_lazy, may_be_replay = single_use and not may_be_replay, False
            df = batch_df if is_lazy else materialize(batch_df)
            if is_lazy or not df.isEmpty():
                with temporary_settings(df.sparkSession, batch_settings):
                    handler(df, LoadId(writer_id, batch_id))
            logger.info("Micro-batch %d of %s is written", batch_id, self.progress)

        with _QUERY_START_LOCK, temporary_settings(spark, self._settings(spark)):
            return (
                stream_df.writeStream.foreachBatch(process_batch)
                .outputMode("update")
                .trigger(**self._trigger())
                .option("checkpointLocation", f"{self.progress}/checkpoint")
                .start()
            )

    def _trigger(self) -> dict[str, bool | str]:
        if self.interval is None:
            return {"availableNow": True}
        return {
            "processingTime": f"{self.interval // timedelta(milliseconds=1)} milliseconds"
        }

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the settings Spark captures at query start. Session values take precedence over the defaults."""
        defaults = _STATE_STORE_DEFAULTS | (
            _MOUNTED_FOLDER_DEFAULTS if self.progress.scheme == "file" else {}
        )
        return {key: spark.conf.get(key, value) for key, value in defaults.items()} | {
            # No-data batches would advance the late-event watermark, making results depend on idle time.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            _SHUFFLE_PARTITIONS: str(
                self.state_partitions or _default_state_partitions(spark)
            ),
        }


def _default_state_partitions(spark: SparkSession) -> int:
    """Return one partition per core.

    On a cluster, executors may still be starting, so the session's shuffle partition count is the lower bound.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
