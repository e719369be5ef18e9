"""Fixed-duration lookback state shared across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiffin.functions.times import interval_lit
from tiffin.storage.loads import LoadId
from tiffin.storage.location import Location
from tiffin.storage.versioned_table import VersionedTable
from tiffin.streaming.state import decoded_schema


class RecentRows:
    """Retains ``decoded_orders`` rows across micro-batches while they are within ``retention`` of the latest arrival.

    Batch handlers receive the rows as a DataFrame, so they can use windows and joins, which the state store
    does not support. Micro-batches must be processed in arrival order.
    """

    def __init__(
        self, location: Location, columns: Sequence[str], retention: timedelta
    ) -> None:
        self._table = VersionedTable(location, decoded_schema(columns))
        self._span = retention

    def before(self, batch: DataFrame) -> DataFrame:
        """Return the union of the buffered rows and the batch, with ``is_new`` set for the batch's rows."""
        buffered = self._table.read().withColumn("is_new", lit(False))
        return buffered.unionByName(batch.withColumn("is_new", lit(True)))

    def advance(self, batch: DataFrame, load_id: LoadId) -> None:
        """Add the batch to the buffer and evict expired rows. Call after the batch's output is written."""
        cutoff = batch.agg(
            F.max("arrival.arrived_at") - interval_lit(self._span)
        ).scalar()
        self._table.replace(
            self.before(batch).filter(col("arrival.arrived_at") >= cutoff), load_id
        )
