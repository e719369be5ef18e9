"""Idempotent writes: each write has a load ID, and tables track the IDs they have committed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from tiffin.session import run_concurrently
from tiffin.storage.location import unique_name

# A directory committed by atomic rename does not need a _SUCCESS marker.
STAGING_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class LoadId:
    """An idempotency key made of a writer ID and a sequence number, such as a micro-batch ID.

    ``LoadId()`` generates a unique ID for a one-off write.
    """

    writer: str = field(default_factory=unique_name)
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:08d}"


class Sink(Protocol):
    """An idempotent sink that commits each load exactly once, even when retried."""

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None: ...


def append_all(outputs: Sequence[tuple[Sink, DataFrame]], load_id: LoadId) -> None:
    """Write one load to multiple sinks concurrently. Retrying after a failure completes the remaining writes."""
    spark = outputs[0][1].sparkSession
    run_concurrently(
        spark, lambda output: output[0].append(output[1], load_id), outputs
    )
