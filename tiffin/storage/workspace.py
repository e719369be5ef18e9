"""Scratch space that survives executor loss, under the shared ``spark.checkpoint.dir`` directory."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tiffin.storage.location import Location, unique_name

logger = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, job_name: str) -> Location:
    """Return a unique scratch location for one job run."""
    workspace = (
        Location(spark, get_checkpoint_dir(spark)) / f"{job_name}-{unique_name()}"
    )
    logger.info("This run keeps its tables in %s", workspace)
    return workspace


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint that survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use instead of ``materialize`` for iterative self-joins.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. After a dozen iterations the
    planner is working with numbers millions of digits long. Reading from Parquet resets it to the actual size.
    """
    spark = rows.sparkSession
    path = f"{get_checkpoint_dir(spark)}/table-{unique_name()}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT empty.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS empty) LIMIT 0"
    )
