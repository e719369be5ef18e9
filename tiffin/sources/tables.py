"""Readers for a data directory that stores each table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.schema import DIMENSIONS, RECORDS, Dimension, Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema from a single Parquet file or a directory."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_records(
    spark: SparkSession, data_dir: str, min_splits_per_core: int = 1
) -> DataFrame:
    """Read the stored stream records.

    Decoding is expensive, so the records are repartitioned across all cores if there are too few input splits.
    """
    records = read_table(spark, data_dir, RECORDS)
    cores = spark.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores * min_splits_per_core:
        return records
    return records.repartition(cores, RECORDS.key)


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[Dimension, DataFrame]:
    return {
        dimension: read_table(spark, data_dir, dimension) for dimension in DIMENSIONS
    }


def read_extract_lines(
    spark: SparkSession, data_dir: str
) -> dict[Dimension, DataFrame]:
    """Read the archived raw CSV lines for each dimension."""
    return {
        dimension: read_table(spark, data_dir, dimension.extract)
        for dimension in DIMENSIONS
    }
