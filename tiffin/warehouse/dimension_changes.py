"""Apply a new extract to an existing dimension without dropping it: change preview, upsert and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tiffin.operators.groups import first_per_key, union_all
from tiffin.operators.joins import lookup
from tiffin.schema import CUSTOMERS, ORDERS, RESTAURANTS, Dimension
from tiffin.sources.extracts import (
    BAD_LINE_SCHEMA,
    check_lines,
    last_row_per_member,
    load_of,
    rows_of_sound_files,
)
from tiffin.sources.tables import read_dimensions, read_extract_lines, read_table
from tiffin.storage.append_table import AppendTable
from tiffin.storage.loads import Sink
from tiffin.storage.location import Location
from tiffin.storage.versioned_table import NULL_PARTITION, Partitioning, VersionedTable
from tiffin.storage.workspace import materialize, create_workspace
from tiffin.warehouse.members import MEMBER_KEY_COLUMNS, as_members, mentions
from tiffin.warehouse.versions import LAST_LOAD_DAY, with_version

EXTRACT_DAY = date(2025, 12, 7)


def changed_members(
    old_df: DataFrame, new_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members whose set of distinct rows differs, with change_kind added, removed or changed."""
    change_kind = (
        when(~col("has_old"), "added")
        .when(~col("has_new"), "removed")
        .otherwise("changed")
    )
    members = (
        old_df.withColumn("is_new", lit(False))
        .unionByName(new_df.withColumn("is_new", lit(True)))
        .filter(f"{dimension.key} IS NOT NULL")
        .groupBy(*dimension.columns)
        .agg(expr("bool_or(NOT is_new) AS in_old"), expr("bool_or(is_new) AS in_new"))
        .groupBy(dimension.key)
        .agg(
            bool_or("in_old").alias("has_old"),
            bool_or("in_new").alias("has_new"),
            expr("bool_or(in_old != in_new) AS differs"),
        )
    )
    return as_members(
        members.filter("differs").withColumn("change_kind", change_kind),
        dimension,
        "change_kind",
    )


def preview_refresh(
    dimensions: Mapping[Dimension, DataFrame],
    extracts: Mapping[Dimension, DataFrame],
    fact_df: DataFrame,
) -> DataFrame:
    """Return the changes a full reload would make, with the number of fact rows referencing each member.

    Members from rejected files are reported as removed, since a reload would drop them.
    """
    changes = union_all(
        changed_members(
            dimensions[dimension],
            rows_of_sound_files(check_lines(lines, dimension), dimension),
            dimension,
        )
        for dimension, lines in extracts.items()
    )
    reference_counts = (
        mentions(fact_df)
        .groupBy(*MEMBER_KEY_COLUMNS)
        .agg(count("*").alias("fact_rows"))
    )
    return changes.join(reference_counts, list(MEMBER_KEY_COLUMNS), "left").fillna(
        {"fact_rows": 0}
    )


def merge_extract(
    table: VersionedTable, lines: DataFrame, dimension: Dimension, quarantine: Sink
) -> DataFrame:
    """Upsert an extract: the last valid line for each id replaces all existing rows with that id.

    Returns the merged table with each row's outcome: inserted, updated, unchanged or, if its id is not in
    the extract, kept. The merge is atomic and idempotent.
    """
    key = dimension.key
    row_struct = struct(*dimension.columns)
    existing = table.read()
    incoming = _usable_rows(lines, dimension, quarantine)
    joined = lookup(existing, incoming.select(key, row_struct.alias("incoming")), key)
    matched = (
        joined.filter("incoming IS NOT NULL")
        .groupBy(key)
        .agg(bool_and(row_struct == col("incoming")).alias("same"))
    )
    outcome = (
        when(isnull("same"), "inserted")
        .when(col("same"), "unchanged")
        .otherwise("updated")
    )
    upserted = incoming.join(matched, key, "left").select(
        *dimension.columns, outcome.alias("outcome")
    )
    retained = joined.filter("incoming IS NULL").select(
        *dimension.columns, lit("kept").alias("outcome")
    )
    merged = materialize(upserted.unionByName(retained))
    table.replace(merged)
    return merged


class DimensionHistory:
    """SCD Type 2 history of a dimension. Each version spans valid_from (inclusive) to valid_to (exclusive).

    Versions are partitioned by end date, so applying an extract rewrites the open versions but not older history.
    """

    def __init__(self, location: Location, dimension: Dimension) -> None:
        self.dimension = dimension
        schema = f"{dimension.schema}, valid_from date, valid_to date"
        self._table = VersionedTable(
            location, schema, Partitioning("ended_on", "valid_to")
        )

    def begin(self, dimension_df: DataFrame, effective_date: date) -> None:
        """Open an initial version for every member, unless the history is already initialized.

        If a member has conflicting rows, the first in ascending sort order (nulls last) is used.
        """
        key = self.dimension.key
        columns = self.dimension.columns
        if self._table.version() == 0:
            members = first_per_key(
                dimension_df.filter(f"{key} IS NOT NULL"),
                [key],
                list(map(asc_nulls_last, columns[1:])),
            )
            self._table.replace(self._opened(members, effective_date))

    def apply_extract(
        self, lines: DataFrame, effective_date: date, quarantine: Sink
    ) -> None:
        """Apply a full extract: close changed or missing members' versions, and open ones for new or changed members.

        Extracts must be applied in date order. An extract supersedes an earlier one with the same effective date,
        so reapplying it is idempotent and a corrected extract fully replaces the incorrect one.
        """
        if (
            not self._table.read()
            .filter(greatest("valid_from", "valid_to") > effective_date)
            .isEmpty()
        ):
            raise ValueError(
                f"the history already holds changes later than {effective_date}"
            )
        partitions = {NULL_PARTITION, effective_date.isoformat()}
        previously_open = self._table.read(partitions).filter(
            col("valid_from") < effective_date
        )
        incoming = self._opened(
            _usable_rows(lines, self.dimension, quarantine), effective_date
        )
        versions = (
            previously_open.withColumn("extracted", lit(False))
            .unionByName(incoming.withColumn("extracted", lit(True)))
            .groupBy(*self.dimension.columns)
            .agg(
                F.min("valid_from").alias("valid_from"),
                when(~bool_or("extracted"), effective_date).alias("valid_to"),
            )
        )
        self._table.replace(versions, partitions=partitions)

    def read(self) -> DataFrame:
        """Return all versions, with an is_current flag marking the open ones."""
        return self._table.read().withColumn("is_current", isnull("valid_to"))

    def as_of_order(self, orders: DataFrame) -> DataFrame:
        """Join each order to the member version valid on its order date, with nulls if there is none."""
        return with_version(orders, self._table.read(), self.dimension)

    @staticmethod
    def _opened(members: DataFrame, effective_date: date) -> DataFrame:
        return members.withColumns(
            {"valid_from": lit(effective_date), "valid_to": lit(None).cast("date")}
        )


def preview_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members that reloading the three extracts would add, change or remove."""
    fact_df = read_table(spark, data_dir, ORDERS)
    return preview_refresh(
        read_dimensions(spark, data_dir), read_extract_lines(spark, data_dir), fact_df
    )


def merge_customer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new extract into a copy of the customer dimension and return the result."""
    workspace = create_workspace(spark, "merge-customers")
    table = VersionedTable(workspace / CUSTOMERS.name, CUSTOMERS.schema)
    table.replace(read_table(spark, data_dir, CUSTOMERS))
    quarantine = AppendTable(workspace / "quarantine", BAD_LINE_SCHEMA)
    return merge_extract(
        table, read_table(spark, data_dir, CUSTOMERS.extract), CUSTOMERS, quarantine
    )


def restaurant_version_history(
    spark: SparkSession,
    data_dir: str,
    load_date: date = LAST_LOAD_DAY,
    extract_date: date = EXTRACT_DAY,
) -> DataFrame:
    """Build the SCD Type 2 restaurant history from the stored dimension and the new extract."""
    workspace = create_workspace(spark, "restaurant-history")
    history = DimensionHistory(workspace / "history", RESTAURANTS)
    history.begin(read_table(spark, data_dir, RESTAURANTS), load_date)
    quarantine = AppendTable(workspace / "quarantine", BAD_LINE_SCHEMA)
    history.apply_extract(
        read_table(spark, data_dir, RESTAURANTS.extract), extract_date, quarantine
    )
    return history.read()


def _usable_rows(lines: DataFrame, dimension: Dimension, quarantine: Sink) -> DataFrame:
    """Quarantine invalid lines and lines without an id, then return the last valid line for each id.

    The load id is derived from a checksum of the extract, so the same extract is never quarantined twice.
    """
    validated = materialize(check_lines(lines, dimension))
    invalid_lines = validated.filter(
        f"reason IS NOT NULL OR {dimension.key} IS NULL"
    ).fillna({"reason": "no_id"})
    quarantine.append(invalid_lines, load_of(validated, dimension))
    return last_row_per_member(validated, dimension)
