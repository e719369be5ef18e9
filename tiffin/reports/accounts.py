"""Entity resolution for customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    right,
    trim,
    when,
)

from tiffin.operators.components import connected_components
from tiffin.operators.edit_distance import similar_texts
from tiffin.operators.joins import lookup
from tiffin.schema import CUSTOMERS
from tiffin.sources.tables import read_table
from tiffin.storage.workspace import materialize
from tiffin.warehouse.members import member_attributes


def similar_accounts(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return account pairs with the same address and a name edit distance of at most ``max_edits``, ignoring case.

    Matching runs on distinct names, and the matches are then joined back to their accounts.
    """
    accounts = materialize(
        customers.select(
            "customer_id", lower(trim("customer_address")), lower(trim("customer_name"))
        )
        .toDF("customer_id", "address", "name")
        .filter("customer_id IS NOT NULL AND address != '' AND name != ''")
        .distinct()
    )
    duplicate_names = accounts.groupBy("address", "name").count().filter("count > 1")
    name_pairs = similar_texts(accounts, "address", "name", max_edits).unionByName(
        duplicate_names.selectExpr(
            "address", "name AS first", "name AS second", "0 AS edits"
        )
    )
    return (
        name_pairs.join(
            accounts.toDF("one_id", "address", "first"), ["address", "first"]
        )
        .join(accounts.toDF("other_id", "address", "second"), ["address", "second"])
        .filter("one_id != other_id")
        .groupBy(
            least("one_id", "other_id").alias("first_customer_id"),
            greatest("one_id", "other_id").alias("second_customer_id"),
        )
        .agg(F.min("edits").alias("name_edits"))
    )


def linked_accounts(customers: DataFrame) -> DataFrame:
    """Link accounts by shared email or phone and label each with its connected component's minimum id and size.

    Accounts that share a contact are linked only to the one with the lowest id, so even a widely shared
    contact produces just one edge per account.
    """
    contacts = materialize(
        customers.select(
            "customer_id",
            explode(array(_normalised_email(), _normalised_phone())).alias("contact"),
        ).dropna()
    )
    min_id_per_contact = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_owner")
    )
    edges = lookup(contacts, min_id_per_contact, "contact").select(
        "customer_id", "first_owner"
    )
    roots = connected_components(edges).toDF("customer_id", "person_id")
    sizes = roots.groupBy("person_id").agg((count("*") + 1).alias("account_count"))
    components = lookup(roots, sizes, "person_id").unionByName(
        sizes.withColumn("customer_id", col("person_id"))
    )
    return (
        member_attributes(customers, CUSTOMERS)
        .join(components, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "nvl(person_id, customer_id) AS person_id",
            "nvl(account_count, 1) AS account_count",
        )
    )


def match_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the names of stored accounts that share an address."""
    return similar_accounts(read_table(spark, data_dir, CUSTOMERS))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored accounts by person, following shared contacts transitively."""
    return linked_accounts(read_table(spark, data_dir, CUSTOMERS))


def _normalised_email() -> Column:
    """Return the trimmed, lowercased email, or null for placeholder values without an @."""
    return when(col("customer_email").contains("@"), lower(trim("customer_email")))


def _normalised_phone() -> Column:
    """Return the last ten digits before any extension, or null if there are fewer or they are all zeros."""
    digits = right(regexp_replace("customer_phone", "(?s)[xX].*|[^0-9]", ""), lit(10))
    return when((length(digits) == 10) & (digits != "0" * 10), digits)
