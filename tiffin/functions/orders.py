"""Business rules for order status, fulfillment stage and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    trim,
    when,
    zeroifnull,
)

from tiffin.schema import (
    CANCELLED,
    DELIVERED,
    ON_THE_WAY,
    PROCESSING,
    STATUSES,
    VALID_RANGES,
)


def has_status(*statuses: str) -> Column:
    """Check whether order_status is one of ``statuses``, ignoring case and surrounding spaces. Never null."""
    normalized = lower(trim("order_status"))
    return coalesce(
        normalized.isin([status.lower() for status in statuses]), lit(False)
    )


def known_status() -> Column:
    """Return the canonical form of order_status, or null if it is not one of the four known statuses."""
    return coalesce(*(when(has_status(status), status) for status in STATUSES))


def stage() -> Column:
    """Return the fulfillment stage: 1 processing, 2 on the way, 3 delivered or cancelled, 0 unknown."""
    return (
        when(has_status(DELIVERED, CANCELLED), 3)
        .when(has_status(ON_THE_WAY), 2)
        .when(has_status(PROCESSING), 1)
        .otherwise(0)
    )


def in_valid_range(measure: str) -> Column:
    """Check whether a measure is within its valid range; null if the measure is null."""
    return col(measure).between(*VALID_RANGES[measure])


def delivered_at() -> Column:
    """Return the delivery timestamp: order_date plus delivery_time minutes."""
    return expr("order_date + delivery_time * INTERVAL 1 MINUTE")


def amount_paid() -> Column:
    """Return the total of order value, delivery fee and tip, treating nulls as 0."""
    total_sql = (
        "nvl(order_value, 0.00) + nvl(delivery_fee, 0.00) + nvl(tip_amount, 0.00)"
    )
    return expr(f"CAST({total_sql} AS DECIMAL(10,2))")


def sum_amount(amount: Column | str) -> Column:
    """Aggregate an amount to its exact sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast("decimal(18,2)")


def cents(amount: str) -> Column:
    """Convert an amount to integer cents."""
    return (col(amount) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert cents to a decimal amount, treating null as 0."""
    return (zeroifnull(cents) * expr("0.01")).cast("decimal(18,2)")
