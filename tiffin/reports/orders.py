"""Order deduplication and filters shared by reports and models.

The fact table contains duplicate rows where a batch was appended twice, so an order is a *distinct* fact row,
compared on all ten columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tiffin.functions.orders import has_status
from tiffin.schema import DELIVERED

# Default as-of date for reports.
DEFAULT_REPORT_DAY = date(2025, 12, 1)


def distinct_orders(fact: DataFrame, *required_cols: str) -> DataFrame:
    """Return distinct orders with no nulls in ``required_cols``. Spark pushes later filters below the shuffle."""
    for column in required_cols:
        fact = fact.filter(f"{column} IS NOT NULL")
    return fact.distinct()


def delivered_orders(fact: DataFrame, *required_cols: str) -> DataFrame:
    """Return the ``distinct_orders`` whose status is Delivered."""
    return distinct_orders(fact.filter(has_status(DELIVERED)), *required_cols)
