"""Flatten structs into columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline


def flatten_struct(struct: Column) -> Column:
    """Select a struct's fields as columns, evaluating the struct once per row; a null struct yields nulls.

    With ``select("struct.*")`` Catalyst inlines the struct's expression into every downstream filter on its
    fields, so a JSON or CSV parser would run several times per row. A generator blocks this predicate pushdown.
    """
    return inline(array(struct))
