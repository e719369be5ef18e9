"""Reference SQL for each job, written for DuckDB over the stored tables.

Each query is a ``.sql`` file next to the job's code. The queries are not optimised for scale, which keeps them
short enough to read as a specification. The tests compare every job with its reference query.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Shared CTEs available to other queries, in dependency order: each may reference those listed before it.
_SHARED_STATEMENTS = (
    "functions/decoded_records",
    "sources/split_lines",
    "sources/checked_lines",
    "sources/customer_lines",
    "sources/restaurant_lines",
    "sources/driver_lines",
    "streaming/first_records",
    "streaming/batched_records",
    "streaming/ingested_records",
    "warehouse/member_ids",
    "warehouse/fact_mentions",
    "reports/distinct_orders",
)


def load_sql(path: str) -> str:
    """Load the query at the package-relative ``path``, such as ``reports/revenue_cube``, with its shared CTEs."""
    return with_shared_statements(_read(path))


def with_shared_statements(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on."""
    ctes: list[str] = []
    for path in reversed(_SHARED_STATEMENTS):
        name = path.rpartition("/")[2]
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read(path)})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"


def _read(path: str) -> str:
    return files(__package__).joinpath(f"{path}.sql").read_text(encoding="utf-8")
