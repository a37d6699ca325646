"""Names for helper columns beside a table's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name
