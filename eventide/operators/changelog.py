"""A log read as a table: each record replaces its key's value.

The latest record per key is found with ``max_by`` over the ordering
columns. It aggregates partially before the shuffle, so even a key holding a
third of the log sends one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ORDER = ("timestamp", "partition", "offset")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = DEFAULT_ORDER,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order``.

    ``columns`` are the columns carried along (default: all but the keys).
    Rows tied on every ordering column must be copies, as landed duplicates
    are; one of them is kept.
    """
    keys = list(keys)
    carried = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c) for c in carried])
    ordering = F.struct(*[F.col(c) for c in order])
    latest = df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in carried])


def filter_changelog(df: DataFrame, keep: Column, value_col: str = "value") -> DataFrame:
    """Filter a changelog as a table filter does: failing updates become deletions."""
    return df.withColumn(value_col, F.when(keep, F.col(value_col)))
