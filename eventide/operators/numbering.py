"""Exact row numbers along a total order, without a task that holds a whole group.

A range shuffle sorts the rows into similar parts. Each part numbers its own rows while it is
written; the few counts per group and part then say how many rows come before. Neither a hot
group nor a busy stretch of the order can fill one task, as long as the order tells rows apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import stored

PART_BITS = 33  # monotonically_increasing_id keeps the part above this bit and the row below it


def _column(item: str | Column) -> Column:
    return F.col(item) if isinstance(item, str) else item


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], folder: str, out: str,
             size: str | None = None) -> DataFrame:
    """Add ``out``: the row's number within its group, from 0 and without gaps, in ``order``.

    Groups may be null. ``size`` adds the number of rows of the group. The sorted rows are stored in the
    new folder ``folder``, because the numbers must not change when a lost task runs again.
    """
    keys = [_column(c) for c in [*groups, *order]]
    placed = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_at", F.monotonically_increasing_id()), folder)
    placed = placed.withColumn("_part", F.shiftright("_at", PART_BITS))
    parts = placed.groupBy(*groups, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *[F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)], F.col("_part").alias("_group_part"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(group).alias("_size"))
    same = F.col("_part") == F.col("_group_part")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_group{i}"))
    added = [(F.col("_at") + F.col("_shift")).alias(out)] + ([F.col("_size").alias(size)] if size else [])
    return placed.join(starts, same).select(*df.columns, *added)
