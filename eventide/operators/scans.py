"""Running aggregates along a long ordered sequence, without one-task windows.

A window partitioned only by a log partition (a handful of values) would put
the whole partition in one task. Instead the sequence is cut into blocks of
``block_size`` consecutive positions: each block's total is computed with an
ordinary aggregate, the few block totals are scanned to get what precedes
each block, and that carry-in is combined with a window inside the block.
Work per task is bounded by the block size whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def running_max(df: DataFrame, groups: Sequence[str], position: str, value: str, out: str,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the max of ``value`` over rows of the same group with position <= own."""
    groups = list(groups)
    block = F.floor(F.col(position) / F.lit(block_size)).cast("bigint")
    with_block = df.withColumn("_block", block)
    totals = with_block.groupBy(*groups, "_block").agg(F.max(value).alias("_block_max"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*groups, "_block", F.max("_block_max").over(before).alias("_carry"))
    inside = (Window.partitionBy(*groups, "_block").orderBy(position)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    joined = with_block.join(carry, on=[*groups, "_block"], how="left")
    return (joined.withColumn(out, F.greatest(F.max(value).over(inside), F.col("_carry")))
            .drop("_block", "_carry"))


def running_count(df: DataFrame, groups: Sequence[str], position: str, out: str,
                  block_size: int = DEFAULT_BLOCK, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the number of rows of the same group before each row.

    Rows are ordered by ``(position, *tiebreak)``, which must be unique
    within a group; blocks are cut on the numeric ``position``.
    """
    groups = list(groups)
    with_block = df.withColumn("_block", F.floor(F.col(position) / F.lit(block_size)).cast("bigint"))
    totals = with_block.groupBy(*groups, "_block").agg(F.count(F.lit(1)).alias("_block_rows"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*groups, "_block",
                          F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy(*groups, "_block").orderBy(position, *tiebreak)
    joined = with_block.join(carry, on=[*groups, "_block"], how="left")
    return (joined.withColumn(out, (F.row_number().over(inside) - 1 + F.col("_carry")).cast("bigint"))
            .drop("_block", "_carry"))


def running_sum(df: DataFrame, groups: Sequence[str], position: str, value: str, out: str,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same group before each row.

    ``position`` must be unique within a group; blocks are cut on it.
    """
    groups = list(groups)
    with_block = df.withColumn("_block", F.floor(F.col(position) / F.lit(block_size)).cast("bigint"))
    totals = with_block.groupBy(*groups, "_block").agg(F.sum(value).alias("_block_sum"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*groups, "_block", F.coalesce(F.sum("_block_sum").over(before), F.lit(0)).alias("_carry"))
    inside = (Window.partitionBy(*groups, "_block").orderBy(position)
              .rowsBetween(Window.unboundedPreceding, -1))
    joined = with_block.join(carry, on=[*groups, "_block"], how="left")
    return (joined.withColumn(out, (F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.col("_carry")).cast("bigint"))
            .drop("_block", "_carry"))


def with_next(df: DataFrame, groups: Sequence[str], time: str, order: Sequence[str], values: Sequence[str], out: str,
              block_seconds: int = 86_400) -> DataFrame:
    """Add ``out``: the ``values`` of the next row of the same group in ``order``, null at the last.

    ``order`` starts with the timestamp ``time``, and groups aren't null. Blocks are stretches of time, so a
    busy group is spread over tasks; only the first row of each block is looked at from outside it.
    """
    groups = list(groups)
    packed = F.struct(*values)
    with_block = df.withColumn("_block", F.floor(F.unix_seconds(time) / F.lit(block_seconds)))
    firsts = with_block.groupBy(*groups, "_block").agg(F.min_by(packed, F.struct(*order)).alias("_first"))
    edges = firsts.select(*groups, "_block",
                          F.lead("_first").over(Window.partitionBy(*groups).orderBy("_block")).alias("_edge"))
    inside = Window.partitionBy(*groups, "_block").orderBy(*order)
    joined = with_block.join(edges, on=[*groups, "_block"])
    return joined.withColumn(out, F.coalesce(F.lead(packed).over(inside), F.col("_edge"))).drop("_block", "_edge")
