"""Stream-table joins: a reading looks up its key's reference row.

Two forms:

* :func:`lookup_join` joins against a table snapshot. Spark picks the
  strategy; with adaptive execution on, a snapshot that turns out small at
  run time is broadcast, and a large one falls back to a sort-merge join.
* :func:`asof_join` gives each left row the right row current at its own
  time, as a join against a changelog does when it processes a stream in
  event-time order.

The as-of join never pairs a reading with every change of its key. Time is
cut into buckets; each bucket's last change is computed with ``max_by``, a
small scan over those per-bucket summaries carries the state into each
bucket, and a window over ``(key, bucket)`` finishes the lookup. A hot key
is spread over as many tasks as it has buckets, and ``piece`` splits its
buckets further: the bucket's changes are repeated for each piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def lookup_join(left: DataFrame, snapshot: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join each left row to the snapshot row with the same key."""
    return left.join(snapshot, on=key, how=how)


def _bucket(ts: str, seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")


def asof_join(left: DataFrame, right: DataFrame, key: str, state: Sequence[str], *,
              left_time: str = "timestamp", right_time: str = "timestamp",
              right_order: Sequence[str] = ("partition", "offset"),
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS, state_col: str = "state",
              piece: Column | None = None) -> DataFrame:
    """Attach to every left row the latest right row with time <= its own.

    Right rows are ordered by ``(right_time, *right_order)``; on a tie with
    the left row's time the right row applies first. ``state`` columns of the
    matching right row are returned packed in the struct ``state_col``, null
    when the key has no earlier right row. A right row whose state means
    deletion should say so in one of the state columns: the struct itself is
    never null, so a deletion is not skipped over. ``piece`` is a number of
    the left row; rows of one key and bucket that differ in it may be handled
    by different tasks.
    """
    piece = (F.lit(0) if piece is None else piece).cast("bigint").alias("_p")
    right_order = list(right_order)
    packed = F.struct(*[F.col(c) for c in state])
    order_cols = [F.col(right_time).alias("_t"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(right_order)]]
    changes = right.select(F.col(key).alias("_k"), _bucket(right_time, bucket_seconds).alias("_b"),
                           *order_cols, packed.alias("_s"))

    # Last change of each (key, bucket), then the state entering each bucket.
    last = (changes.groupBy("_k", "_b")
            .agg(F.max_by(F.col("_s"), F.struct(*[F.col(c) for c in ["_t", *[f"_o{i}" for i in range(len(right_order))]]])).alias("_s")))
    pieces = left.select(F.col(key).alias("_k"), _bucket(left_time, bucket_seconds).alias("_b"), piece).distinct()
    left_buckets = pieces.select("_k", "_b").distinct()
    summaries = (left_buckets.select("_k", "_b", F.lit(0).alias("_kind"), F.lit(None).cast(last.schema["_s"].dataType).alias("_s"))
                 .unionByName(last.select("_k", "_b", F.lit(1).alias("_kind"), "_s")))
    before = Window.partitionBy("_k").orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    carry = (summaries.withColumn("_carry", F.last("_s", ignorenulls=True).over(before))
             .filter(F.col("_kind") == 0)
             .select("_k", "_b", "_carry")
             .join(pieces, ["_k", "_b"]))

    # Inside a bucket: carry-in first, then changes and readings in time order.
    left_cols = left.columns
    tagged_left = left.select(*[F.col(c) for c in left_cols],
                              F.col(key).alias("_k"), _bucket(left_time, bucket_seconds).alias("_b"), piece,
                              F.lit(2).alias("_kind"), F.col(left_time).alias("_t"),
                              *[F.lit(None).cast(right.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(right_order)],
                              F.lit(None).cast(last.schema["_s"].dataType).alias("_s"))
    null_left = [F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols]
    tagged_right = changes.join(pieces, ["_k", "_b"]).select(*null_left, "_k", "_b", "_p", F.lit(1).alias("_kind"), "_t",
                                  *[f"_o{i}" for i in range(len(right_order))], "_s")
    tagged_carry = carry.select(*null_left, "_k", "_b", "_p", F.lit(0).alias("_kind"),
                                F.lit(None).cast(left.schema[left_time].dataType).alias("_t"),
                                *[F.lit(None).cast(right.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(right_order)],
                                F.col("_carry").alias("_s"))
    merged = tagged_left.unionByName(tagged_right).unionByName(tagged_carry)
    ordering = [F.col("_t").asc_nulls_first(), F.col("_kind"),
                *[F.col(f"_o{i}") for i in range(len(right_order))]]
    upto = (Window.partitionBy("_k", "_b", "_p").orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (merged.withColumn(state_col, F.last("_s", ignorenulls=True).over(upto))
            .filter(F.col("_kind") == 2)
            .select(*left_cols, state_col))
