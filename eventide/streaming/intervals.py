"""A table of validity intervals that micro-batches keep up to date.

Each batch adds its changes and writes only the intervals that are new or got another end, also when a
change arrives after later ones. The table is the newest row of each interval. Now and then all of it is
written anew, so that a batch reads one base and the few batches since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.changelog import latest_by_key
from eventide.operators.scans import with_next
from eventide.session import unless_missing
from eventide.sinks.commits import CommitLog

RECORD = ["partition", "offset"]
COLUMNS = ["key", *RECORD, "valid_from", "valid_to", "deleted", "temperature_threshold"]
ROWS = ("key string, partition int, offset bigint, valid_from timestamp, valid_to timestamp, deleted boolean, "
        "temperature_threshold int, batch_id bigint")
BATCHES_PER_BASE = 20


class IntervalTable:
    """Intervals (``COLUMNS``) of device states, kept below ``path``."""

    def __init__(self, spark: SparkSession, path: str, batches_per_base: int = BATCHES_PER_BASE):
        self.spark = spark
        self.changed = f"{path}/changed"
        self.path = path
        self.batches_per_base = batches_per_base
        self._bases = CommitLog(spark, f"{path}/bases")

    def _rows(self, before: int | None) -> tuple[DataFrame, int]:
        """Rows written so far (by batches below ``before``), and the last batch that their base holds."""
        bases = [b for b in self._bases.entries() if before is None or b["through"] < before]
        through = bases[-1]["through"] if bases else -1
        rows = self.spark.createDataFrame([], ROWS)
        if bases:
            rows = rows.unionByName(self.spark.read.schema(ROWS).parquet(bases[-1]["folder"]))
        since = unless_missing(lambda: self.spark.read.schema(ROWS).parquet(self.changed))
        if since is not None:
            since = since.filter(F.col("batch_id") > through)
            rows = rows.unionByName(since if before is None else since.filter(F.col("batch_id") < before))
        return rows, through

    def read(self, before: int | None = None) -> DataFrame:
        """The intervals now, or as they were before a batch."""
        return latest_by_key(self._rows(before)[0], RECORD, order=["batch_id"]).select(*COLUMNS)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Add changes (key, partition, offset, timestamp, deleted, temperature_threshold).

        Changes that the table holds already alter nothing, and neither does a batch that is tried again.
        """
        current = self.read(before=batch_id)
        known = current.join(changes.select("key").distinct(), "key", "left_semi").withColumn("_new", F.lit(False))
        new = (changes.dropDuplicates(RECORD).join(current.select(*RECORD), RECORD, "left_anti")
               .select("key", *RECORD, F.col("timestamp").alias("valid_from"), "deleted", "temperature_threshold",
                       F.lit(True).alias("_new")))
        rows = with_next(known.unionByName(new, allowMissingColumns=True), ["key"], "valid_from", ["valid_from", *RECORD],
                         ["valid_from", "_new"], "_next")
        (rows.filter(F.col("_new") | F.col("_next._new")).withColumn("valid_to", F.col("_next.valid_from"))
         .select(*COLUMNS).write.mode("overwrite").parquet(f"{self.changed}/batch_id={batch_id}"))
        rows, through = self._rows(None)
        if batch_id - through >= self.batches_per_base:
            folder = f"{self.path}/base-{uuid.uuid4().hex}"
            latest_by_key(rows, RECORD, order=["batch_id"]).write.parquet(folder)
            self._bases.add(through=batch_id, folder=folder)
