"""Named readers that go on where they stopped, like consumer groups.

Each run of a reader writes what it delivers to a new folder. A single entry then commits that folder
together with the position reached, so a run that breaks off neither loses nor repeats anything: the next
one reads the same range again, and only committed deliveries count. Readers of different names keep
separate positions and each sees everything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.sinks.commits import CommitLog


class NamedReader:
    """The reader ``name`` below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{name}"
        self._commits = CommitLog(spark, f"{self.folder}/positions")

    def position(self):
        """What the last committed run returned as its end; None before the first."""
        last = self._commits.latest()
        return None if last is None else last["position"]

    def run(self, read: Callable[[object], DataFrame], end: Callable[[object, DataFrame], object]) -> DataFrame:
        """Deliver ``read(position)``, then commit it with the position ``end(position, delivered)``."""
        start = self.position()
        output = f"{self.folder}/deliveries/{uuid.uuid4().hex}"
        read(start).write.parquet(output)
        delivered = self.spark.read.parquet(output)
        self._commits.add(position=end(start, delivered), output=output)
        return delivered

    def deliveries(self) -> DataFrame | None:
        """All that was delivered so far, each run once; None before the first."""
        outputs = [e["output"] for e in self._commits.entries()]
        return self.spark.read.parquet(*outputs) if outputs else None
