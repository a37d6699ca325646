"""A small log of committed states, each naming the folder that holds its data.

Data is written to a new folder first; one entry then makes it the current state. A run that breaks off
before its entry leaves the former state in place, and nothing is ever overwritten. One writer at a time.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventide.session import unless_missing


class CommitLog:
    """Entries (JSON objects) in the order of their commits, kept in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def entries(self) -> list[dict]:
        lines = unless_missing(lambda: self.spark.read.text(self.path))
        found = [] if lines is None else [json.loads(r["value"]) for r in lines.collect()]
        return sorted(found, key=lambda e: e["commit"])

    def latest(self) -> dict | None:
        return (self.entries() or [None])[-1]

    def add(self, **entry) -> None:
        number = (self.latest() or {"commit": 0})["commit"] + 1
        line = json.dumps({**entry, "commit": number})
        self.spark.range(1).coalesce(1).select(F.lit(line).alias("value")).write.mode("append").text(self.path)
