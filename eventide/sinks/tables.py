"""Constrained tables: created from a schema, evolved by adding columns, loaded by append.

A table is a folder: its definition (columns with type, NOT NULL and length,
and the primary key) and its Parquet data. Loads never retype or drop a
column; a new optional field becomes a nullable column at the end, and rows
are cast to the table's types on append. Rows that break a constraint go to
a quarantine table with the reason instead of failing the load.

:func:`jdbc_append` writes the same rows to a database table through Spark's
JDBC writer, with the column types of the definition, for deployments that
load into a relational database.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import unless_missing
from eventide.sinks.commits import CommitLog


@dataclass(frozen=True)
class Column:
    name: str
    type: str                 # Spark SQL type name
    nullable: bool = True
    length: int | None = None  # maximum length in characters, for VARCHAR columns


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = field(default=())

    def to_json(self) -> str:
        return json.dumps({"name": self.name, "primary_key": list(self.primary_key),
                           "columns": [c.__dict__ for c in self.columns]})

    @staticmethod
    def from_json(text: str) -> "TableSpec":
        doc = json.loads(text)
        return TableSpec(doc["name"], tuple(Column(**c) for c in doc["columns"]), tuple(doc["primary_key"]))

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        """Column definitions for a database CREATE TABLE."""
        parts = []
        for c in self.columns:
            t = f"VARCHAR({c.length})" if c.length else c.type
            parts.append(f"{c.name} {t}{'' if c.nullable else ' NOT NULL'}")
        if self.primary_key:
            parts.append(f"PRIMARY KEY ({', '.join(self.primary_key)})")
        return ", ".join(parts)


def table_name(template: str, topic: str) -> str:
    """Target table of a topic: every ``${topic}`` in the template replaced."""
    return template.replace("${topic}", topic)


class ParquetTable:
    """A constrained table stored as a definition and Parquet data under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @property
    def spec_path(self) -> str:
        return f"{self.location}/_definition"

    @property
    def data_path(self) -> str:
        return f"{self.location}/data"

    def spec(self) -> TableSpec | None:
        latest = CommitLog(self.spark, self.spec_path).latest()
        return TableSpec.from_json(latest["definition"]) if latest else None

    def _write_spec(self, spec: TableSpec) -> None:
        CommitLog(self.spark, self.spec_path).add(definition=spec.to_json())

    def create_if_missing(self, spec: TableSpec) -> TableSpec:
        existing = self.spec()
        if existing is not None:
            return existing
        self._write_spec(spec)
        return spec

    def evolve(self, wanted: TableSpec) -> TableSpec:
        """Add the wanted columns the table lacks, as nullable columns at the end."""
        current = self.create_if_missing(wanted)
        have = set(current.column_names)
        added = tuple(replace(c, nullable=True) for c in wanted.columns if c.name not in have)
        if not added:
            return current
        evolved = replace(current, columns=current.columns + added)
        self._write_spec(evolved)
        return evolved

    def read(self) -> DataFrame:
        spec = self.spec()
        if spec is None:
            raise FileNotFoundError(f"no table at {self.location}")
        data = unless_missing(lambda: self.spark.read.option("mergeSchema", "true").parquet(self.data_path))
        if data is None:
            schema = ", ".join(f"`{c.name}` {c.type}" for c in spec.columns)
            return self.spark.createDataFrame([], schema)
        held = set(data.columns)
        return data.select(*[(F.col(c.name) if c.name in held else F.lit(None)).cast(c.type).alias(c.name)
                             for c in spec.columns])

    def append(self, rows: DataFrame, source: Sequence[str] = ()) -> None:
        """Append rows cast to the table's column types; missing columns are null.

        The ``source`` columns of ``rows`` say where each row comes from. They are stored in the same step
        under a leading underscore and aren't columns of the table; see :meth:`sources`.
        """
        spec = self.spec()
        cols = [(F.col(c.name) if c.name in rows.columns else F.lit(None)).cast(c.type).alias(c.name)
                for c in spec.columns]
        rows.select(*cols, *[F.col(c).alias(f"_{c}") for c in source]).write.mode("append").parquet(self.data_path)

    def sources(self, source: Sequence[str]) -> DataFrame | None:
        """Where the rows appended so far come from; None before the first."""
        data = unless_missing(lambda: self.spark.read.parquet(self.data_path))
        return None if data is None else data.select(*[F.col(f"_{c}").alias(c) for c in source])


def constraint_reason(spec: TableSpec):
    """First failing constraint of a row under ``spec`` (NOT NULL, then lengths); null if none."""
    reason = None
    checks = [(F.col(c.name).isNull(), "null_field") for c in spec.columns if not c.nullable]
    checks += [(F.char_length(F.col(c.name)) > F.lit(c.length), "too_long") for c in spec.columns if c.length]
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)) if reason is None else F.when(cond, F.lit(name)).otherwise(reason)
    return reason if reason is not None else F.lit(None).cast("string")


def jdbc_append(rows: DataFrame, spec: TableSpec, url: str, properties: dict[str, str]) -> None:
    """Append to a database table, creating it with the definition's column types if missing."""
    types = ", ".join(f"{c.name} {'VARCHAR(%d)' % c.length if c.length else c.type}" for c in spec.columns)
    (rows.select(*spec.column_names).write.mode("append")
     .option("createTableColumnTypes", types)
     .jdbc(url, spec.name, properties=properties))
