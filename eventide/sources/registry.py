"""Schema registry subjects: versions of a record schema and their fields.

The registry is a small metadata table ``(schema_id, subject, version,
schema_json, ...)``. Decoding a framed log needs each writer schema when the
plan is built (exactly as a schema string is needed by any Avro reader), so
the few versions of one subject are read once, with a hard bound on their
number, and turned into column expressions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")


@dataclass(frozen=True)
class AvroField:
    """One top-level field of a flat record schema."""
    name: str
    type: str                      # primitive of the non-null branch
    logical: str | None = None     # logicalType of that branch, if any
    nullable: bool = False         # a union of null and ``type``
    null_index: int | None = None  # position of the null branch in the union
    has_default: bool = False
    default: object = None

    @property
    def union_size(self) -> int:
        return 2 if self.nullable else 1


@dataclass(frozen=True)
class RecordSchema:
    """A registered version of a record schema."""
    schema_id: int
    subject: str
    version: int
    name: str
    fields: tuple[AvroField, ...]

    def field(self, name: str) -> AvroField | None:
        return next((f for f in self.fields if f.name == name), None)

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)


def _branch(t) -> tuple[str, str | None]:
    if isinstance(t, str):
        return t, None
    if isinstance(t, dict):
        inner = t.get("type")
        if isinstance(inner, dict):
            return _branch(inner)
        return inner, t.get("logicalType")
    raise ValueError(f"unsupported Avro type {t!r}")


def parse_field(spec: dict) -> AvroField:
    """Parse one field object of a record schema."""
    t = spec["type"]
    has_default = "default" in spec
    if isinstance(t, list):
        branches = [_branch(b) for b in t]
        non_null = [b for b in branches if b[0] != "null"]
        nulls = [i for i, b in enumerate(branches) if b[0] == "null"]
        if len(non_null) != 1 or len(branches) != 1 + len(nulls) or len(nulls) > 1:
            raise ValueError(f"field {spec['name']!r}: only unions of null and one type are supported")
        prim, logical = non_null[0]
        return AvroField(spec["name"], prim, logical, bool(nulls), nulls[0] if nulls else None,
                         has_default, spec.get("default"))
    prim, logical = _branch(t)
    return AvroField(spec["name"], prim, logical, False, None, has_default, spec.get("default"))


def parse_record(schema_json: str) -> tuple[str, tuple[AvroField, ...]]:
    """Name and fields of a flat record schema given as Avro JSON text."""
    doc = json.loads(schema_json)
    if doc.get("type") != "record":
        raise ValueError("only record schemas are supported")
    return doc["name"], tuple(parse_field(f) for f in doc["fields"])


def subject_versions(registry: DataFrame, subject: str) -> list[RecordSchema]:
    """All registered versions of ``subject``, oldest first."""
    rows = (registry.filter(F.col("subject") == subject)
            .select("schema_id", "subject", "version", "schema_json")
            .collect())
    out = []
    for r in sorted(rows, key=lambda r: r["version"]):
        name, fields = parse_record(r["schema_json"])
        out.append(RecordSchema(int(r["schema_id"]), r["subject"], int(r["version"]), name, fields))
    return out


def latest_version(registry: DataFrame, subject: str) -> RecordSchema:
    versions = subject_versions(registry, subject)
    if not versions:
        raise ValueError(f"subject {subject!r} is not registered")
    return versions[-1]


def version_number(registry: DataFrame, subject: str, version: int) -> RecordSchema:
    for v in subject_versions(registry, subject):
        if v.version == version:
            return v
    raise ValueError(f"subject {subject!r} has no version {version}")
