"""Avro binary encoding and decoding as Spark column expressions.

Values on a schema-framed topic are: one magic byte 0, a 4-byte big-endian
schema id, then the Avro binary body of the writer schema. Spark's own
``from_avro`` needs the spark-avro package and takes one schema per call;
here each row can use its own writer schema. Values are encoded with built-in
SQL functions and decoded from Arrow batches, a field of all rows at a time.

A body must be exactly one body of its writer schema, with no missing and no
trailing bytes. Supported field types for decoding are ``int``, ``long``
(with timestamp logical types) and unions of ``null`` with one of them;
encoding also supports ``string`` and ``boolean``.

Integers are zig-zag varints: base-128 groups, least significant first, the
high bit marking continuation; an int takes at most 5 bytes, a long 10.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.sources.registry import AvroField, RecordSchema

# Bounds of timestamps Spark can hold, in epoch milliseconds (years 1 to 9999).
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300799999
MAX_BYTES = {"int": 5, "long": 10}  # of a varint


class UnsupportedSchema(ValueError):
    """The schema uses a field type these expressions do not handle."""


def _union_index_hex(index: int) -> str:
    # zig-zag varint of a small non-negative branch index
    return f"{2 * index:02X}"


def millis_to_ntz_sql(ms: str) -> str:
    """Epoch milliseconds read as wall-clock time (local-timestamp-millis)."""
    return (f"CASE WHEN {ms} BETWEEN {MIN_MILLIS} AND {MAX_MILLIS} THEN "
            f"timestampadd(MILLISECOND, {ms}, TIMESTAMP_NTZ'1970-01-01 00:00:00') END")


def millis_to_ts_sql(ms: str) -> str:
    """Epoch milliseconds as an instant (timestamp-millis)."""
    return f"CASE WHEN {ms} BETWEEN {MIN_MILLIS} AND {MAX_MILLIS} THEN timestamp_millis({ms}) END"


def spark_type(field: AvroField) -> str:
    if field.type == "long" and field.logical == "local-timestamp-millis":
        return "TIMESTAMP_NTZ"
    if field.type == "long" and field.logical == "timestamp-millis":
        return "TIMESTAMP"
    return {"int": "INT", "long": "BIGINT", "boolean": "BOOLEAN", "float": "FLOAT",
            "double": "DOUBLE", "string": "STRING", "bytes": "BINARY"}[field.type]


def _varints(data: np.ndarray, at: np.ndarray, present: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zig-zag varints that begin at ``at``: their values, their sizes, and whether they end within ``most`` bytes."""
    bits, size, more = np.zeros(len(at), "u8"), np.zeros(len(at), "i8"), present.copy()
    for i in range(most):
        if not more.any():
            break
        byte = data[at + i]
        bits |= np.where(more, byte & 127, 0).astype("u8") << np.uint64(7 * i)
        size += more
        more &= byte >= 128
    if most == MAX_BYTES["int"]:
        bits &= np.uint64(0xFFFFFFFF)
    return (bits >> np.uint64(1)).astype("i8") ^ -(bits & np.uint64(1)).astype("i8"), size, ~more


def _bodies(data: np.ndarray, at: np.ndarray, end: np.ndarray, version: RecordSchema) -> tuple[np.ndarray, dict]:
    """Whether each body is exactly one of ``version``, and its fields' values with where they are present."""
    fine, fields = np.ones(len(at), bool), {}
    for field in version.fields:
        present = fine
        if field.nullable:
            branch = data[at]
            present = branch == 2 * (1 - field.null_index)
            fine = fine & (present | (branch == 2 * field.null_index))
            at = at + 1
        value, size, complete = _varints(data, at, present, MAX_BYTES[field.type])
        fine, at, fields[field.name] = fine & complete, at + size, (value, present)
    return fine & (at == end) & (len(version.fields) > 0), fields


def decode_values(values: pa.Array, versions: list[RecordSchema]) -> pa.Array:
    """Framed values as structs: ``schema_id`` (null without a frame), ``match`` and the fields as whole numbers.

    ``match`` says that the body is a valid one of its writer schema. Bodies are read field by field, each
    for all values at once.
    """
    n, names = len(values), list(dict.fromkeys(f.name for v in versions for f in v.fields))
    values = values.cast(pa.large_binary())
    ends = np.frombuffer(values.buffers()[1], "i8", n + 1, 8 * values.offset) if n else np.zeros(1, "i8")
    longest = 5 + sum(1 + max(MAX_BYTES.values()) for v in versions for _ in v.fields)  # so that no read leaves the data
    data = np.append(np.frombuffer(values.buffers()[2] or b"", "u1"), np.zeros(longest, "u1"))
    start, end = ends[:-1], ends[1:]
    framed = (end - start >= 5) & (data[start] == 0) & values.is_valid().to_numpy(zero_copy_only=False)
    ids = sum(data[start + i].astype("i8") << 8 * (4 - i) for i in range(1, 5))
    match, found = np.zeros(n, bool), {name: (np.zeros(n, "i8"), np.zeros(n, bool)) for name in names}
    for version in versions:
        rows = np.flatnonzero(framed & (ids == version.schema_id))
        match[rows], fields = _bodies(data, start[rows] + 5, end[rows], version)
        for name, (value, present) in fields.items():
            found[name][0][rows], found[name][1][rows] = value, present
    return pa.StructArray.from_arrays(
        [pa.array(ids, mask=~framed), pa.array(match), *[pa.array(v, mask=~(p & match)) for v, p in found.values()]],
        ["schema_id", "match", *[f"field_{name}" for name in names]])


def decoded(value: Column, versions: list[RecordSchema]) -> Column:
    """:func:`decode_values` of a binary column."""
    names = dict.fromkeys(f.name for v in versions for f in v.fields)
    for f in (f for v in versions for f in v.fields):
        if f.type not in MAX_BYTES:
            raise UnsupportedSchema(f"field {f.name!r} of type {f.type!r}")

    def run(values: pa.Array) -> pa.Array:
        return decode_values(values, versions)

    kind = ", ".join(["schema_id BIGINT", "match BOOLEAN", *[f"`field_{n}` BIGINT" for n in names]])
    return F.arrow_udf(run, f"STRUCT<{kind}>")(value)


def typed_sql(field: AvroField, value: str) -> str:
    """SQL of a field's typed value, from SQL text of the whole number that encodes it."""
    if field.logical == "local-timestamp-millis":
        value = millis_to_ntz_sql(value)
    elif field.logical == "timestamp-millis":
        value = millis_to_ts_sql(value)
    return f"CAST({value} AS {spark_type(field)})"


# ---------------------------------------------------------------- encoding

def varint_hex_sql(z: str, max_bytes: int = 10) -> str:
    """Hex of the base-128 varint of the unsigned BIGINT bits ``z``."""
    parts = []
    for i in range(max_bytes):
        shifted = f"shiftrightunsigned({z}, {7 * i})"
        more = (f"CASE WHEN shiftrightunsigned({z}, {7 * (i + 1)}) <> 0 THEN 128 ELSE 0 END"
                if i + 1 < max_bytes else "0")
        byte = f"lpad(hex(({shifted} & 127) | {more}), 2, '0')"
        parts.append(byte if i == 0 else f"CASE WHEN {shifted} <> 0 THEN {byte} ELSE '' END")
    return "concat(" + ", ".join(parts) + ")"


def zigzag_hex_sql(x: str) -> str:
    """Hex of the zig-zag varint of an INT or BIGINT expression."""
    v = f"CAST({x} AS BIGINT)"
    return varint_hex_sql(f"(shiftleft({v}, 1) ^ shiftright({v}, 63))")


def encode_field_sql(field: AvroField, value: str) -> str:
    """Hex of one field's Avro encoding; ``value`` is SQL text of its value."""
    if field.type in ("int", "long"):
        if field.logical == "local-timestamp-millis":
            v = (f"CAST(timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                 f"CAST({value} AS TIMESTAMP_NTZ)) AS BIGINT)")
        elif field.logical == "timestamp-millis":
            v = f"unix_millis({value})"
        else:
            v = value
        enc = zigzag_hex_sql(v)
    elif field.type == "string":
        enc = f"concat({zigzag_hex_sql(f'octet_length({value})')}, hex(CAST({value} AS STRING)))"
    elif field.type == "boolean":
        enc = f"CASE WHEN {value} THEN '01' ELSE '00' END"
    else:
        raise UnsupportedSchema(f"field {field.name!r} of type {field.type!r}")
    if field.nullable:
        null_hex = _union_index_hex(field.null_index)
        value_hex = _union_index_hex(1 - field.null_index)
        return f"CASE WHEN {value} IS NULL THEN '{null_hex}' ELSE concat('{value_hex}', {enc}) END"
    return enc


def encode_framed(schema: RecordSchema, columns: dict[str, str] | None = None) -> Column:
    """Binary framed value: magic 0, big-endian schema id, Avro body.

    ``columns`` maps field names to SQL text of their values; by default each
    field is read from the column of the same name.
    """
    columns = columns or {}
    parts = [encode_field_sql(f, columns.get(f.name, f"`{f.name}`")) for f in schema.fields]
    header = f"00{schema.schema_id:08X}"
    return F.expr(f"unhex(concat('{header}', {', '.join(parts)}))")
