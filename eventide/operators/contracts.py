"""Schema-framed values: decode by writer version, read under a reader schema.

A framed value names its writer schema by id, so a topic can mix versions.
:func:`decode_framed` classifies every record (reading, tombstone or one of
three reject reasons) and decodes readings with their own writer schema, all
in one projection with no shuffle. :func:`conform` then presents readings of
any writer under one reader schema, the way Avro schema resolution does:
fields the reader lacks are dropped, fields the writer lacks take the
reader's default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.avro import decoded, spark_type, typed_sql
from eventide.sources.registry import AvroField, RecordSchema

READING = "reading"
TOMBSTONE = "tombstone"
BAD_FRAME = "bad_frame"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"

_DECODED = "_decoded"


def _case_by_id(schema_id: Column, cases: list[tuple[int, Column]]) -> Column:
    out = None
    for sid, value in cases:
        out = (F.when(schema_id == F.lit(sid), value) if out is None
               else out.when(schema_id == F.lit(sid), value))
    return out if out is not None else F.lit(None)


def field_union(versions: list[RecordSchema]) -> list[AvroField]:
    """Every field of any version, in order of first appearance; later versions win on type."""
    order: dict[str, AvroField] = {}
    for v in versions:
        for f in v.fields:
            order[f.name] = f
    return list(order.values())


def decode_framed(df: DataFrame, versions: list[RecordSchema], value_col: str = "value") -> DataFrame:
    """Add ``status``, ``schema_id``, ``version`` and one column per field.

    ``status`` is ``reading``, ``tombstone`` (null value), ``bad_frame``
    (shorter than 5 bytes or magic byte not 0), ``unknown_schema`` (id not a
    version in ``versions``) or ``bad_body`` (not exactly one body of that
    version). ``schema_id`` is null only for tombstones and bad frames;
    ``version`` and the field columns are set for readings only.
    """
    value = F.col(value_col)
    # The decoded struct comes out of a one-row explode: a filter on anything derived from it cannot be
    # pushed below a generator, so values are decoded once per row, not once per use.
    out = df.select("*", F.explode(F.array(decoded(value, versions))).alias(_DECODED))
    sid = F.col(f"{_DECODED}.schema_id")
    known = sid.isin([v.schema_id for v in versions]) if versions else F.lit(False)
    status = (F.when(value.isNull(), F.lit(TOMBSTONE))
              .when(sid.isNull(), F.lit(BAD_FRAME))
              .when(~known, F.lit(UNKNOWN_SCHEMA))
              .when(F.col(f"{_DECODED}.match"), F.lit(READING))
              .otherwise(F.lit(BAD_BODY)))
    version = _case_by_id(sid, [(v.schema_id, F.lit(v.version)) for v in versions])
    return out.withColumns({
        "schema_id": sid, "status": status, "version": F.when(F.col(f"{_DECODED}.match"), version).cast("int"),
        **{f.name: F.expr(typed_sql(f, f"{_DECODED}.`field_{f.name}`")) for f in field_union(versions)},
    }).drop(_DECODED)


def conform(df: DataFrame, reader: RecordSchema, writers: list[RecordSchema]) -> list[Column]:
    """Columns of ``reader``'s fields for decoded readings of any of the ``writers``.

    A field the writer had keeps its value, also a null; one it lacked takes
    the reader's default.
    """
    cols = []
    for field in reader.fields:
        default = F.lit(field.default if field.has_default else None).cast(spark_type(field))
        had = [w.version for w in writers if any(f.name == field.name for f in w.fields)]
        value = F.when(F.col("version").isin(had), F.col(field.name)).otherwise(default) if had else default
        cols.append(value.cast(spark_type(field)).alias(field.name))
    return cols
