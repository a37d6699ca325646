"""Keyed text typed into a console producer: ``<key>,<JSON value>`` per line.

The key is everything before the first comma and the value everything after
it, both exactly as typed. The value is read as telemetry when it is one JSON
object whose ``id`` and ``temperature`` are JSON integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.operators.changelog import latest_by_key
from eventide.plans import telemetry as TT
from eventide.session import run_dir, stored
from eventide.sources.registry import subject_versions
from eventide.sources.tables import read_table

NO_KEY = "no_key"
NOT_JSON = "not_json"
MISSING_REQUIRED = "missing_required"
WRONG_TYPE = "wrong_type"
UNREGISTERED_FIELDS = "unregistered_fields"


def split_keyed(lines: DataFrame, line: str = "line", sep: str = ",") -> DataFrame:
    """Add ``key`` and ``value``: the text around the first separator, untrimmed."""
    has_sep = F.instr(F.col(line), sep) > 0
    parts = F.split(F.col(line), sep, 2)
    return lines.withColumns({"key": F.when(has_sep, parts[0]),
                              "value": F.when(has_sep, F.element_at(parts, 2))})


def keyed_lines_of(lines: DataFrame) -> DataFrame:
    split = split_keyed(lines).withColumn("_obj", J.parse_object(F.col("value")))
    o = F.col("_obj")
    ok = o.isNotNull() & J.is_integer(o, "id") & J.is_integer(o, "temperature")
    return split.select("line_no", "key", "value",
                        F.when(ok, J.int_field(o, "id")).alias("id"),
                        F.when(ok, J.int_field(o, "temperature")).alias("temperature"),
                        F.coalesce(ok, F.lit(False)).alias("valid"))


def keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Console lines split into key and JSON value, with the telemetry fields read."""
    return keyed_lines_of(read_table(spark, data_dir, "console_lines"))


def console_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid temperature per exact key text, the line file read as a changelog."""
    valid = keyed_lines(spark, data_dir).filter(F.col("valid"))
    return latest_by_key(valid, ["key"], order=["line_no"], columns=["line_no", "id", "temperature"])


def gate_lines(lines: DataFrame, versions) -> DataFrame:
    """Admit lines that fit a registered version; reject the rest with the first failing rule.

    ``versions`` are the registered versions of the telemetry subject; a
    line's version is the lowest one that has all of the line's fields.
    """
    split = split_keyed(lines).withColumn("_obj", J.parse_object(F.col("value")))
    o = F.col("_obj")
    allowed = sorted({name for v in versions for name in v.field_names})
    names = J.object_keys(F.col("value"))
    unknown = F.size(F.array_except(names, F.array(*[F.lit(n) for n in allowed]))) > 0
    wrong = ~(J.is_integer(o, "id") & J.is_integer(o, "temperature") & J.is_null_or_integer(o, "humidity"))
    reason = (F.when(F.col("key").isNull(), F.lit(NO_KEY))
              .when(o.isNull(), F.lit(NOT_JSON))
              .when(~(J.is_present(o, "id") & J.is_present(o, "temperature")), F.lit(MISSING_REQUIRED))
              .when(wrong, F.lit(WRONG_TYPE))
              .when(unknown, F.lit(UNREGISTERED_FIELDS)))
    version = None
    for v in sorted(versions, key=lambda v: v.version, reverse=True):
        fits = F.size(F.array_except(names, F.array(*[F.lit(n) for n in v.field_names]))) == 0
        version = F.when(fits, F.lit(v.version)) if version is None else F.when(fits, F.lit(v.version)).otherwise(version)
    return split.select("line_no", reason.isNull().alias("accepted"),
                        F.when(reason.isNull(), version).cast("int").alias("version"),
                        reason.alias("reason"))


def contract_gate(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every console line with whether the telemetry contract admits it, and why not.

    The lines also go to two tables, ``admitted`` and ``rejected``, in ``folder`` (by default a new one).
    """
    folder = folder or run_dir(spark, "contract_gate")
    versions = subject_versions(read_table(spark, data_dir, "schema_versions"), TT.SUBJECT)
    gated = stored(gate_lines(read_table(spark, data_dir, "console_lines"), versions), f"{folder}/lines")
    admitted, rejected = split_gate(gated)
    admitted.select("line_no", "version").write.parquet(f"{folder}/admitted")
    rejected.select("line_no", "reason").write.parquet(f"{folder}/rejected")
    return gated


def split_gate(gated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admitted and rejected lines as two DataFrames."""
    return gated.filter(F.col("accepted")), gated.filter(~F.col("accepted"))


def telemetry_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """All telemetry in one shape: log readings at the latest version plus valid console lines."""
    log = (TT.telemetry_read_v3(spark, data_dir)
           .select(F.lit("log").alias("source"), "partition", "offset",
                   F.lit(None).cast("bigint").alias("line_no"), "key", "id", "temperature",
                   "humidity", "read_at"))
    console = (keyed_lines(spark, data_dir).filter(F.col("valid"))
               .select(F.lit("console").alias("source"), "line_no", "key", "id", "temperature"))
    return log.unionByName(console, allowMissingColumns=True).select(
        "source", "partition", "offset", "line_no", "key", "id", "temperature", "humidity", "read_at")
