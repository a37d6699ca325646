"""Publishing typed lines under a producer's schema, which is registered on the way if it is compatible."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.functions.avro import encode_framed, spark_type
from eventide.plans import console as C
from eventide.plans import telemetry as TT
from eventide.plans.registry import read_verdict
from eventide.session import run_dir, stored
from eventide.sinks.log import publish
from eventide.sources.registry import AvroField, RecordSchema, parse_record, subject_versions
from eventide.sources.tables import read_table

INCOMPATIBLE = "incompatible_schema"
WALL_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"


def register(registry: DataFrame, subject: str, schema_json: str) -> tuple[RecordSchema | None, DataFrame]:
    """The version of ``subject`` with this schema, and the registry that holds it.

    A schema that the subject lacks becomes its next version if it can read data of the newest one;
    otherwise there is no version and the registry stays as it is.
    """
    name, fields = parse_record(schema_json)
    versions = subject_versions(registry, subject)
    for version in versions:
        if (version.name, version.fields) == (name, fields):
            return version, registry
    if versions and not read_verdict(versions[-1], fields)[0]:
        return None, registry
    number = versions[-1].version + 1 if versions else 1
    schema_id = (registry.agg(F.max("schema_id")).first()[0] or 0) + 1
    mode = registry.filter(F.col("subject") == subject).agg(F.max("compatibility")).first()[0]
    row = registry.sparkSession.range(1).select(
        F.lit(schema_id).alias("schema_id"), F.lit(subject).alias("subject"), F.lit(number).alias("version"),
        F.lit(schema_json).alias("schema_json"), F.lit(mode or "BACKWARD").alias("compatibility"),
        F.current_timestamp().alias("registered_at"))
    return RecordSchema(schema_id, subject, number, name, fields), registry.unionByName(row)


def field_value(given: Column, field: AvroField) -> Column:
    """A JSON value as the field's type; null if the field can't hold it."""
    kind = F.schema_of_variant(given)
    as_type = lambda target: F.try_variant_get(given, "$", target)
    if field.logical in ("local-timestamp-millis", "timestamp-millis"):
        text = F.when((kind == "STRING") & as_type("string").rlike(WALL_TIME), as_type("string"))
        return text.try_cast(spark_type(field))
    if field.type in ("int", "long"):
        return F.when(kind == "BIGINT", as_type(spark_type(field)))
    return F.when(kind == {"string": "STRING", "boolean": "BOOLEAN"}[field.type], as_type(spark_type(field)))


def publishable(lines: DataFrame, schema: RecordSchema) -> DataFrame:
    """Lines with the first rule they break, and for the others key and framed value under ``schema``.

    Of a field that a value repeats, the last counts.
    """
    split = C.split_keyed(lines)
    given = F.from_json("value", ", ".join(f"`{f.name}` variant" for f in schema.fields))
    parsed = split.withColumn("_given", F.when(J.is_object(F.col("value")), given))
    values = {f.name: field_value(F.col("_given")[f.name], f) for f in schema.fields}
    typed = parsed.withColumn("_value", F.struct(*[v.alias(name) for name, v in values.items()]))
    absent = {f.name: F.coalesce(F.schema_of_variant(F.col("_given")[f.name]) == "VOID", F.lit(True)) for f in schema.fields}
    missing, wrong = F.lit(False), F.lit(False)
    for f in schema.fields:
        if not f.nullable:
            missing |= absent[f.name]
        wrong |= ~absent[f.name] & F.col("_value")[f.name].isNull()
    unknown = F.size(F.array_except(J.object_keys(F.col("value")), F.array(*[F.lit(n) for n in schema.field_names]))) > 0
    reason = (F.when(F.col("key").isNull(), C.NO_KEY).when(F.col("_given").isNull(), C.NOT_JSON)
              .when(missing, C.MISSING_REQUIRED).when(wrong, C.WRONG_TYPE).when(unknown, C.UNREGISTERED_FIELDS))
    value = encode_framed(schema, {f.name: f"_value.`{f.name}`" for f in schema.fields})
    judged = typed.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    return judged.select("line_no", accepted.alias("accepted"), "reason",
                         F.when(accepted, F.encode("key", "UTF-8")).alias("key"), F.when(accepted, value).alias("value"))


def publish_lines(lines: DataFrame, registry: DataFrame, schema_json: str, folder: str, topics: str) -> DataFrame:
    """Register the schema if possible, append the admitted lines to the telemetry topic, and return all lines.

    The registry goes to ``schema_versions`` in the new folder ``folder``, and admitted and refused lines to
    ``admitted`` and ``refused`` there.
    """
    schema, registry = register(registry, TT.SUBJECT, schema_json)
    registry.write.parquet(f"{folder}/schema_versions")
    if schema is None:
        nothing = F.lit(None).cast("binary")
        judged = lines.select("line_no", F.lit(False).alias("accepted"), F.lit(INCOMPATIBLE).alias("reason"),
                              nothing.alias("key"), nothing.alias("value"))
    else:
        judged = publishable(lines, schema)
    judged = stored(judged, f"{folder}/lines")
    admitted = stored(judged.filter("accepted"), f"{folder}/admitted")
    judged.filter("NOT accepted").select("line_no", "reason").write.parquet(f"{folder}/refused")
    placed = admitted.withColumns({"timestamp": F.current_timestamp(), "partition": F.lit(0), "offset": F.col("line_no")})
    publish(placed, topics, "temperature-telemetry", key=F.col("key"), value=F.col("value"))
    return judged


def publish_new_version(spark: SparkSession, data_dir: str, schema_json: str | None = None,
                        topics: str | None = None) -> DataFrame:
    """Console lines published under ``schema_json``: by default the newest telemetry schema with an optional note."""
    registry = read_table(spark, data_dir, "schema_versions")
    if schema_json is None:
        newest = registry.filter(F.col("subject") == TT.SUBJECT).orderBy(F.desc("version")).first()
        schema = json.loads(newest["schema_json"])
        schema["fields"].append({"name": "note", "type": ["null", "string"], "default": None})
        schema_json = json.dumps(schema)
    folder = run_dir(spark, "publish_new_version")
    return publish_lines(read_table(spark, data_dir, "console_lines"), registry, schema_json, folder, topics or folder)
