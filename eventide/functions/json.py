"""Strictly typed reads of JSON text.

Spark's ``from_json`` coerces freely (a number read as a string field
becomes its text) and a failure in one field can null the whole record. To
tell a JSON integer from a quoted number or a float, text is parsed once
into a ``VARIANT`` and each field's JSON type is checked before it is
extracted. Everything stays in built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space around a document: space, tab, line feed, carriage return.
_OBJECT_TEXT = r"^[ \t\n\r]*\{.*\}[ \t\n\r]*$"


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else null.

    ``try_parse_json`` alone accepts trailing text after the first value. So
    the text is parsed as the first of two array elements, where anything
    that follows the object makes the array invalid or longer. Text that ends
    the array itself fails as the first of two object fields.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    alone = (F.try_variant_get(both, "$[1]", "int") == 0) & F.try_variant_get(both, "$[2]", "variant").isNull()
    alone &= F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit(',"b":0}'))).isNotNull()
    parsed = F.when(alone, F.try_variant_get(both, "$[0]", "variant"))
    is_object = F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT"))
    shaped = text.rlike("(?s)" + _OBJECT_TEXT)
    return F.when(parsed.isNotNull() & is_object & shaped, parsed)


def json_type(obj: Column, field: str) -> Column:
    """Variant type name of a top-level field: BIGINT, STRING, VOID (null), ...; null if absent."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{field}", "variant"))


def is_integer(obj: Column, field: str) -> Column:
    """The field is present and a JSON integer that fits a 32-bit int."""
    return (json_type(obj, field) == F.lit("BIGINT")) & F.try_variant_get(obj, f"$.{field}", "int").isNotNull()


def int_field(obj: Column, field: str) -> Column:
    """A JSON integer field as INT; null when absent, null, of another type or out of range."""
    return F.when(is_integer(obj, field), F.try_variant_get(obj, f"$.{field}", "int"))


def string_field(obj: Column, field: str) -> Column:
    """A JSON string field exactly as written; null for other JSON types."""
    return F.when(json_type(obj, field) == F.lit("STRING"), F.try_variant_get(obj, f"$.{field}", "string"))


def number_field(obj: Column, field: str) -> Column:
    """A JSON number field as DOUBLE; null for strings, booleans and the rest."""
    t = json_type(obj, field)
    numeric = (t == F.lit("BIGINT")) | (t == F.lit("DOUBLE")) | F.startswith(t, F.lit("DECIMAL"))
    return F.when(numeric, F.try_variant_get(obj, f"$.{field}", "double"))


def is_null_or_integer(obj: Column, field: str) -> Column:
    """Absent, JSON null, or a JSON integer fitting an int."""
    t = json_type(obj, field)
    return t.isNull() | (t == F.lit("VOID")) | is_integer(obj, field)


def is_present(obj: Column, field: str) -> Column:
    """The field is present with a non-null value."""
    t = json_type(obj, field)
    return t.isNotNull() & (t != F.lit("VOID"))


def object_keys(text: Column) -> Column:
    """Top-level field names of a JSON object text."""
    return F.json_object_keys(text)


def is_object(text: Column) -> Column:
    """``text`` is exactly one JSON object; unlike :func:`parse_object`, repeated fields are allowed."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    alone &= F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit(',"b":0}')))) == 2
    return F.coalesce(text.rlike("(?s)" + _OBJECT_TEXT) & F.json_object_keys(text).isNotNull() & alone, F.lit(False))
