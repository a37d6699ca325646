"""Record headers: an ordered list of (name, bytes) pairs that may repeat names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.sources.tables import HEADERS_TYPE


def last_header(name: str, headers: str = "headers") -> Column:
    """Bytes of the last header called ``name`` (case-sensitive); null if none."""
    matching = F.filter(F.col(headers), lambda h: h["key"] == F.lit(name))
    return F.try_element_at(matching, F.lit(-1))["value"]


def last_header_text(name: str, headers: str = "headers") -> Column:
    """The last header called ``name`` decoded as UTF-8 text."""
    return last_header(name, headers).cast("string")


def append_header(name: str, value: str, headers: str = "headers") -> Column:
    """The header list with ``(name, UTF-8 bytes of value)`` appended.

    Existing headers are kept in order, repeats included; a null list becomes
    a list of the one new header.
    """
    new = F.struct(F.lit(name).alias("key"), F.encode(F.lit(value), "UTF-8").alias("value"))
    existing = F.coalesce(F.col(headers), F.array().cast(HEADERS_TYPE))
    return F.concat(existing, F.array(new)).cast(HEADERS_TYPE)
