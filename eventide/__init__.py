"""eventide: keyed event-log analytics on Spark.

Reads message logs (Kafka topics or Parquet folders holding the Kafka record
envelope) as streams or as latest-value-per-key tables, decodes schema-framed
Avro values by writer version, aggregates over event-time windows, joins
readings to changing reference data to raise alerts, loads results into
constrained tables, and generates synthetic logs from annotated schemas.

Every job is a plain function from DataFrames to DataFrames, so the same
logic runs in batch and, where Spark allows, in Structured Streaming.
"""

__version__ = "0.1.0"
