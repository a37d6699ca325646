"""Column expressions: Avro framing, key hashing, headers, JSON typing, time."""
