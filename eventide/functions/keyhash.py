"""Key placement that agrees with Kafka's default producer partitioner.

The default partitioner hashes the key bytes with 32-bit MurmurHash2 (seed
0x9747b28c, m = 0x5bd1e995, r = 24) and places the record in partition
``(hash & 0x7fffffff) mod n``. Spark's own ``hash`` is Murmur3 and differs,
so the hash is computed here from Arrow batches, four bytes of all distinct
keys at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 0x9747B28C
M = np.uint32(0x5BD1E995)


def murmur2_of(keys: list[bytes]) -> np.ndarray:
    """Signed 32-bit MurmurHash2 of each key."""
    sizes = np.fromiter(map(len, keys), "i8", len(keys))
    order = np.argsort(-sizes, kind="stable")  # keys that still have a word to mix come first
    sizes, start = sizes[order], (np.cumsum(sizes) - sizes)[order]
    data = np.frombuffer(b"".join(keys) + bytes(4), "u1").astype("u4")
    h = np.uint32(SEED) ^ sizes.astype("u4")
    for i in range(int(sizes.max(initial=0)) // 4):
        left = np.searchsorted(-sizes, -4 * (i + 1), "right")
        at = start[:left] + 4 * i
        k = (data[at] | data[at + 1] << 8 | data[at + 2] << 16 | data[at + 3] << 24) * M
        h[:left] = h[:left] * M ^ (k ^ k >> 24) * M
    rest, at = sizes % 4, start + sizes // 4 * 4
    for i in range(3):
        h ^= np.where(rest > i, data[np.minimum(at + i, len(data) - 1)] << 8 * i, 0).astype("u4")
    h = np.where(rest > 0, h * M, h)
    h = (h ^ h >> 13) * M
    out = np.empty(len(keys), "i4")
    out[order] = (h ^ h >> 15).view("i4")
    return out


def murmur2(key: str = "key") -> Column:
    """Signed 32-bit MurmurHash2 of a binary key column (null for a null key)."""
    def run(keys: pa.Array) -> pa.Array:
        distinct = keys.dictionary_encode()
        return pa.array(murmur2_of(distinct.dictionary.to_pylist()), pa.int32()).take(distinct.indices)

    return F.arrow_udf(run, "INT")(F.col(key))


def key_partition(hash_col: Column, partitions: int) -> Column:
    """``(hash & 0x7fffffff) mod partitions``, the producer's choice of partition."""
    return (hash_col.bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(int(partitions))).cast("int")
