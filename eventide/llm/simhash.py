"""SimHash near-duplicate groups, found by Golay-code keys.

Documents whose 64-bit fingerprints differ in at most two bits are linked, and linked documents
form a group. A fingerprint is cut into three segments. Of two linked fingerprints, one segment is
free of errors, and the next one has at most two: decoding it and its neighbours with the binary
Golay code gives up to six codeword indices, of which close segments share at least one. Only
fingerprints that meet another one under such a key are verified.

Verification needs no pairs: two fingerprints are at most two bits apart exactly when some value is
at most one bit from both, and at most 65 fingerprints can be that near to one value.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir

SHINGLE_WORDS = 3
HASH_SEED = 42
GOLAY_POLYNOMIAL = 0b101011100011
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 of all word shingles; 0 without words.

    A-Z count as lower case. Fewer words than a shingle holds make one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    starts = [0, *(ends[:len(words) - k] + 1).tolist()]
    hashed = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[k - 1:].tolist())]
    counts = np.zeros(64, "i8")
    for i in range(0, len(hashed), 1 << 16):
        part = np.array(hashed[i:i + (1 << 16)], "<u8")
        counts += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(counts * 2 > len(hashed), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint in ``out`` (a long; its sign bit is bit 63) instead of ``text``."""
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, out)], F.col(text))

    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(text).to_pylist()], "u8")
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view("i8"))],
                                             [*batch.schema.names[:-1], out])

    return kept.mapInArrow(run, kept.drop(text).withColumn(out, F.lit(0).cast("long")).schema)


def golay_table() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each 12-bit high part and the error pattern of each remainder."""
    def remainder(value: int) -> int:
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= GOLAY_POLYNOMIAL << bit - 11
        return value

    errors = np.zeros(2048, "i8")
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainder(pattern)] = pattern
    return np.array([remainder(high << 11) for high in range(4096)], "i8"), errors


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned 64-bit fingerprints, and for each key the row it belongs to."""
    remainders, errors = golay_table()
    flips = np.array([0, *(1 << i for i in range(23))], "i8")
    parts = [(fingerprints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype("i8") for at, n in SEGMENTS]
    rows, keys = [], []
    for i, clean in enumerate(parts):
        near = parts[(i + 1) % 3][:, None] ^ flips
        index = np.sort((near ^ errors[remainders[near >> 11] ^ near & 2047]) >> 11, axis=1)
        new = np.ones(index.shape, bool)
        new[:, 1:] = index[:, 1:] != index[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append((i << 34) + (clean[row] << 12) + index[row, column])
    return np.concatenate(keys), np.concatenate(rows)


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def links(distinct: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values, enough to connect all that are near."""
    def run(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            keys, rows = golay_keys(prints.view("u8"))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], ["key", "fingerprint"])

    keyed = distinct.select("fingerprint").mapInArrow(run, "key long, fingerprint long")
    met = _stored(keyed.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
                  .where("low < high").select("key"), folder, "keys")
    candidates = keyed.join(met, "key", "left_semi").select("fingerprint").distinct()
    values = [F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(F.lit(1 << i if i < 63 else -1 << 63))
                                      for i in range(64))]
    return (candidates.select("fingerprint", F.explode(F.array(*values)).alias("between"))
            .groupBy("between").agg(F.collect_set("fingerprint").alias("near")).where("size(near) > 1")
            .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a < b").distinct())


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Each node of ``edges`` (a, b) with ``label``, the smallest node it is connected to.

    A round takes the smallest label among the neighbours, then the label of that label, so the
    number of rounds grows with the logarithm of a chain's length.
    """
    both = _stored(edges.select("a", "b").union(edges.select("b", "a")), folder, "edges")
    labels = _stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")),
                     folder, "labels-0")
    turn, changed = 0, True
    while changed:
        turn += 1
        near = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "label")
        lower = _stored(near.union(labels).groupBy("node").agg(F.min("label").alias("label")), folder, f"lower-{turn}")
        further = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = _stored(lower.join(further, "label").select("node", F.col("next").alias("label")), folder, f"labels-{turn}")
        changed = new.exceptAll(labels).limit(1).count() > 0
        labels = new
    return labels


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document its key, ``fingerprint`` and ``component_id``, the smallest key of its group.

    Texts without words share the fingerprint 0 and are grouped by it like any other. Repeated rows
    stay. Documents without a key are grouped too, but never name a group.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    prints = _stored(with_fingerprint(docs.select(key, text), text, "fingerprint", shingle_words), folder, "prints")
    distinct = _stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), folder, "distinct")
    labels = components(links(distinct, folder), folder).withColumnRenamed("node", "fingerprint")
    named = _stored(distinct.join(labels, "fingerprint", "left")
                    .select("fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")), folder, "named")
    smallest = _stored(named.groupBy("label").agg(F.min("first").alias("component_id")), folder, "smallest")
    of_print = _stored(named.join(smallest, "label").select("fingerprint", "component_id"), folder, "groups")
    return prints.join(of_print, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each group of near-duplicates: that of the smallest key.

    A row without a key stays, as no group is named by it.
    """
    first = groups(docs, key, text).where(F.col(key) == F.col("component_id")).select(key)
    return docs.where(F.col(key).isNotNull()).join(first, key, "left_semi").dropDuplicates([key]) \
        .select(docs.columns).union(docs.where(F.col(key).isNull()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
