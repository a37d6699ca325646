"""Removes long byte strings that stand anywhere else in the corpus.

Strings are compared by polynomial prefix hashes. Where the surroundings of an equal run differ, the suffixes
that begin there are sorted, and their common extensions are verified byte by byte. See ``suffixes`` for
the sort, and ``repeats`` for how the work is spread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import repeats, suffixes

LENGTH = 200
ANCHOR = 48


def byte_items(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "u1")


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_removed`` and ``n_spans`` instead of ``text``.

    A byte goes if a string of ``length`` bytes that covers it also starts somewhere else, in the same
    document or another. Matches never cross documents and are judged on the input. Null texts are
    empty. Columns already named like the new ones are replaced.
    """
    new = {"kept": F.lit(b""), "n_removed": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long")}
    found = repeats.repeated(docs, byte_items, length, min(ANCHOR, length), later_only=False,
                             compare=suffixes.repeated_windows)
    names = list(new)
    joined = repeats.with_runs(docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (*new, "text")], "text"), found)

    def cut(batches):
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, runs in zip(*(c.to_pylist() for c in batch.columns[-2:])):
                data = np.frombuffer((text or "").encode(), "u1")
                gone = repeats.covered(runs, length, len(data))
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype("i1"), prepend=0) == 1).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                              pa.array(spans, pa.int64())], [*batch.schema.names[:-2], *names])

    return joined.mapInArrow(cut, joined.drop(*joined.columns[-2:]).withColumns(new).schema)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many were removed in how many spans, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated(docs).select("doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                                        "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
