"""Removes word passages that an earlier document, or an earlier place, already holds.

Neighbouring windows of LENGTH words that share their rarest-looking words form paths, which joins
compare as wholes. Only where paths differ are single windows compared. The first place of each path or
window tells which copies repeat it. See ``repeats`` for how the work is spread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import repeats
from eventide.llm.substrings import byte_items

LENGTH = 20
ANCHOR = 5
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def word_items(data: bytes) -> np.ndarray:
    """A hash of each word; words are cut at ASCII white space."""
    blank = np.concatenate([[True], BLANK[np.frombuffer(data, "u1")], [True]])
    edge = np.flatnonzero(blank[1:] != blank[:-1])
    return repeats.Hashes(byte_items(data)).runs(edge[::2], edge[1::2])


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept``, ``n_words`` and ``n_removed`` instead of ``text``.

    A word goes if a window of ``length`` words that covers it also starts earlier: in a document of
    smaller doc_id, or before in the same one. Windows are judged on the input. ``kept`` joins the
    other words by single spaces. Null texts have no words, and repeated rows keep the same words.
    Columns already named like the new ones are replaced.
    """
    new = {"kept": F.lit(""), "n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}
    found = repeats.repeated(docs, word_items, length, min(ANCHOR, length), later_only=True)
    names = list(new)
    joined = repeats.with_runs(docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (*new, "text")], "text"), found)

    def cut(batches):
        for batch in batches:
            kept, size, removed = [], [], []
            for text, runs in zip(*(c.to_pylist() for c in batch.columns[-2:])):
                words = (text or "").encode().split()
                gone = repeats.covered(runs, length, len(words)) if runs else np.zeros(len(words), bool)
                left = [w for w, g in zip(words, gone.tolist()) if not g] if runs else words
                kept.append(b" ".join(left).decode())
                size.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(kept, pa.string()), pa.array(size, pa.int64()),
                                              pa.array(removed, pa.int64())], [*batch.schema.names[:-2], *names])

    return joined.mapInArrow(cut, joined.drop(*joined.columns[-2:]).withColumns(new).schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier passage made redundant, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
