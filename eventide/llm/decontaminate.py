"""Finds benchmark items in training documents, also where the copy was edited.

Word triples of the items that chance seldom makes are seeds. A document that holds a seed is
aligned with the seed's item by the Smith-Waterman method over words, so that changed, missing and
added words lower the score a little instead of hiding the copy.

The items are the query set. They are taken in blocks of bounded size, and each block is looked up
in every document during one pass over the corpus.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import spare

BLOCK_ITEMS = 20_000
SEED_WORDS = 3
SEED_RATE = 1e-6  # a seed is rarer than this at any one place of the corpus, were words independent
MIN_WORDS = 8  # shorter items count only as whole, unchanged copies
SHORT_RATE = 1e-12  # and only if their words would meet more rarely than this at any one place
MIN_SCORE = 0.6
MATCH, MISMATCH, GAP = 2, -1, -1
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
ASCII_WORD = re.compile(r"\w+")
WORD = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+")
LEAKS = "array<struct<item_id: long, score: double>>"


def words_of(text: str | None) -> list[str]:
    """Words in lower case; in scripts that put no spaces between words, single characters."""
    text = (text or "").lower()
    return (ASCII_WORD if text.isascii() else WORD).findall(text)


def align(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment of ``item`` with each row of ``passages``, as a share of a full match.

    Words are numbers; those below 1 match nothing.
    """
    slope = -GAP * np.arange(passages.shape[1] + 1)
    above = np.zeros((len(passages), passages.shape[1] + 1), "i4")
    best = np.zeros(len(passages), "i4")
    for word in item:
        row = np.maximum(above + GAP, 0)
        same = (passages == word) & (word > 0)
        np.maximum(row[:, 1:], above[:, :-1] + np.where(same, MATCH, MISMATCH), out=row[:, 1:])
        above = np.maximum.accumulate(row + slope, axis=1) - slope
        np.maximum(best, above.max(axis=1), out=best)
    return best / (MATCH * max(len(item), 1))


class Seeds:
    """A block of items, numbered words and the places of its seeds."""

    def __init__(self, items: list[tuple[int, list[str]]], counts: Counter, total: int):
        self.word = {w: i for i, w in enumerate(sorted({w for _, ws in items for w in ws}), 1)}
        self.size = len(self.word) + 1
        self.items = [(key, np.array([self.word[w] for w in ws], "i8")) for key, ws in items]
        rate = np.array([1.0, *((counts.get(w, 0) + 1) / (total + 1) for w in self.word)])
        places = []
        self.short = np.array([len(ids) < MIN_WORDS for _, ids in self.items], bool)
        for n, (_, ids) in enumerate(self.items):
            if self.short[n] and np.prod(rate[ids]) > SHORT_RATE:
                continue
            chance = np.prod(np.lib.stride_tricks.sliding_window_view(rate[ids], SEED_WORDS), axis=1)
            rare = np.flatnonzero(chance <= max(SEED_RATE, np.quantile(chance, 0.25)))
            places += [(key, n, at) for key, at in zip(self.keys(ids)[rare].tolist(), rare.tolist())]
        places = np.array(sorted(places), "i8").reshape(-1, 3)
        self.key, self.item, self.at = places.T

    def keys(self, ids: np.ndarray) -> np.ndarray:
        """A number for each run of SEED_WORDS words; -1 where one of them is unknown."""
        runs = np.lib.stride_tricks.sliding_window_view(ids, SEED_WORDS)
        return np.where((runs > 0).all(axis=1), (runs[:, 0] * self.size + runs[:, 1]) * self.size + runs[:, 2], -1)

    def candidates(self, ids: np.ndarray):
        """(item, start) of the passages of ``ids`` where a seed puts an item."""
        if len(ids) < SEED_WORDS or not len(self.key):
            return set()
        keys = self.keys(ids)
        where = np.flatnonzero(keys >= 0)
        low = np.searchsorted(self.key, keys[where])
        n = np.searchsorted(self.key, keys[where], "right") - low
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        start = np.repeat(where, n) - self.at[entry]
        length = np.array([len(i) for _, i in self.items])[self.item[entry]]
        return set(zip(self.item[entry].tolist(), (start // length * length).tolist()))

    def leaks(self, texts: list[str | None], min_score: float) -> list[list[dict]]:
        wanted = defaultdict(list)
        for row, text in enumerate(texts):
            ids = np.array([self.word.get(w, 0) for w in words_of(text)], "i8")
            for n, start in self.candidates(ids):
                size = len(self.items[n][1])
                # the item may start anywhere in [start, start + size), and edits may lengthen it
                begin = max(0, start - size // 2)
                passage = ids[begin:max(0, start) + size * 5 // 2]
                common = np.isin(self.items[n][1], passage).mean()
                if common >= (1 if self.short[n] else min_score):
                    wanted[n].append((row, np.pad(passage, (0, 3 * size - len(passage)))))
        best: dict[tuple[int, int], float] = {}
        for n, found in wanted.items():
            for i in range(0, len(found), 4096):
                part = found[i:i + 4096]
                for (row, _), score in zip(part, align(self.items[n][1], np.stack([p for _, p in part])).tolist()):
                    if score >= (1 if self.short[n] else min_score):
                        best[row, n] = max(score, best.get((row, n), 0))
        out = [[] for _ in texts]
        for (row, n), score in sorted(best.items()):
            out[row].append({"item_id": self.items[n][0], "score": score})
        return out


def count_words(docs: DataFrame, known: frozenset[str], text: str) -> tuple[Counter, int]:
    """How often each of the ``known`` words stands in the corpus, and the number of all words."""
    def run(batches):
        counts, total = Counter(), 0
        for batch in batches:
            for value in batch.column(0).to_pylist():
                words = words_of(value)
                total += len(words)
                counts.update(filter(known.__contains__, words))
        yield pa.RecordBatch.from_pydict({"word": pa.array([None, *counts], pa.string()),
                                          "n": pa.array([total, *counts.values()], pa.int64())})

    rows = docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {r.word: r.n for r in rows}
    return Counter({w: n for w, n in found.items() if w is not None}), found.get(None, 0)


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "leaks",
               min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with ``out``: the benchmark items that the text holds, with their alignment scores.

    Items of fewer than MIN_WORDS words must stand there unchanged, and are never reported if their words
    are so common, or so few (below SEED_WORDS), that ordinary text repeats them by chance. Null items are left
    out. Null and empty texts hold nothing. Repeated items are reported each time.
    """
    docs = docs.drop(out).withColumn(out, F.array().cast(LEAKS))
    source = docs.select(text)  # words are counted here, not behind the search for earlier blocks
    items = benchmark.select("item_id", "text").where("text is not null")
    parts = -(-items.count() // BLOCK_ITEMS)
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        block = [(r.item_id, ws) for r in block if len(ws := words_of(r.text)) >= SEED_WORDS]
        if not block:
            continue
        known = frozenset(w for _, ws in block for w in ws)
        seeds = docs.sparkSession.sparkContext.broadcast(Seeds(block, *count_words(source, known, text)))

        def run(batches, seeds=seeds):
            for batch in batches:
                found = seeds.value.leaks(batch.column(text).to_pylist(), min_score)
                before = batch.column(out)
                merged = pa.array([a + b for a, b in zip(before.to_pylist(), found)], before.type)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], merged], batch.schema.names)

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; null texts hold none, and repeated rows all stay or all go."""
    leaks = spare(docs, "_leaks")
    return with_leaks(docs, benchmark, out=leaks).where(F.size(leaks) == 0).select([f"`{c}`" for c in docs.columns])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with the alignment's share of a full match."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.score")
