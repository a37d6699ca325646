"""Log probability of whole texts under a language model of the corpus itself.

A word is predicted in two steps. Its first subword falls into one of 128 classes, which a causal
self-attention model predicts from the words before. Which word it is, given the class, follows from
how often the corpus has the word; for new words, from how they are spelled.

New words are spelled by a second such model, over subwords. Counts cover all words of all training
texts. Attention learns from all of them too, cut into windows, and from every distinct word: each
task trains on its share, and the means of all tasks' weights are the next round's start.
"""

from __future__ import annotations

import os
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from eventide.llm import attention, bpe
from eventide.session import run_dir

ROUNDS = 1
LEAST_STEPS = 150
WINDOW = 2 * attention.SPAN
BATCH = 128
SPELLED = 8  # subwords in a window of a word
CACHED_KINDS = 1 << 20
SCORED_BYTES = 4 << 20  # of texts at a time, as each word takes some hundred bytes meanwhile
NEW = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def block_of(block: pa.RecordBatch) -> tuple[int, bytes]:
    rows = bpe.pack_rows(block)
    return int.from_bytes(bpe.block_key(rows)[:8], "little", signed=True), rows


def vocabularies(docs: DataFrame) -> DataFrame:
    """(block, word, n) for each distinct word of a block of texts; n counts training texts only."""
    def run(batches):
        for block in bpe.blocks(batches, "_text"):
            counts: Counter[bytes] = Counter()
            other: set[bytes] = set()
            for text, train in zip(block.column("_text").to_pylist(), block.column("_train").to_pylist()):
                (counts if train else other).update(words_of(text))
            counts.update(dict.fromkeys(other, 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), block_of(block)[0])), pa.array(list(counts), pa.binary()),
                 pa.array(np.fromiter(counts.values(), "i8", len(counts)))], ["block", "word", "n"])

    return docs.mapInArrow(run, "block long, word binary, n long")


def ranked(weights: np.ndarray) -> np.ndarray:
    """A class for each subword: its own for the heaviest, and 1 for all others."""
    top = np.argsort(-weights, kind="stable")[:attention.CLASSES - 2]
    classes = np.full(len(weights), 1)
    classes[top] = np.arange(2, len(top) + 2)
    return classes


def shares(classes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log share of each subword in its class."""
    weights = np.where(classes == 1, weights + 1.0, 1.0)
    return np.where(classes == 1, np.log(weights / max(weights[classes == 1].sum(), 1)), 0.0)


class Pieces:
    """How words are made of subwords.

    ``stats`` has for each subword id how many training words begin with it, how many distinct ones
    do, and how often distinct ones have it further on. ``speller`` predicts a word's next subword.
    """

    def __init__(self, stats: np.ndarray):
        tokens, kinds, later = stats.T
        self.classes, self.inside = ranked(tokens), ranked(kinds + later)
        self.tokens, self.kinds = (np.bincount(self.classes, x, attention.CLASSES) for x in (tokens, kinds))
        self.first, self.rest = shares(self.classes, kinds), shares(self.inside, later)
        self.used = np.bincount(self.inside, kinds + later, attention.CLASSES)
        self.used[0] = kinds.sum()
        self.speller = attention.initial(self.used)

    def price(self, n: np.ndarray, ids: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and its log probability in the class; a word's ids begin at ``start``."""
        order, sizes = np.arange(len(n)), np.diff(start, append=len(ids))
        place, begin = np.arange(len(ids)) + np.repeat(order, sizes), start + order
        line = np.zeros(len(ids) + len(n), "i8")  # each word's subwords, then class 0
        line[place] = self.inside[ids]
        made = attention.log_probabilities(self.speller, line, np.repeat(begin, sizes + 1)).astype("f8")
        made[place] += self.rest[ids]
        made[begin] = self.first[ids[start]]
        kind = self.classes[ids[start]]
        with np.errstate(divide="ignore"):
            seen = np.log(n)
        return kind, (np.logaddexp(seen, np.log(self.kinds[kind] + 1) + np.add.reduceat(made, begin))
                      - np.log(self.tokens[kind] + self.kinds[kind] + 1))


def with_pieces(counts: DataFrame, ranks) -> DataFrame:
    """(word, n, pieces) with every distinct word's subword ids."""
    def run(batches):
        encoder = bpe.WordEncoder(ranks.value)
        for batch in batches:
            found = [encoder(" " + w.decode()) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], ["word", "n", "pieces"])

    return counts.mapInArrow(run, "word binary, n long, pieces binary")


def flat(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of words, and where each word's begin."""
    ids = np.frombuffer(b"".join(pieces.to_pylist()), "<u4").astype("i8")
    return ids, np.cumsum([0, *pa.compute.binary_length(pieces).to_numpy(zero_copy_only=False)[:-1] // 4])


def piece_stats(words: DataFrame, size: int) -> np.ndarray:
    """The statistics that Pieces takes, from all training words; at most ``size`` rows reach the driver."""
    def run(batches):
        stats = np.zeros((3, size), "i8")
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, start = flat(batch.column("pieces"))
            n = batch.column("n").to_numpy()
            known = np.repeat(n > 0, np.diff(start, append=len(ids)))
            stats[0] += np.bincount(ids[start], n, size).astype("i8")
            stats[1] += np.bincount(ids[start], n > 0, size).astype("i8")
            known[start] = False
            stats[2] += np.bincount(ids[known], minlength=size)
        used = np.flatnonzero(stats.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, stats[:, used])], ["id", "a", "b", "c"])

    rows = words.mapInArrow(run, "id long, a long, b long, c long").groupBy("id").agg(*[F.sum(c).alias(c) for c in "abc"])
    out = np.zeros((size, 3), "i8")
    for r in rows.collect():
        out[r.id] = r.a, r.b, r.c
    return out


def windows(stream: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Windows that together hold every class of a stream of sequences once, each after the class before it.

    Each sequence ends with class 0, which also stands before the first one. Windows don't go on
    into the next sequence; -1 fills them up.
    """
    n, end = -(-sizes // width), np.cumsum(sizes)
    begin = np.repeat(end - sizes - (np.cumsum(n) - n) * width, n) + np.arange(n.sum()) * width
    at = begin[:, None] + np.arange(width + 1)
    return np.where(at <= np.repeat(end, n)[:, None], np.append(0, stream)[np.minimum(at, len(stream))], -1).astype("i2")


def mixed(parts, size: int, rng: np.random.Generator):
    """All rows of ``parts``, mixed with later ones, in tables of ``size`` rows or more if there are as many."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part)
        if n >= 2 * size:
            table = rng.permutation(np.concatenate(held))
            yield table[size:]
            held, n = [table[:size]], size
    if n:
        yield np.concatenate(held)


def train(rows: DataFrame, lines, model: dict[str, np.ndarray], width: int) -> dict[str, np.ndarray]:
    """``model`` after ROUNDS rounds over all ``rows``, which ``lines`` turns into streams of classes and their sizes."""
    for _ in range(ROUNDS):
        def run(batches, begin=model):
            size, total = BATCH * WINDOW // width, 0
            trainer, rng = attention.Trainer({n: v.copy() for n, v in begin.items()}), np.random.default_rng(1)
            for table in mixed((windows(*line, width) for line in lines(batches)), LEAST_STEPS * size, rng):
                total += len(table)
                steps = -(-len(table) // size)
                for _ in range(max(1, -(-(LEAST_STEPS - trainer.steps) // steps))):
                    for some in np.array_split(rng.permutation(len(table)), steps):
                        trainer.step(np.maximum(table[some, :-1], 0), table[some, 1:])
            if total:
                values = attention.flatten(trainer.model).astype("f8") * total
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values),
                                                  pa.array(np.full(len(values), total))], ["at", "value", "n"])

        means = (rows.mapInArrow(run, "at long, value double, n long").groupBy("at")
                 .agg((F.sum("value") / F.sum("n")).alias("mean")).orderBy("at").collect())
        if means:
            model = attention.unflatten(np.array([r["mean"] for r in means]))
    return model


def train_speller(words: DataFrame, pieces: Pieces) -> dict[str, np.ndarray]:
    """Learns how the distinct training words continue, from all their subwords."""
    def lines(batches):
        for batch in batches:
            if batch.num_rows:
                ids, start = flat(batch.column("pieces"))
                end = np.append(start[1:], len(ids))
                yield np.insert(pieces.inside[ids], end, 0), end - start + 1

    return train(words.where("n > 0").select("pieces"), lines, pieces.speller, SPELLED)


class Kinds(dict):
    """Class of each word, by its first subword; remembers a bounded number of words."""

    def __init__(self, ranks: dict[bytes, int], classes: np.ndarray):
        super().__init__()
        self._first, self._classes = bpe.WordEncoder(ranks).first, classes.tolist()

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_KINDS:
            self.clear()
        kind = self[word] = self._classes[self._first(" " + word.decode())]
        return kind


def train_context(docs: DataFrame, ranks, pieces: Pieces, texts: int) -> dict[str, np.ndarray]:
    """Learns how words follow each other, from all words of the training texts."""
    def lines(batches):
        kind = Kinds(ranks.value, pieces.classes).__getitem__
        for text in chain.from_iterable(b.column(0).to_pylist() for b in batches):
            line = np.fromiter(chain(map(kind, words_of(text)), (0,)), "i2")
            yield line, np.array([len(line)])

    used = pieces.tokens.copy()
    used[0] = texts
    return train(docs.where("_train").select("_text"), lines, attention.initial(used), WINDOW)


def with_scores(docs: DataFrame, learn_from: Column, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` with log10 probabilities of the texts instead of ``text``.

    Tokens are the words of a text in lower case, and one end. ``score`` is the model's; ``base_score``
    counts words alone, with add-one smoothing. ``n_tokens`` and ``n_known`` count the text's tokens
    and those that training texts have, ``train_tokens`` all of these. Only rows where ``learn_from``
    holds are learnt from. Null and empty texts have just an end. Every row stays, and columns
    already named like the new ones are replaced.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model")
    names = [c for c in docs.columns if c not in (*NEW, text)]
    kept = [F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(names)]  # so that no name clashes with a helper column
    docs = docs.select(*kept, F.col(text).alias("_text"), F.coalesce(learn_from, F.lit(False)).alias("_train"))
    shared = spark.sparkContext.broadcast(ranks)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vocabulary = stored(vocabularies(docs), "vocabulary")
    words = stored(with_pieces(vocabulary.groupBy("word").agg(F.sum("n").alias("n")), shared), "words")
    texts = docs.where("_train").count()
    total = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    tokens, kinds = total.n + texts, total.kinds + (texts > 0)
    pieces = Pieces(piece_stats(words, max(ranks.values()) + 1))
    pieces.speller = train_speller(words, pieces)
    model = train_context(docs, shared, pieces, texts)

    def price(batches):
        for batch in batches:
            if batch.num_rows:
                kind, inner = pieces.price(batch.column("n").to_numpy(), *flat(batch.column("pieces")))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(kind.astype("i4")), pa.array(inner)],
                                                 ["word", "n", "kind", "inner"])

    def packed(batches):
        for block in bpe.blocks(batches, "_text"):
            key, rows = block_of(block)
            yield pa.RecordBatch.from_pydict({"block": pa.array([key]), "rows": pa.array([rows], pa.binary())})

    result = docs.drop("_text", "_train")
    for name, kind in NEW.items():
        result = result.withColumn(name, F.lit(0).cast(kind))
    schema = to_arrow_schema(result.schema)

    def score(held: pa.Table, known: pa.Table) -> pa.Table:
        place = dict(zip(known.column("word").to_pylist(), range(known.num_rows)))
        n, kind, inner = (np.append(known.column(c).to_numpy(), end) for c, end in (("n", texts), ("kind", 0), ("inner", 0.0)))
        base = np.log10((n + 1) / (tokens + kinds + 1))
        out = []
        packs = chain.from_iterable(bpe.unpack_rows(rows.as_py()).to_batches() for rows in held.column("rows"))
        for part in bpe.blocks(packs, "_text", SCORED_BYTES):
            table = pa.Table.from_batches([part])
            lines = [np.fromiter(chain(map(place.__getitem__, words_of(t)), (-1,)), "i4") for t in table.column("_text").to_pylist()]
            sizes = np.array(list(map(len, lines)))
            ids, first = np.concatenate(lines), np.cumsum(sizes) - sizes
            each = attention.log_probabilities(model, kind[ids], np.repeat(first, sizes)) + inner[ids]
            sums = [sizes, np.add.reduceat((n[ids] > 0).astype("i8"), first), np.full(len(sizes), tokens),
                    np.add.reduceat(base[ids], first), np.add.reduceat(each.astype("f8"), first) / np.log(10)]
            out.append(pa.Table.from_arrays([*table.drop_columns(["_text", "_train"]).columns, *map(pa.array, sums)], schema.names).cast(schema))
        return pa.concat_tables(out) if out else schema.empty_table()

    priced = vocabulary.select("block", "word").join(words.mapInArrow(price, "word binary, n long, kind int, inner double"), "word")
    scored = docs.mapInArrow(packed, "block long, rows binary").groupBy("block").cogroup(priced.groupBy("block"))
    return scored.applyInArrow(score, result.schema).toDF(*names, *NEW)


def held_out(key: Column) -> Column:
    """A seventh of the keys, whose texts are never learnt from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 7 == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from those that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return with_scores(docs, ~F.col("held_out"), bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)))
