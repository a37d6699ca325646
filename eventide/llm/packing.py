"""Packs tokenized documents into training sequences of one length, nearly all whole and without padding.

What a document holds beyond full sequences is its tail. A linear program over the histogram of tail
lengths (:mod:`eventide.llm.cutting_stock`) says which mixes of lengths fill sequences; tails are ranked
within their length class, and the rank decides the sequence. Classes are a few tokens wide, so a
sequence may lack some. These gaps, and sequences of their own, take the tails that are left over, cut
where a gap ends. What remains last is split into sequences whose lengths are powers of two, which need no
padding.

Only the histogram, the patterns and at most ``STEPS`` sums reach the driver.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bpe import SPLIT, blocks, load_ranks, words_of
from eventide.llm.cutting_stock import patterns
from eventide.operators.scans import running_count, running_sum
from eventide.session import run_dir, stored

RANKS_FILE = "byte_bpe_50k.tiktoken"
END = 1  # id after each document
ROOM = 2048
CLASS = 8  # tokens
STEPS = 1000
BLOCK_BYTES = 4 << 20
CACHED_WORDS = 1_000_000


class Words(dict):
    """Little-endian 32-bit ids of words that follow ``before``, encoded when first asked for."""

    def __init__(self, bpe: tiktoken.Encoding, before: str):
        super().__init__()
        self._bpe, self._before = bpe, before

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("I", self._bpe.encode_ordinary(self._before + word)).tobytes()
        return ids


class TextEncoder:
    """Ids of a text; each word is encoded once while it is remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._first, self._later = Words(bpe, ""), Words(bpe, " ")

    def __call__(self, text: str) -> bytes:
        for known in (self._first, self._later):
            if len(known) > CACHED_WORDS:
                known.clear()
        head, rest = words_of(text)
        return b"".join([*map(self._first.__getitem__, head), *map(self._later.__getitem__, rest)])


def segments(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", room: int = ROOM, end: int = END) -> DataFrame:
    """Each document's ids and the end id, cut every ``room`` tokens: row, doc_tokens, start, ids.

    ``row`` holds the columns of ``docs`` but the text. Null and empty texts have the end id only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    carried = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"))
    last = np.array([end], "<u4").tobytes()

    def run(batches):
        encoder = TextEncoder(shared.value)
        for block in blocks(batches, "text", BLOCK_BYTES):
            owner, tokens, starts, ids = [], [], [], []
            for i, value in enumerate(block.column("text").to_pylist()):
                found = encoder(value or "") + last
                for start in range(0, len(found), 4 * room):
                    owner.append(i)
                    tokens.append(len(found) // 4)
                    starts.append(start // 4)
                    ids.append(found[start:start + 4 * room])
            yield pa.RecordBatch.from_arrays(
                [block.column("row").take(pa.array(owner, pa.int64())), pa.array(tokens, pa.int64()),
                 pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["row", "doc_tokens", "start", "ids"])

    schema = carried.select("row", F.lit(0).cast("long").alias("doc_tokens"), F.lit(0).cast("long").alias("start"),
                            F.lit(b"").alias("ids")).schema
    return carried.mapInArrow(run, schema)


def shares(tails: DataFrame, room: int) -> tuple[DataFrame, int]:
    """Ranges of ranks per length class and the sequences that they fill, and the number of sequences."""
    counts = sorted(tails.groupBy("class").count().collect())
    classes, demand = np.array([c for c, _ in counts], "i8"), np.array([n for _, n in counts], "i8")
    used, copies = patterns(classes, demand, room // CLASS)
    rows, total, taken = [], 0, np.zeros(len(classes), "i8")
    for pattern, n in zip(used, copies.tolist()):
        for i in np.flatnonzero(pattern).tolist() if n else []:
            share = int(pattern[i])
            rows.append((int(classes[i]), int(taken[i]), int(taken[i]) + n * share, share, total))
            taken[i] += n * share
        total += n
    return tails.sparkSession.createDataFrame(rows, "class long, first long, until long, share long, base long"), total


def whole_sequences(filled: DataFrame, loose: int, total: int, room: int) -> int:
    """How many of the sequences (sequence, used) to keep so that what is left over can fill all their gaps."""
    step = total // STEPS + 1
    sums = dict((r[0], (r[1], r[2])) for r in filled.groupBy(F.floor(F.col("sequence") / step))
                .agg(F.sum("used"), F.count(F.lit(1))).collect())
    kept = sorted(sums)
    gaps = sum(room * n - used for used, n in sums.values())
    while kept and gaps > loose:
        used, n = sums[kept.pop()]
        gaps -= room * n - used
        loose += used
    return (kept[-1] + 1) * step if kept else 0


def spread(spans: DataFrame, room: int) -> DataFrame:
    """One row for every stretch of ``room`` positions that a span (at, length) touches."""
    last = F.floor((F.col("at") + F.col("length") - 1) / room)
    return spans.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("at") / room), last)))


def cut_into(loose: DataFrame, gaps: DataFrame, room: int) -> DataFrame:
    """Lay ``loose`` (id, at, length) over ``gaps`` (sequence, used, at, length): one row for each common part."""
    a, b = spread(loose, room).alias("a"), spread(gaps, room).alias("b")
    begin = F.greatest("a.at", "b.at")
    end = F.least(F.col("a.at") + F.col("a.length"), F.col("b.at") + F.col("b.length"))
    # Parts that touch several stretches are taken in the first.
    return (a.join(b, F.col("a.stretch") == F.col("b.stretch"))
            .filter((begin < end) & (F.floor(begin / room) == F.col("a.stretch")))
            .select("id", (begin - F.col("a.at")).alias("skip"), (end - begin).alias("length"), "sequence",
                    (F.col("used") + begin - F.col("b.at")).alias("offset")))


def layout(tails: DataFrame, folder: str, room: int = ROOM) -> tuple[DataFrame, int]:
    """Where tails (id, length) go: id, skip, length, sequence, offset; and the first free sequence number."""
    spark = tails.sparkSession
    classed = tails.withColumn("class", F.ceil(F.col("length") / CLASS))
    ranges, total = shares(classed, room)
    ranked = running_count(classed, ["class"], "id", "rank").alias("t")
    # A few ranges for each of the room / CLASS classes, whatever the number of tails.
    mine = ((F.col("t.class") == F.col("r.class")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until")))
    sequence = F.col("base") + F.floor((F.col("rank") - F.col("first")) / F.col("share"))
    placed = stored(ranked.join(F.broadcast(ranges.alias("r")), mine, "left")
                    .select("id", "length", sequence.cast("long").alias("sequence")), f"{folder}/placed")
    filled = stored(placed.filter("sequence IS NOT NULL").groupBy("sequence").agg(F.sum("length").alias("used")),
                    f"{folder}/filled")
    left = placed.filter("sequence IS NULL").agg(F.sum("length")).first()[0] or 0
    keep = whole_sequences(filled, left, total, room)
    in_order = Window.partitionBy("sequence").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    whole = (placed.filter(F.col("sequence") < keep)
             .select("id", F.lit(0).cast("long").alias("skip"), "length", "sequence",
                     F.coalesce(F.sum("length").over(in_order), F.lit(0)).alias("offset")))
    loose = stored(running_sum(placed.filter(F.col("sequence").isNull() | (F.col("sequence") >= keep))
                               .select("id", "length"), [], "id", "length", "at"), f"{folder}/loose")
    open_ = filled.filter((F.col("sequence") < keep) & (F.col("used") < room)).withColumn("length", room - F.col("used"))
    gaps = stored(running_sum(open_, [], "sequence", "length", "at"), f"{folder}/gaps")
    free = gaps.agg(F.sum("length")).first()[0] or 0
    rest = (loose.agg(F.sum("length")).first()[0] or 0) - free
    full = rest // room
    own = spark.range(full).select((F.col("id") + keep).alias("sequence"), F.lit(0).cast("long").alias("used"),
                                   (F.col("id") * room + free).alias("at"), F.lit(room).cast("long").alias("length"))
    ends, at = [], free + full * room
    for bit in range(room.bit_length() - 1, -1, -1):
        if (rest - full * room) >> bit & 1:
            ends.append((keep + full + len(ends), 0, at, 1 << bit))
            at += 1 << bit
    gaps = (gaps.select("sequence", "used", "at", "length").unionByName(own)
            .unionByName(spark.createDataFrame(ends, "sequence long, used long, at long, length long")))
    return whole.unionByName(cut_into(loose, gaps, room)), keep + full + len(ends)


def pack(docs: DataFrame, ranks: dict[bytes, int], folder: str, text: str = "text", room: int = ROOM, end: int = END) -> DataFrame:
    """Documents as pieces of sequences: row, doc_tokens, start, length, ids, sequence_id, offset.

    ``row`` holds the document's columns but its text, so no name can clash. Every id of a document and its
    end id lies in one piece; repeated rows are packed each, and an empty table has no pieces. ``ids`` are
    little-endian unsigned 32-bit integers. Sequence numbers tell sequences apart and may leave numbers out.
    Steps are stored in the new folder ``folder``. ``room`` is a power of two.
    """
    parts = stored(segments(docs, ranks, text, room, end).withColumn("length", F.length("ids") / 4)
                   .withColumn("length", F.col("length").cast("long")).withColumn("id", F.monotonically_increasing_id()),
                   f"{folder}/segments")
    tails = parts.filter(F.col("length") < room)
    places, first = layout(tails.select("id", "length"), folder, room)
    columns = ["row", "doc_tokens", "start", "length", "ids", "sequence_id", "offset"]
    full = (parts.filter(F.col("length") == room)
            .withColumns({"sequence_id": F.col("id") + first, "offset": F.lit(0).cast("long")}))
    cut = (tails.drop("length").join(places, "id")
           .withColumns({"start": F.col("start") + F.col("skip"), "sequence_id": F.col("sequence"),
                         "ids": F.substring("ids", F.col("skip").cast("int") * 4 + 1, F.col("length").cast("int") * 4)}))
    return full.select(*columns).unionByName(cut.select(*columns))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, by the rank file of the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    pieces = pack(docs, ranks, run_dir(spark, "packed_documents"))
    return pieces.select("row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
