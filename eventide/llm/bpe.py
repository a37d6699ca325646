"""Byte-level BPE over a whole corpus, encoding every distinct word once.

Texts are cut into blocks. A block sends each of its distinct words once to the task that owns the
word's hash; that task encodes a word the first time it sees it and answers every block. The
answers meet the block's texts again, where ids are laid down in the order of the words. What
crosses the network is one compressed copy of the texts and the blocks' vocabularies, never a row
for each word of each text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
         r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
PIECES = regex.compile(SPLIT)
# A space that belongs to a longer run of white space: there, words can't be cut at each space.
IRREGULAR = re.compile(r"\s (?!\S)|[\x1c-\x1f]")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BLOCK_BYTES = 16 << 20
WORD_GROUPS = 1024
CACHED_WORDS = 2_000_000


def words_of(text: str) -> tuple[list[str], list[str]]:
    """``text`` as leading pieces, then words that each follow one space."""
    if IRREGULAR.search(text):
        return PIECES.findall(text), []
    head, *rest = text.split(" ")
    return [head], rest


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordEncoder:
    """Little-endian 32-bit ids of a word; remembers a bounded number of words."""

    def __init__(self, ranks: dict[bytes, int]):
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}

    def pieces(self, word: str) -> Iterable[str]:
        if word.removeprefix(" ").isalpha():  # letters are one piece, so the pattern isn't needed
            return (word,)
        return (found.group() for found in PIECES.finditer(word))

    def first(self, word: str) -> int:
        """The first id alone; doesn't remember the word."""
        return self._bpe._encode_single_piece(next(iter(self.pieces(word))))[0]

    def __call__(self, word: str) -> bytes:
        ids = self._known.get(word)
        if ids is None:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            found = [i for piece in self.pieces(word) for i in self._bpe._encode_single_piece(piece)]
            ids = self._known[word] = np.array(found, "<u4").tobytes()
        return ids


def pack_items(items: list[bytes]) -> bytes:
    """Byte strings as one compressed value."""
    sizes = np.fromiter(map(len, items), "<u4", len(items)).tobytes()
    return len(items).to_bytes(4, "little") + zlib.compress(sizes + b"".join(items), 1)


def unpack_items(packed: bytes) -> list[bytes]:
    n, body = int.from_bytes(packed[:4], "little"), zlib.decompress(packed[4:])
    ends = (np.cumsum(np.frombuffer(body, "<u4", n), dtype="i8") + 4 * n).tolist()
    return [body[a:b] for a, b in zip([4 * n, *ends], ends)]


def pack_rows(batch: pa.RecordBatch) -> bytes:
    """A record batch as compressed bytes, equal for equal rows."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def blocks(batches, column: str, most: int = BLOCK_BYTES):
    """Batches cut so that a block's texts stay near ``most`` bytes; one longer text is a block."""
    for batch in batches:
        sizes = np.cumsum([0 if x is None else x for x in
                           pa.compute.binary_length(batch.column(column)).to_pylist()] or [0])
        start = 0
        while start < batch.num_rows:
            base = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, base + most, "right")))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([c]) for c in batch.slice(start, end - start).columns], schema=batch.schema)
            start = end


def block_key(packed: bytes) -> bytes:
    return hashlib.blake2b(packed, digest_size=16).digest()


def grouped_words(texts: list[str | None]) -> dict[int, list[bytes]]:
    """The distinct words of ``texts`` by the group that encodes them, each group in one order."""
    words, later = set(), set()
    for value in texts:
        head, rest = words_of(value or "")
        words.update(head)
        later.update(rest)
    words.update(" " + w for w in later)
    groups = defaultdict(list)
    for word in words:
        raw = word.encode()
        groups[zlib.crc32(raw) % WORD_GROUPS].append(raw)
    return {group: sorted(members) for group, members in groups.items()}


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids",
           keep_text: bool = True) -> DataFrame:
    """``docs`` with ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    Nulls and empty texts have no ids. Repeated rows are encoded each, whatever their keys. Every
    other column is kept (the text only with ``keep_text``); one already named ``ids`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop(ids) if ids != text else docs
    shared = spark.sparkContext.broadcast(ranks)

    def vocabularies(batches):
        for block in blocks(batches, text):
            groups = grouped_words(block.column(text).to_pylist())
            key = block_key(pack_rows(block))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([key] * len(groups), pa.binary()),
                "word_group": pa.array(list(groups), pa.int32()),
                "words": pa.array([pack_items(g) for g in groups.values()], pa.binary())})

    def answers(batches):
        encoder = WordEncoder(shared.value)
        for batch in batches:
            found = [pack_items([encoder(w.decode()) for w in unpack_items(p)])
                     for p in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("word_group"), pa.array(found, pa.binary())],
                ["block", "word_group", "word_ids"])

    def packed(batches):
        for block in blocks(batches, text):
            rows = pack_rows(block)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block_key(rows)], pa.binary()),
                                              "rows": pa.array([rows], pa.binary())})

    def assemble(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        # Blocks that share a key hold the same texts, so one of them gives the words of all.
        tables = [unpack_rows(rows) for rows in texts.column("rows").to_pylist()]
        answered = dict(zip(vocabulary.column("word_group").to_pylist(), vocabulary.column("word_ids").to_pylist()))
        first, later = {}, {}
        for group, words in grouped_words(tables[0].column(text).to_pylist()).items():
            for word, found in zip(words, unpack_items(answered[group])):
                if word[:1] == b" ":
                    later[word[1:].decode()] = found
                else:
                    first[word.decode()] = found
        encoded = []
        for value in tables[0].column(text).to_pylist():
            head, rest = words_of(value or "")
            encoded.append(b"".join([*(later[w[1:]] if w[:1] == " " else first[w] for w in head),
                                     *map(later.__getitem__, rest)]))
        found = pa.array(encoded, pa.binary())
        return pa.concat_tables([t.append_column(ids, found).select(result.names) for t in tables])

    vocabulary = (docs.mapInArrow(vocabularies, "block binary, word_group int, words binary")
                  .repartition("word_group")
                  .mapInArrow(answers, "block binary, word_group int, word_ids binary"))
    out = docs.withColumn(ids, F.lit(b""))
    schema = (out if keep_text else out.drop(text)).schema
    from pyspark.sql.pandas.types import to_arrow_schema
    result = to_arrow_schema(schema)
    return (docs.mapInArrow(packed, "block binary, rows binary").groupBy("block")
            .cogroup(vocabulary.groupBy("block")).applyInArrow(assemble, schema))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with ``out``: the bytes that the ids stand for.

    The table of token bytes, as large as the rank file, is joined to the ids inside each task.
    Null ids decode to nothing; an id that the table lacks is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({i: t for t, i in ranks.items()})
    encoded = encoded.drop(out)

    def run(batches):
        token = shared.value.__getitem__
        for batch in batches:
            found = [b"".join(map(token, np.frombuffer(v or b"", "<u4").tolist()))
                     for v in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())],
                                             [*batch.schema.names, out])

    return encoded.mapInArrow(run, encoded.withColumn(out, F.lit(b"")).schema)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the ids decoded again."""
    encoded = encode(docs.select("doc_id", "text"), ranks, keep_text=False)
    return decode(encoded, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual ranks of the folder TOKENIZER_DIR."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
