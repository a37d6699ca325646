"""Windows of fixed length that occur more than once in a corpus, found without listing all windows.

Every window has an anchor, the first of its k-item runs with the least hash. Equal windows have
equal anchors, so only windows whose anchor's hash occurs twice need a closer look. Neighbouring
windows with one anchor form a path, which is stored as a single row: its place, its length and a
hash of all its items. Paths that occur whole elsewhere are settled by that hash. Where paths of one
anchor differ, one copy of each is sent with its items to the task of that anchor. There their suffixes are
sorted (see ``suffixes``), or their windows by hashes, and what is found equal is compared item by item.
Anchors with more different paths than one task should hold have their windows compared by hash in a join.

All grouping is by partial aggregation and plain joins, so a passage that a third of all documents
share is one row from each task, and its copies can be split over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import spare
from eventide.session import run_dir

BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype="u8")
GROUP_PATHS = 10_000
COMPARED = 1 << 14  # windows compared at a time
BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 20
PLACE = ["doc_id", "text_key", "start"]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


class Hashes:
    """Polynomial hashes modulo 2^64 of all runs of a sequence, from its prefix hashes."""

    _powers = _inverse = np.ones(1, "u8")

    def __init__(self, values: np.ndarray):
        values = BYTE_VALUES[values] if values.dtype == np.uint8 else values
        n = len(values) + 1
        self.prefix = np.zeros(n, "u8")
        np.cumsum(values * self.powers(n)[:-1], out=self.prefix[1:])

    @staticmethod
    def powers(n: int) -> np.ndarray:
        """The first ``n`` powers of the base."""
        if len(Hashes._powers) < n:
            size = max(2 * n, 1 << 16)
            for name, base in (("_powers", BASE), ("_inverse", pow(BASE, -1, 1 << 64))):
                table = np.full(size, base, "u8")
                table[0] = 1
                setattr(Hashes, name, np.multiply.accumulate(table))
        return Hashes._powers[:n]

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.prefix[end] - self.prefix[start]) * self._inverse[start])

    def windows(self, length: int) -> np.ndarray:
        n = max(0, len(self.prefix) - length)
        return _mix((self.prefix[length:] - self.prefix[:n]) * self._inverse[:n])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    table = np.full(-(-len(values) // width) * width, np.iinfo("u8").max, "u8")
    table[:len(values)] = values
    ahead = np.minimum.accumulate(table.reshape(-1, width), axis=1).ravel()
    behind = np.minimum.accumulate(table.reshape(-1, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def paths(values: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor hash and path hash of the paths of a sequence."""
    out = []
    for begin in range(0, max(0, len(values) - length + 1), CHUNK):
        hashes = Hashes(values[begin:begin + CHUNK + length - 1])
        runs = hashes.windows(anchor)
        place = np.arange(len(runs), dtype="u8")
        low = np.uint64((1 << 22) - 1)
        at = (_least(runs & ~low | place, length - anchor + 1) & low).astype("i8")
        start = np.flatnonzero(np.diff(at, prepend=-1))
        n = np.diff(start, append=len(at))
        out.append((start + begin, n, runs[at[start]], hashes.runs(start, start + n + length - 1) + n.astype("u8")))
    return tuple(map(np.concatenate, zip(*out))) if out else (np.zeros(0, "i8"),) * 2 + (np.zeros(0, "u8"),) * 2


def repeated_starts(items: np.ndarray, starts: np.ndarray, length: int, later_only: bool) -> np.ndarray:
    """Which of the windows at ``starts`` equal another one of them, or with ``later_only`` an earlier one."""
    hashes = Hashes(items).runs(starts, starts + length)
    order = np.argsort(hashes, kind="stable")
    pairs = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    windows = np.lib.stride_tricks.sliding_window_view(items, length) if len(pairs) else None
    found = np.zeros(len(starts), bool)
    for begin in range(0, len(pairs), COMPARED):
        some = pairs[begin:begin + COMPARED]
        one, two = order[some], order[some + 1]
        same = (windows[starts[one]] == windows[starts[two]]).all(axis=1)
        found[two[same]] = True
        if not later_only:
            found[one[same]] = True
    return found


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_key``, which tells rows without or with a repeated doc_id apart."""
    return docs.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))


def same_document(other: DataFrame, docs: DataFrame):
    return docs.doc_id.eqNullSafe(other.doc_id) & (docs.text_key == other.text_key)


def repeated(docs: DataFrame, items: Callable[[bytes], np.ndarray], length: int, anchor: int, later_only: bool,
             group_paths: int = GROUP_PATHS, compare: Callable[..., np.ndarray] | None = None) -> DataFrame:
    """Runs (doc_id, text_key, start, n) of ``n`` window starts whose window occurs elsewhere too.

    ``items`` turns a text's UTF-8 bytes into one unsigned number per item, of 8 or 64 bits. With
    ``later_only`` the first occurrence, by doc_id and then by place, is left out. A repeated row counts as
    elsewhere, but not as earlier. Up to ``group_paths`` different paths of an anchor are compared in one task,
    by ``compare`` if given (see ``suffixes.repeated_windows``), otherwise by sorting their windows.
    """
    folder = run_dir(docs.sparkSession, "repeats")
    docs = keyed(docs.select("doc_id", "text"))
    columns = "anchor long, path long, doc_id long, text_key long, start long, n int"

    def find(batches):
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                got = paths(items((text or "").encode()), length, anchor)
                rows.append(np.full(len(got[0]), row))
                found.append(got)
            if not found:
                continue
            row = pa.array(np.concatenate(rows))
            start, n, key, path = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view("i8")), pa.array(path.view("i8")), batch.column("doc_id").take(row),
                 batch.column("text_key").take(row), pa.array(start), pa.array(n.astype("i4"))],
                ["anchor", "path", *PLACE, "n"])

    every = docs.mapInArrow(find, columns)
    anchors = stored(every.groupBy("anchor").count().where("count > 1").select("anchor"), folder, "anchors")
    near = stored(every.join(anchors, "anchor", "left_semi"), folder, "paths")
    place = F.struct(*PLACE)
    distinct = stored(near.groupBy("anchor", "path").agg(F.count("*").alias("copies"), F.min(place).alias("first"),
                                                         F.max("n").alias("n")), folder, "distinct")
    again = near.join(distinct.where("copies > 1").select("anchor", "path", "first"), ["anchor", "path"])
    whole = (again.where(place > F.col("first")) if later_only else again).select(*PLACE, "n")

    forks = stored(distinct.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1"), folder, "forks")
    listed = (distinct.join(forks, "anchor").groupBy("first.doc_id", "first.text_key")
              .agg(F.collect_list(F.struct("first.start", "n", "anchor", (F.col("paths") > group_paths).alias("hot"))).alias("paths")))

    def cut(batches):
        for batch in batches:
            for text, doc, text_key, some in zip(*(batch.column(c).to_pylist() for c in ("text", "doc_id", "text_key", "paths"))):
                whole = items(text.encode())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p["anchor"] for p in some], pa.int64()), pa.array([p["hot"] for p in some]),
                     pa.array([doc] * len(some), pa.int64()), pa.array([text_key] * len(some)),
                     pa.array([p["start"] for p in some], pa.int64()), pa.array([p["n"] for p in some], pa.int32()),
                     pa.array([whole[p["start"]:p["start"] + p["n"] + length - 1].tobytes() for p in some], pa.binary())],
                    ["anchor", "hot", *PLACE, "n", "items"])

    forked = stored(docs.join(listed, same_document(listed, docs)).select(docs.doc_id, docs.text_key, "text", "paths")
                    .dropDuplicates(["doc_id", "text_key"])
                    .mapInArrow(cut, "anchor long, hot boolean, doc_id long, text_key long, start long, n int, items binary"),
                    folder, "forked")
    kind = items(b"").dtype

    def settle(table: pa.Table) -> pa.RecordBatch:
        n = table.column("n").to_numpy().astype("i8")
        size = n + length - 1
        path = np.repeat(np.arange(len(n)), n)
        inside = np.arange(len(path)) - np.repeat(np.cumsum(n) - n, n)
        joined = np.frombuffer(b"".join(table.column("items").to_pylist()), kind)
        begin = np.cumsum(size) - size
        if compare:
            found = compare(joined, begin, n, table.column("anchor").to_numpy().view("u8"), length, anchor)
        else:
            found = repeated_starts(joined, begin[path] + inside, length, later_only)
        first = np.flatnonzero(found & ((inside == 0) | ~np.concatenate([[False], found[:-1]])))
        last = np.flatnonzero(found & ((inside == n[path] - 1) | ~np.concatenate([found[1:], [False]])))
        rows = table.select(PLACE).take(pa.array(path[first])).combine_chunks()
        start = rows.column("start").to_numpy() + inside[first]
        return pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id").combine_chunks(), "text_key": rows.column("text_key").combine_chunks(),
                                           "start": pa.array(start, pa.int64()), "n": pa.array((last - first + 1).astype("i4"))})

    def settle_anchors(batches):
        held = None  # the paths of an anchor may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            anchors = table.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            held = table.slice(whole)
            if whole:
                yield settle(table.slice(0, whole))
        if held:
            yield settle(held)

    windows = "doc_id long, text_key long, start long, n int"
    usual = (forked.where("not hot").drop("hot").repartition("anchor").sortWithinPartitions("anchor", *PLACE)
             .mapInArrow(settle_anchors, windows))

    def split(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                n = part.column("n").to_numpy().astype("i8")
                hashes = [Hashes(np.frombuffer(i, kind)).windows(length) for i in part.column("items").to_pylist()]
                row = pa.array(np.repeat(np.arange(len(n)), n))
                start = np.repeat(part.column("start").to_numpy(), n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("anchor").take(row), pa.array(np.concatenate(hashes).view("i8")), part.column("doc_id").take(row),
                     part.column("text_key").take(row), pa.array(start), pa.array(np.ones(len(start), "i4"))],
                    ["anchor", "path", *PLACE, "n"])

    single = forked.where("hot").mapInArrow(split, columns)
    common = single.groupBy("anchor", "path").agg(F.count("*").alias("rows"), F.min(place).alias("first")).where("rows > 1")
    single = single.join(common, ["anchor", "path"])
    single = single.where(place > F.col("first")) if later_only else single
    return stored(whole.union(usual).union(single.select(*PLACE, "n")), folder, "repeated")


def with_runs(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with one more column, the (start, n) of each document's repeated windows; null if none."""
    doc, key, runs = (spare(docs, name) for name in ("_doc", "_key", "_runs"))
    listed = (found.groupBy(F.col("doc_id").alias(doc), F.col("text_key").alias(key))
              .agg(F.collect_set(F.struct("start", "n")).alias(runs)))
    here = F.xxhash64(F.coalesce("text", F.lit("")))
    return (docs.join(listed, F.col("doc_id").eqNullSafe(F.col(doc)) & (here == F.col(key)), "left")
            .select(*[F.col(f"`{c}`") for c in docs.columns], runs))


def covered(runs: list[dict] | None, length: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in one of the repeated windows."""
    change = np.zeros(size + 1, "i4")
    for run in runs or ():
        change[run["start"]] += 1
        change[run["start"] + run["n"] + length - 1] -= 1
    return np.cumsum(change[:-1]) > 0
