"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Vectors are sorted by label and along a Hilbert curve and cut into blocks, one Parquet row each. A block's
zone map holds the least and greatest value of every dimension. For an anchor, interval arithmetic over it
bounds all scores of the block, so the anchor visits only blocks that can hold a score within its windows.
A first visit to its own block, where its neighbours on the curve lie, gives the bound for its positives.

Scores are inner products of whole numbers and exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventide.session import stored

BITS = 4             # levels of the curve in each dimension
BLOCK_VALUES = 1 << 16  # vector components in a block, and dimensions in a group of zone maps
PACK_ANCHORS = 512   # anchors that a task compares with a block at once
OPEN = (1 << 63) - 1

LONG, LONGS = T.LongType(), T.ArrayType(T.LongType())


def record(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


BLOCK = record(block=LONG, label=T.IntegerType(), ids=LONGS, vectors=LONGS, anchors=T.ArrayType(T.BooleanType()),
               low=LONGS, high=LONGS)
SEARCH = record(anchor=LONG, label=T.IntegerType(), vector=LONGS, low=LONGS, high=LONGS)
VISIT = record(block=LONG, pack=T.ArrayType(SEARCH))
HIT = record(anchor=LONG, slot=T.IntegerType(), id=LONG, score=LONG)


def whole(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, as doubles; null if the vector or a component isn't usable."""
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Where points (rows of whole numbers below ``2**bits``) lie on the Hilbert curve, as equally long bytes."""
    x = points.T.astype("u4").copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations of the finer levels
        low = q - 1
        for axis in x:
            turned = (axis & q) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low).astype("u4")
            x[0] ^= np.where(turned, low, 0).astype("u4") ^ swap
            axis ^= swap
        q >>= 1
    for i in range(1, len(x)):  # Gray code over all dimensions
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], "u4")
    q = top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0).astype("u4")
        q >>= 1
    x ^= flip
    levels = np.arange(bits - 1, -1, -1, dtype="u4")
    return np.packbits((x.T[:, None, :] >> levels[None, :, None] & 1).reshape(len(points), -1).astype("u1"), axis=1)


def rows_of(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists as the rows of a matrix; values that a list lacks up to ``width`` are 0."""
    flat, sizes = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())
    if width is None:
        return flat.reshape(len(lists), -1)
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(sizes)), sizes),
        np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``; fails where they don't fit 64 bits."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 1 << 53:
        return (a.astype("f8") @ b.astype("f8").T).astype("i8")
    if most >= 1 << 62:
        raise OverflowError("vector components are too large for 64-bit scores")
    return a @ b.T


def bounds(a: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that a vector between ``low`` and ``high`` can have with each row of ``a``."""
    up, down = np.maximum(a, 0), np.minimum(a, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


def block_table(vectors: DataFrame, folder: str) -> DataFrame:
    """``vectors`` (id, label, vector, anchor) as blocks in curve order, each of one label and sorted by id."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest, power = vectors.agg(F.max(F.size("vector")), F.avg(square)).first()
    width = max(longest or 1, 1)
    spread = 2 * ((power or 0) / width) ** 0.5 or 1.0  # the curve covers two deviations each way
    most = max(1, BLOCK_VALUES // width)

    def keys(batches):
        for batch in batches:
            cells = (rows_of(batch.column("vector"), width) / spread + 1) * (1 << (BITS - 1))
            found = hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([k.tobytes() for k in found], pa.binary())],
                                             [*batch.schema.names, "curve"])

    def cut(batches):
        for batch in batches:
            labels = batch.column("label").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
            for at in [at for begin, end in zip(edges, edges[1:]) for at in range(begin, end, most)]:
                part = batch.slice(at, min([e for e in edges if e > at][0] - at, most)).sort_by("id")
                matrix = rows_of(pa.concat_arrays([part.column("vector")]), width)
                if np.abs(matrix).max() >= 1 << 62:
                    raise OverflowError("vector components are too large for 64-bit scores")
                matrix = matrix.astype("i8")
                yield pa.RecordBatch.from_pylist([{
                    "block": 0, "label": int(labels[at]), "ids": part.column("id").to_numpy(), "vectors": matrix.ravel(),
                    "anchors": part.column("anchor").to_pylist(), "low": matrix.min(axis=0), "high": matrix.max(axis=0)}],
                    schema=to_arrow_schema(BLOCK))

    order = ["label", "curve", "id"]
    ordered = (vectors.mapInArrow(keys, vectors.withColumn("curve", F.lit(b"")).schema)
               .repartitionByRange(*order).sortWithinPartitions(*order))
    return stored(ordered.mapInArrow(cut, BLOCK).withColumn("block", F.monotonically_increasing_id()), folder)


def anchors_of(blocks: DataFrame, positives: int) -> DataFrame:
    """Anchors, each with a score that enough others of its label reach: that of the last of the best in its block."""
    def run(batches):
        for batch in batches:
            for at in range(len(batch)):
                block = batch.slice(at, 1)
                ids = block.column("ids").flatten().to_numpy()
                vectors = block.column("vectors").flatten().to_numpy().reshape(len(ids), -1)
                mine = np.flatnonzero(block.column("anchors").flatten().to_numpy(zero_copy_only=False))
                for part in np.array_split(mine, -(-len(mine) // PACK_ANCHORS)) if len(mine) else []:
                    scores = products(vectors[part], vectors)
                    scores[np.arange(len(part)), part] = -OPEN
                    least = (np.partition(scores, -positives, axis=1)[:, -positives] if len(ids) > positives
                             else np.full(len(part), 1 - OPEN))
                    yield pa.RecordBatch.from_pydict({
                        "anchor": ids[part], "label": np.full(len(part), block.column("label")[0].as_py(), "i4"),
                        "vector": list(vectors[part]), "low": least[:, None].tolist(), "high": [[OPEN]] * len(part)},
                        schema=to_arrow_schema(SEARCH))
    return blocks.filter(F.array_contains("anchors", True)).mapInArrow(run, SEARCH)


def visits(searches: DataFrame, blocks: DataFrame, same: bool) -> DataFrame:
    """Blocks with the anchors that must read them, as their bounds meet one of the anchor's windows.

    With ``same``, anchors look among blocks of their own label, otherwise among all others.
    """
    width = blocks.select(F.max(F.size("low"))).first()[0] or 1
    zones, packs = (-(-df.count() // size) or 1 for df, size in
                    ((blocks, max(1, BLOCK_VALUES // width)), (searches, PACK_ANCHORS)))
    maps = (blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(zones)).alias("zone"))
            .agg(F.collect_list(F.struct("block", "label", "low", "high")).alias("maps")))
    packed = (searches.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(packs)).alias("number"))
              .agg(F.collect_list(F.struct(*SEARCH.names)).alias("pack"))
              .select("pack", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(zones - 1).cast("long"))).alias("zone")))

    def run(batches):
        for batch in batches:
            for at in range(len(batch)):
                pack, zone = (batch.column(c).slice(at, 1).flatten() for c in ("pack", "maps"))
                low, high = (rows_of(pa.concat_arrays([zone.field(c)])) for c in ("low", "high"))
                under, over = bounds(rows_of(pa.concat_arrays([pack.field("vector")])), low, high)
                least, most = (rows_of(pa.concat_arrays([pack.field(c)])) for c in ("low", "high"))
                meets = np.zeros(under.shape, "?")
                for a, b in zip(least.T, most.T):
                    meets |= (over >= a[:, None]) & (under <= b[:, None]) & (a <= b)[:, None]
                meets &= (pack.field("label").to_numpy()[:, None] == zone.field("label").to_numpy()[None, :]) == same
                for place in np.flatnonzero(meets.any(axis=0)):
                    part = pack.take(pa.array(np.flatnonzero(meets[:, place])))
                    yield pa.RecordBatch.from_arrays([zone.field("block").slice(place, 1), pa.ListArray.from_arrays(
                        pa.array([0, len(part)], pa.int32()), part)], ["block", "pack"])
    return packed.join(maps, "zone").select("pack", "maps").mapInArrow(run, VISIT)


def search(searches: DataFrame, blocks: DataFrame, same: bool, k: int) -> DataFrame:
    """Per anchor and window (slot): the ``k`` highest scores within it, ties by smaller id, ranked from 1."""
    def run(batches):
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1)
                ids, pack = row.column("ids").flatten().to_numpy(), row.column("pack").flatten()
                anchors = pack.field("anchor").to_numpy()
                scores = products(rows_of(pa.concat_arrays([pack.field("vector")])),
                                  row.column("vectors").flatten().to_numpy().reshape(len(ids), -1))
                scores[anchors[:, None] == ids[None, :]] = -OPEN
                order = np.argsort(-scores, axis=1, kind="stable")
                ranked = np.take_along_axis(scores, order, axis=1)
                low, high = (rows_of(pa.concat_arrays([pack.field(c)])) for c in ("low", "high"))
                for slot in range(low.shape[1]):
                    first = (ranked > high[:, slot, None]).sum(axis=1)
                    places = first[:, None] + np.arange(k)[None, :]
                    clipped = np.minimum(places, len(ids) - 1)
                    found = np.take_along_axis(ranked, clipped, axis=1)
                    who, rank = np.nonzero((places < len(ids)) & (found >= low[:, slot, None]))
                    yield pa.RecordBatch.from_pydict({
                        "anchor": anchors[who], "slot": np.full(len(who), slot, "i4"),
                        "id": ids[np.take_along_axis(order, clipped, axis=1)[who, rank]], "score": found[who, rank]},
                        schema=to_arrow_schema(HIT))

    read = visits(searches, blocks, same).join(blocks.select("block", "ids", "vectors"), "block")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return (read.select("pack", "ids", "vectors").mapInArrow(run, HIT)
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def hard_negatives(rows: DataFrame, anchor: Column, folder: str, *, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``percent`` to 100 % of the positive.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Components count as
    ``floor(scale * x)``. An anchor's positives are the best other rows of its label; ties go to the smaller
    key. Rows whose key, label, vector or any component is null, or with a component that isn't finite, take
    no part; shorter vectors are filled up with zeros. Keys should be unique; a repeated one counts once for each
    row. Other columns don't matter. Blocks and steps are stored in the new folder ``folder``.
    """
    usable = (rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("int").alias("label"),
                          whole(F.col(vector), scale).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
              .dropna(subset=["id", "label", "vector"]))
    blocks = block_table(usable, f"{folder}/blocks")
    anchors = stored(anchors_of(blocks, positives), f"{folder}/anchors")
    best = stored(search(anchors, blocks, True, positives), f"{folder}/positives")
    least = F.ceil(F.col("score").cast("decimal(20,0)") * percent / 100).cast("long")
    windows = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", least.alias("low"), "score"))).alias("w"))
    # Anchors with fewer positives get windows that nothing fits, so that all have equally many.
    pad = lambda column, value: F.slice(F.concat(F.col(column), F.array_repeat(F.lit(value).cast("long"), positives)), 1, positives)
    wanted = (anchors.drop("low", "high").join(windows, "anchor")
              .withColumns({"low": F.col("w.low"), "high": F.col("w.score")})
              .withColumns({"low": pad("low", OPEN), "high": pad("high", -OPEN)}).select(*SEARCH.names))
    wanted = stored(wanted, f"{folder}/windows")
    found = search(wanted, blocks, False, negatives).withColumn("place", F.col("slot") + 1)
    chosen = best.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
