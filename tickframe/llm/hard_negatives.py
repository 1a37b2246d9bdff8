"""Hard negatives of chosen anchors, by exact products of integer tiles.

Anchors and candidates are dealt into blocks, and each pair of blocks meets in a
task of its own. Their inner products come from Strassen's recursion on 64-bit
integers, where seven products of half the size replace eight. A tile keeps only
the best few partners of each anchor, and these short lists merge into the
anchor's own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe._shipping import ship_by_value
from tickframe.session import materialize

NONE = np.iinfo(np.int64).min
#: Largest length of a vector, squared, for which every inner product fits a 64-bit integer.
LONGEST = 2.0**62


def multiply(a: np.ndarray, b: np.ndarray, leaf: int = 32) -> np.ndarray:
    """The product of two 64-bit integer matrices, modulo 2**64 and so exact wherever it fits.

    Odd sides get a row or column of zeros. Blocks with a side of at most
    ``leaf`` are multiplied directly, as doubles where these hold every sum exactly.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        largest = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (a, b)]
        if largest[0] * largest[1] * k < 2**53:
            return (a.astype(float) @ b.astype(float)).astype(np.int64)
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    r, s, t = len(a) // 2, len(b) // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :s], a[:r, s:], a[r:, :s], a[r:, s:]
    b11, b12, b21, b22 = b[:s, :t], b[:s, t:], b[s:, :t], b[s:, t:]
    out = np.zeros((2 * r, 2 * t), np.int64)
    c11, c12, c21, c22 = out[:r, :t], out[:r, t:], out[r:, :t], out[r:, t:]
    for left, right, adds, takes in (
        (a11 + a22, b11 + b22, (c11, c22), ()),
        (a21 + a22, b11, (c21,), (c22,)),
        (a11, b12 - b22, (c12, c22), ()),
        (a22, b21 - b11, (c11, c21), ()),
        (a11 + a12, b22, (c12,), (c11,)),
        (a21 - a11, b11 + b12, (c22,), ()),
        (a12 - a22, b21 + b22, (c11,), ()),
    ):
        product = multiply(left, right, leaf)
        for c in adds:
            c += product
        for c in takes:
            c -= product
    return out[:m, :n]


def best(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` greatest scores of each row, equal ones from the left; ``NONE`` never counts."""
    scores, every, found = scores.copy(), np.arange(len(scores)), []
    for _ in range(min(most, scores.shape[1])):
        at = scores.argmax(axis=1)
        real = scores[every, at] != NONE
        if not real.any():
            break
        found.append((every[real], at[real]))
        scores[every, at] = NONE
    rows, columns = zip(*found, strict=True) if found else ([every[:0]], [every[:0]])
    return np.concatenate(rows), np.concatenate(columns)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and v, the vector in whole numbers, of the rows that take part."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    # Null or false for null, NaN and infinite components.
    fit = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + F.pow(x.cast("double") * scale, F.lit(2.0))) <= LONGEST
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fit)
    known = known.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), scaled.cast("array<long>").alias("v")).alias("row"))
    return known.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.v")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _tiles(anchors: DataFrame, rows: DataFrame, tile: Callable[[pa.Table, pa.Table, np.ndarray], pa.Table], schema: str,
           anchor_block: int, row_block: int) -> DataFrame:
    """Let every block of anchors meet every block of rows; ``tile`` gets both, by vec_id, and their products."""
    above, across = (max(1, -(-t.count() // n)) for t, n in ((anchors, anchor_block), (rows, row_block)))

    def dealt(side: DataFrame, own: int, other: int, names: tuple[str, str], anchor: bool) -> DataFrame:
        own_part = F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(names[0])
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))).alias(names[1])
        windows = F.col("positives") if anchor else F.lit(None).cast(POSITIVES)
        return side.select(own_part, each, F.lit(anchor).alias("anchor"), "vec_id", "label", "v", windows.alias("positives")).select(
            "a", "r", "anchor", "vec_id", "label", "v", "positives")

    def meet(both: pa.Table) -> pa.Table:
        both = both.sort_by("vec_id")
        chosen = both.column("anchor")
        left, right = both.filter(chosen), both.filter(pc.invert(chosen))
        width = int(pc.max(pc.list_value_length(both.column("v"))).as_py())
        return tile(left, right, multiply(_matrix(left.column("v"), width), _matrix(right.column("v"), width).T))

    grid = dealt(anchors, above, across, ("a", "r"), True).union(dealt(rows, across, above, ("r", "a"), False))
    return grid.groupBy("a", "r").applyInArrow(meet, schema)


POSITIVES = "array<struct<id: bigint, score: bigint>>"


def _positives(most: int) -> Callable[[pa.Table, pa.Table, np.ndarray], pa.Table]:
    def tile(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> pa.Table:
        ids, others = anchors.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
        same = anchors.column("label").to_numpy()[:, None] == rows.column("label").to_numpy()
        i, j = best(np.where(same & (ids[:, None] != others), scores, NONE), most)
        return pa.table({"anchor_id": ids[i], "id": others[j], "score": scores[i, j]})

    return tile


def _negatives(most: int, low: int, high: int) -> Callable[[pa.Table, pa.Table, np.ndarray], pa.Table]:
    def tile(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> pa.Table:
        ids, others = anchors.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
        differ = anchors.column("label").to_numpy()[:, None] != rows.column("label").to_numpy()
        scores, positives, found = np.where(differ, scores, NONE), anchors.column("positives").to_pylist(), []
        for k in range(max(map(len, positives), default=0)):
            some = np.array([a for a, p in enumerate(positives) if len(p) > k])
            named = [(positives[a][k]["id"], positives[a][k]["score"]) for a in some]
            # Python's integers don't overflow.
            floor = np.array([-(-low * s // 100) for _, s in named], np.int64)[:, None]
            ceiling = np.array([high * s // 100 for _, s in named], np.int64)[:, None]
            part = scores[some]
            i, j = best(np.where((part >= floor) & (part <= ceiling), part, NONE), most)
            found.append(np.stack([ids[some[i]], *np.array(named, np.int64)[i].T, others[j], part[i, j]]))
        columns = np.concatenate([np.zeros((5, 0), np.int64), *found], axis=1)
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), columns, strict=True)))

    return tile


def mine(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256, anchor_block: int = 1024, row_block: int = 4096) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that are a little less alike.

    ``rows`` needs vec_id, embedding and label; other columns are left out.
    ``anchor`` is a condition on vec_id. Components count as whole multiples of
    1/``scale``, rounded down, and a row's score is its inner product with the
    anchor. An anchor's positives are the other rows of its label with the
    highest scores; a negative has another label and a score from ``low`` to
    ``high`` percent of the positive's. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; anchors without positives, and positives without
    negatives, give no rows. Rows take no part if the vec_id, label, vector or a
    component is null, if the vector is empty or not finite, or if it is too long
    for 64-bit scores. Of rows with the same vec_id, the one with the smallest
    label counts, then the smallest vector. Shorter vectors are filled up with
    zeros. An empty table gives an empty result.
    """
    known = materialize(whole_vectors(rows, scale), "whole-vectors")
    anchors = known.where(anchor)
    schema = "anchor_id long, id long, score long"
    near = _tiles(anchors.withColumn("positives", F.lit(None).cast(POSITIVES)), known, _positives(positives), schema, anchor_block, row_block)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    anchors = materialize(anchors.join(lists, "vec_id"), "anchors")

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _tiles(anchors, known, _negatives(negatives, low, high), schema, anchor_block, row_block)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


ship_by_value(__name__)
