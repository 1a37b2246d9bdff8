"""Near-duplicate vectors through an inverted multi-index.

Each half of a vector has a codebook of its own; a pair of codes is a cell of
the product grid. A vector is indexed in the cell nearest to it and looks for
neighbours in the cells nearest to it, in the order of the summed distances of
both halves. How many cells that takes is measured on made-up neighbours that
are only just similar enough, so it does not depend on how many real ones there
are or how they group. Cells are joined into larger areas, so that a vector is
sent to each area once. Every pair that meets is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe._shipping import ship_by_value
from tickframe.llm.components import components
from tickframe.session import materialize


def unit_vectors(rows: DataFrame) -> DataFrame:
    """vec_id, print (hash of the vector; null if it can't be compared) and unit (length one, in double precision)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints, units = [], []
            for key, v in zip(b.column("vec_id").to_pylist(), b.column("embedding"), strict=True):
                v = np.array(v.as_py() or [], float)
                size = np.linalg.norm(v / (np.abs(v).max() or 1)) if len(v) and np.isfinite(v).all() else 0
                if key is None or not size:
                    prints.append(None)
                    units.append(None)
                else:
                    prints.append(xxhash.xxh3_128_digest(v.tobytes()))
                    v = v / np.abs(v).max()
                    units.append(v / np.linalg.norm(v))
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), pa.array(prints, pa.binary()), pa.array(units, pa.list_(pa.float64()))],
                ["vec_id", "print", "unit"])

    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(run, "vec_id long, print binary, unit array<double>")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def codebook(x: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Cluster centres of one half of the sampled vectors."""
    centres = x[np.random.default_rng(5).permutation(len(x))[:k]].copy()
    for _ in range(steps):
        near = squares(x, centres).argmin(axis=1)
        n = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1)


def grid_distances(x: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Distance of each vector from each cell of the product grid, cells numbered row by row."""
    half = len(books[0][0])
    first, second = squares(x[:, :half], books[0]), squares(x[:, half:], books[1])
    return (first[:, :, None] + second[:, None, :]).reshape(len(x), -1)


def nearest_cells(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], depth: int) -> np.ndarray:
    """The ``depth`` nearest cells of each vector, nearest first.

    The multi-sequence rule: the cell of the a-th and b-th nearest codes comes
    after a * b nearer ones, so only pairs with a * b <= depth can matter.
    """
    half = len(books[0][0])
    first, second = squares(x[:, :half], books[0]), squares(x[:, half:], books[1])
    by_first, by_second = first.argsort(axis=1), second.argsort(axis=1)
    a, b = np.array([(i, j) for i in range(min(depth, len(books[0]))) for j in range(min(depth // (i + 1), len(books[1])))]).T
    codes = by_first[:, a], by_second[:, b]
    far = np.take_along_axis(first, codes[0], 1) + np.take_along_axis(second, codes[1], 1)
    best = far.argsort(axis=1, kind="stable")[:, :depth]
    return np.take_along_axis(codes[0] * len(books[1]) + codes[1], best, 1)


def depth_for(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], similarity: float, recall: float) -> int:
    """Cells to visit so that this share of pairs at exactly the given cosine meet, from either side.

    Each vector gets four made-up neighbours: one in a random direction, one
    for each half that differs in that half only, and one towards another vector.
    """
    half, noise = len(books[0][0]), np.random.default_rng(7).normal(size=x.shape)
    first, ranks = np.arange(x.shape[1]) < half, []
    for way in (noise, noise * first, noise * ~first, np.roll(x, 1, axis=0)):
        way = way - (way * x).sum(axis=1)[:, None] * x
        size = np.linalg.norm(way, axis=1)
        some = size > 1e-9
        a = x[some]
        b = similarity * a + max(0, 1 - similarity**2) ** 0.5 * way[some] / size[some, None]
        ranks.append(np.minimum(home_ranks(a, b, books), home_ranks(b, a, books)))
    ranks = np.sort(np.concatenate(ranks))
    return int(ranks[min(len(ranks) - 1, int(recall * len(ranks)))]) + 1 if len(ranks) else 1


def home_ranks(x: np.ndarray, others: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many cells are nearer to each vector than the one its partner is at home in."""
    out, step = [], max(1, 4_000_000 // (len(books[0]) * len(books[1])))
    for at in range(0, len(x), step):
        far = grid_distances(x[at:at + step], books)
        home = nearest_cells(others[at:at + step], books, 1)
        out.append((far < np.take_along_axis(far, home, 1)).sum(axis=1))
    return np.concatenate([np.zeros(0, np.int64), *out])


def areas(counts: np.ndarray, size: int) -> np.ndarray:
    """Area of each cell: runs of cells that together hold at most ``size`` vectors, or one cell with more."""
    out, held, area = np.zeros(len(counts), np.int64), 0, 0
    for cell, n in enumerate(counts.tolist()):
        if held and held + n > size:
            held, area = 0, area + 1
        held += n
        out[cell] = area
    return out


def _meet(pair: pa.Table, similarity: float) -> pa.Table:
    """Compare the vectors at home in an area with those that visit it: links of each, and who belongs together.

    Two vectors that visit each other's areas meet twice; each meeting then counts for its visitor only.
    """
    visits = pair.column("visit").to_numpy()
    ids, copies, x = pair.column("id").to_numpy(), pair.column("copies").to_numpy(), matrix(pair.column("unit"))
    v, m = np.flatnonzero(visits), np.flatnonzero(~visits)
    of_v, of_m = ids[v].copy(), ids[m].copy()
    near = x[v] @ x[m].T >= similarity
    near &= ids[v][:, None] != ids[m]
    some_v, some_m = near.any(axis=1), near.any(axis=0)
    v, m, of_v, of_m, near = v[some_v], m[some_m], of_v[some_v], of_m[some_m], near[some_v][:, some_m]
    homes, home = np.unique(pair.column("home").to_numpy()[v], return_inverse=True)
    reach = pair.column("reach").take(pa.array(m))
    returned = np.array([np.isin(homes, r.as_py()) for r in reach], bool).reshape(len(m), len(homes))
    links_v = near @ copies[m]
    links_m = copies[v] @ (near & ~returned[:, home].T)
    most = np.iinfo(np.int64).max
    while near.any():
        new_v = np.minimum(of_v, np.where(near, of_m, most).min(axis=1))
        new_m = np.minimum(of_m, np.where(near, new_v[:, None], most).min(axis=0))
        if (new_v == of_v).all() and (new_m == of_m).all():
            break
        of_v, of_m = new_v, new_m
    return pa.table({
        "id": np.concatenate([ids[v], ids[m]]),
        "links": np.concatenate([links_v, links_m]).astype(np.int64),
        "root": np.concatenate([of_v, of_m])})


def near_vectors(rows: DataFrame, similarity: float = 0.9, recall: float = 0.9999, sample: int = 4096,
                 cell_size: int = 64, block: int = 2048) -> DataFrame:
    """Link vectors of at least this cosine, and group what links connect.

    ``rows`` needs vec_id and embedding; other columns are left out. Returns
    for each row vec_id, n_links (other vectors linked to it), component_id
    (the smallest vec_id that links lead to) and kept (whether that is its
    own). Vectors that are null, empty, zero or not finite, or of another
    length than most, and rows without a vec_id, link with nothing. Repeated
    rows count once as partners. An empty table gives an empty result.

    The codebooks and the depth of the search are fitted on at most ``sample``
    vectors; every vector is indexed and searched for. ``recall`` is the share
    found of pairs that are only just similar enough.
    """
    units = materialize(unit_vectors(rows), "units")
    sizes = units.where("unit is not null").groupBy(F.size("unit").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if sizes is None:
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    usable = units.where((F.size("unit") == sizes["d"]) & F.col("print").isNotNull())
    classes = usable.groupBy("print").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"))
    classes = materialize(classes, "vector-classes")
    distinct = classes.join(usable.withColumnRenamed("vec_id", "id"), ["print", "id"]).dropDuplicates(["print", "id"])
    distinct = materialize(distinct.select("id", "copies", "unit"), "vectors")

    n = distinct.count()
    seeds = np.array([r[0] for r in distinct.orderBy(F.xxhash64("id")).limit(sample).select("unit").collect()])
    half, k = max(1, sizes["d"] // 2), max(1, min(len(seeds) // 4, round((n / cell_size) ** 0.5)))
    books = codebook(seeds[:, :half], k), codebook(seeds[:, half:], k)
    depth = depth_for(seeds, books, similarity, recall)

    def count_homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(books[0]) * len(books[1]), np.int64)
        for b in batches:
            for at in range(0, len(b), 2048):
                np.add.at(held, nearest_cells(matrix(b.column("unit").slice(at, 2048)), books, 1)[:, 0], 1)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["cell", "n"])

    counts = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for r in distinct.select("unit").mapInArrow(count_homes, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[r["cell"]] = r["n"]  # at most a row for each cell of the grid
    area = areas(counts, block)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, min(2048, 1_000_000 // depth))
        for b in batches:
            for at in range(0, len(b), step):
                part = b.slice(at, step)
                near = area[nearest_cells(matrix(part.column("unit")), books, depth)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("copies"), part.column("unit"), pa.array(near[:, 0]),
                     pa.array([np.unique(r) for r in near], pa.list_(pa.int64()))],
                    ["id", "copies", "unit", "home", "reach"])

    placed = distinct.mapInArrow(place, "id long, copies long, unit array<double>, home long, reach array<long>")
    placed = materialize(placed, "placed")
    # Large areas are split into blocks on both sides, and every pair of blocks meets in a task of its own.
    home = placed.select(F.col("home").alias("area"), "id", "copies", "unit", "home", "reach")
    visit = placed.select(F.explode("reach").alias("area"), "id", "copies", "unit", "home", F.array().cast("array<long>").alias("reach"))
    blocks = home.groupBy("area").agg(F.ceil(F.count("*") / block).alias("homes")).join(
        visit.groupBy("area").agg(F.ceil(F.count("*") / (4 * block)).alias("visits")), "area")

    sent = ["id", "copies", "unit", "home", "reach"]

    def dealt(side: DataFrame, own: str, other: str, visits: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).alias("mine")
        out = side.join(F.broadcast(blocks), "area").select("area", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("theirs"), *sent)
        a, b = ("theirs", "mine") if visits else ("mine", "theirs")
        return out.select("area", F.col(a).alias("h"), F.col(b).alias("v"), F.lit(visits).alias("visit"), *sent)

    both = dealt(home, "homes", "visits", False).union(dealt(visit, "visits", "homes", True))
    met = materialize(both.groupBy("area", "h", "v").applyInArrow(
        lambda pair: _meet(pair, similarity), "id long, links long, root long"), "met")
    groups = components(met.select("id", "root"))
    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    told = classes.join(links, "id", "left").join(groups.toDF("id", "label"), "id", "left").select(
        "print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("label", "id").alias("label"))
    out = units.select("vec_id", "print").join(told, "print", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("label", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


ship_by_value(__name__)
