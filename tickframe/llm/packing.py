"""Pack tokenised documents into training sequences of a fixed length.

Documents above a third of a sequence are matched greedily, at most two to a
sequence; the smaller ones then go where the gap they leave is smallest. The
plan is made on the number of pieces of each length, of which there are at
most as many as a sequence has tokens. Each piece then finds its place from
its length and its rank among the pieces of that length, so no task and no
driver ever holds the pieces themselves.
"""

from __future__ import annotations

import gc
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe._shipping import ship_by_value
from tickframe.llm.bpe import BoundaryEncoder, ids_to_bytes, slices, tokenizer_file
from tickframe.llm.memory import returns_memory
from tickframe.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Lay out pieces given only how many there are of each length.

    Returns rows (length, first rank, last rank + 1, pieces to a sequence,
    first sequence, offset), sorted: the piece of that length with rank r goes
    to sequence ``first + (r - first rank) // pieces`` there.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    sizes = sorted(left)
    taken, rows, gaps, bins = dict.fromkeys(left, 0), [], [], 0

    def put(size: int, each: int, first: int, number: int, gap: int) -> None:
        """Put ``each`` pieces into every one of ``number`` sequences that have ``gap`` tokens free."""
        total = each * number
        rows.append((size, taken[size], taken[size] + total, each, first, capacity - gap))
        taken[size] += total
        left[size] -= total

    large = [n for n in sizes if 3 * n > capacity]
    for size in reversed(large):
        while left[size]:
            k = bisect_left(large, min(size, capacity - size) + 1) - 1
            while k >= 0 and left[large[k]] < 1 + (large[k] == size):
                k -= 1
            mate = large[k] if k >= 0 else 0
            number = min(left[size] // (1 + (mate == size)), left[mate]) if mate else left[size]
            put(size, 1, bins, number, capacity)
            if mate:
                put(mate, 1, bins, number, capacity - size)
            insort(gaps, (capacity - size - mate, bins, number))
            bins += number
    for size in reversed(sizes[: len(sizes) - len(large)]):
        while left[size]:
            k = bisect_left(gaps, (size,))
            if k == len(gaps):  # no gap is wide enough: open sequences
                number = -(-left[size] // (capacity // size))
                insort(gaps, (capacity, bins, number))
                bins += number
                continue
            gap, first, number = gaps.pop(k)
            each = gap // size
            full = min(number, left[size] // each)
            if full:
                put(size, each, first, full, gap)
                insort(gaps, (gap - each * size, first, full))
            if full < number:
                some = min(left[size], each)
                if some:
                    put(size, some, first + full, 1, gap)
                    insort(gaps, (gap - some * size, first + full, 1))
                if full + bool(some) < number:
                    insort(gaps, (gap, first + full + bool(some), number - full - bool(some)))
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


def token_pieces(docs: DataFrame, capacity: int, end_id: int, path: str | None, with_ids: bool = False) -> DataFrame:
    """Tokenise each text, add ``end_id`` and cut what is longer than a sequence."""

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.set_threshold(50_000)  # ids and words form no cycles
        coder, end = BoundaryEncoder(tokenizer_file(path), ids_to_bytes, b"".join), ids_to_bytes([end_id])
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for b in (part for whole in batches for part in slices(whole)):
            rows, texts = [], [t or "" for t in b.column("text").to_pylist()]
            for key, parts in zip(b.column("doc_id").to_pylist(), coder.parts(texts), strict=True):
                ids = b"".join(parts) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at:at + 4 * capacity]
                    n = len(cut) // 4
                    rows.append((key, k, at // 4, n, zlib.crc32(cut), part, int(seen[n]), cut)[: 7 + with_ids])
                    seen[n] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=False)], names)

    names = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, PIECES + ", ids binary" * with_ids)


def pack(docs: DataFrame, capacity: int = 4096, end_id: int = 1, path: str | None = None,
         with_ids: bool = False) -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` tokens as the matching finds.

    Returns a row for each piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, and with ``with_ids`` the ids themselves as
    little-endian 32-bit integers. A document is cut only if it is longer than
    a sequence. Null and blank texts become the end token alone; repeated rows
    are packed each time; other columns are left out. An empty table gives an
    empty result.
    """
    pieces = materialize(token_pieces(docs, capacity, end_id, path, with_ids), "pieces")
    of_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = of_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    # At most ``capacity`` rows, whatever the input.
    slots = plan(dict(of_part.groupBy("length").agg(F.sum("n")).collect()), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = slots[:, 0] << 48 | slots[:, 1]
        for b in batches:
            length, rank = b.column("length").to_numpy(), b.column("rank").to_numpy()
            s = slots[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            at = rank - s[:, 1]
            yield pa.RecordBatch.from_arrays(
                [b.column(c) for c in kept] + [pa.array(s[:, 4] + at // s[:, 3]), pa.array(s[:, 5] + at % s[:, 3] * length)],
                [*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    ranked = pieces.join(first, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("ahead"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return ranked.select(*kept, "rank").mapInArrow(place, schema + ", sequence_id long, offset long")


ship_by_value(__name__)
