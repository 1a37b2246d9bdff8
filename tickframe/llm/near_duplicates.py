"""Near-duplicate documents by banded MinHash, checked with odd sketches, confirmed on whole shingle sets.

The MinHash samples of a document are folded into a parity bitmap, its odd
sketch. The number of bits in which two sketches differ tells high similarities
apart precisely, so most false candidates fall away before any text is read.
A second bitmap holds the parities of the whole shingle set. Two sets differ in
at least as many shingles as their bitmaps do in bits, which rules out more
pairs near the limit, and never a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe._shipping import ship_by_value
from tickframe.llm.components import components
from tickframe.llm.memory import returns_memory
from tickframe.session import materialize

#: 56 bands of 8 samples each: documents of similarity 0.8 share none with a chance of 1 in 29,000.
BANDS, BAND_ROWS = 56, 8
SKETCH_BITS, SET_BITS = 512, 1024
REMEMBERED = 500_000
#: Up to this many ids (some 100 MB) are sent to every task, which picks their texts without shuffling all others.
SENT_IDS = 4_000_000


class WordHashes(dict):
    """64-bit hash of each word, kept while a task runs."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words.

    A-Z count as a-z; words end at ASCII white space. A text with fewer words
    has one shingle, the whole of it; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - width + 1)
    out = np.full(n, min(width, len(h)), np.uint64)
    for k in range(min(width, len(h))):
        out = (out ^ h[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signer():
    """A function from a shingle set to its band keys and its bitmaps: the odd sketch, then the parities of the set."""
    rng = np.random.default_rng(7)
    k = BANDS * BAND_ROWS
    scale = (rng.integers(0, 1 << 31, (k, 1), np.uint32) << 1 | 1).astype(np.uint32)
    shift = rng.integers(0, 1 << 32, (k, 1), np.uint32)
    place = rng.integers(1, 1 << 63, k, np.uint64) | np.uint64(1)

    def sign(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = (s >> np.uint64(32)).astype(np.uint32)
        least = np.full(k, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(h), 1024):
            np.minimum(least, (scale * h[at:at + 1024] + shift).min(axis=1), out=least)
        mixed = (least.astype(np.uint64) + np.uint64(1)) * place
        mixed ^= mixed >> np.uint64(31)
        bands = mixed.reshape(BANDS, BAND_ROWS)
        key = np.arange(BANDS, dtype=np.uint64)
        for r in range(BAND_ROWS):
            key = (key ^ bands[:, r]) * np.uint64(0xC2B2AE3D27D4EB4F)
            key ^= key >> np.uint64(32)
        bits = np.bincount((mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(55)).astype(np.int64), minlength=SKETCH_BITS)
        whole = np.bincount((s % np.uint64(SET_BITS)).astype(np.int64), minlength=SET_BITS)
        return key.view(np.int64), np.packbits((np.concatenate([bits, whole]) & 1).astype(np.uint8)).view(np.int64)

    return sign


def most_odd_bits(similarity: float) -> int:
    """Differing sketch bits that pairs of this similarity stay below, with a margin of 4 standard deviations."""
    k = BANDS * BAND_ROWS
    apart = k * (1 - similarity) + 4 * math.sqrt(k * similarity * (1 - similarity))
    share = (1 - math.exp(-4 * apart / SKETCH_BITS)) / 2
    return math.ceil(SKETCH_BITS * share + math.sqrt(SKETCH_BITS * share * (1 - share)))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Size, fingerprint, band keys and bitmaps of every document's shingle set."""

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sign = WordHashes(), signer()
        none = np.empty(0, np.int64)
        for b in batches:
            sizes, prints, bands, sketches = [], [], [], []
            for text in b.column("text"):
                s = shingles(text.as_py(), width, hashes)
                key, sketch = sign(s) if len(s) else (none, none)
                sizes.append(len(s))
                prints.append(xxhash.xxh3_128_digest(s.tobytes()))
                bands.append(key)
                sketches.append(sketch)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print", "bands", "sketch"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, print binary, bands array<long>, sketch array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """The whole shingle set of every document."""

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                sets = [shingles(t.as_py(), width, hashes).view(np.int64) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "set"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "id long, set array<long>")


def _odd_bits(first: int, bits: int) -> Column:
    """In how many of ``bits`` bits, from bit ``first`` on, sketch_a and sketch_b differ."""
    words = range(first // 64, (first + bits) // 64)
    return reduce(add, (F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in words))


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps leave it open that a and b are similar enough."""
    sizes = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    apart = (100 + percent) * _odd_bits(SKETCH_BITS, SET_BITS) <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    return sizes & apart & (_odd_bits(0, SKETCH_BITS) <= most_odd_bits(percent / 100))


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    needed = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "needed")
    if needed.count() <= SENT_IDS:
        needed = F.broadcast(needed)
    sets = materialize(shingle_sets(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi"), width), "sets")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Returns
    for each row doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to) and kept (whether that is its own). Rows that share a
    doc_id share their links. Rows without text or words, and rows without a
    doc_id, are linked with nothing and kept. An empty table gives an empty
    result.

    Exact copies are grouped by fingerprint first. Every document is then
    compared with two likely centres of its buckets, which ties large groups
    together in linear time; pairs within a bucket follow only where its
    documents still belong to different groups.
    """
    signed = materialize(signatures(docs, width), "signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    first = materialize(known.groupBy("print").agg(F.min("doc_id").alias("first")), "texts")
    alike = materialize(
        known.join(first, ["print"]).where("doc_id = first").dropDuplicates(["doc_id", "print"])
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "bands", "sketch"), "distinct-texts")
    bands = alike.select("id", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(bands.join(buckets, "band"), "buckets")

    sketches = alike.select("id", "size", "sketch")
    # The document that meets most others is the likeliest centre of a group; in each bucket the others turn to it.
    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = shared.join(met, "id").groupBy("band").agg(F.max_by("id", "met").alias("a"), F.max("met").alias("met"))
    hubs = shared.join(materialize(hubs, "hubs"), "band").where("a <> id").groupBy(F.col("id").alias("b"), "a").agg(
        F.count("*").alias("n"), F.max("met").alias("met"))
    hubs = hubs.groupBy("b").agg(F.max_by("a", "met").alias("central"), F.max_by("a", "n").alias("closest"))
    stars = hubs.select("b", F.explode(F.array_distinct(F.array("central", "closest"))).alias("a")).join(
        sketches.toDF("a", "size_a", "sketch_a"), "a").join(sketches.toDF("b", "size_b", "sketch_b"), "b").where(_may_link(percent))
    links = materialize(_confirmed(materialize(stars.select("a", "b"), "stars"), docs, width, percent), "links")
    groups = components(links)

    # What is left: candidates that share a bucket but belong to different groups so far.
    members = shared.join(groups.toDF("id", "group"), "id", "left").withColumn("group", F.coalesce("group", "id"))
    mixed = members.groupBy("band").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g < h")
    members = materialize(members.join(mixed, "band", "left_semi").join(sketches, "id").select("band", "id", "group", "size", "sketch"), "mixed")
    within = members.toDF("band", "a", "group_a", "size_a", "sketch_a").join(
        members.toDF("band", "b", "group_b", "size_b", "sketch_b"), "band").where((F.col("group_a") < F.col("group_b")) & _may_link(percent))
    rest = materialize(within.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "rest")
    if not rest.isEmpty():
        more = materialize(_confirmed(rest, docs, width, percent), "links")
        if not more.isEmpty():
            groups = components(links.union(more))

    label = F.when(F.expr("doc_id is not null and n_shingles > 0"), F.coalesce("label", "first")).otherwise(F.col("doc_id"))
    found = signed.select("doc_id", "n_shingles", "print").join(first, "print", "left").join(
        groups.toDF("first", "label"), "first", "left")
    return found.select("doc_id", "n_shingles", label.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


ship_by_value(__name__)
