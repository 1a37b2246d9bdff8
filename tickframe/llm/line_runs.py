"""Drop lines that many documents share, with levelled sorted runs of line hashes.

Lines arrive in batches, from the largest document ids to the smallest. Each
batch is merged against the runs: lines already settled there (held by enough
documents) are left out, the rest becomes a new sorted run. When a level has
enough runs they are compacted into one of the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.columns import unused
from tickframe.session import materialize

WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    bare = F.btrim(line, F.lit(WHITE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def key_hash(key: Column) -> Column:
    """128-bit hash of a line's key."""
    return F.unhex(F.md5(key))


def lines_of(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


class LineRuns:
    """Runs of (hash, documents that hold the line, largest doc_id among them), sorted by hash."""

    def __init__(self, least_docs: int, runs_per_level: int = 3):
        self.least_docs, self.runs_per_level = least_docs, runs_per_level
        self.levels: list[list[DataFrame]] = []

    def merged(self, runs: list[DataFrame] | None = None) -> DataFrame | None:
        """The given runs, or all, as one."""
        runs = [r for level in self.levels for r in level] if runs is None else runs
        if len(runs) < 2:
            return runs[0] if runs else None
        return reduce(DataFrame.union, runs).groupBy("hash").agg(F.sum("n").alias("n"), F.max("top").alias("top"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (hash, doc_id). Its documents are in no other batch, and have smaller ids than earlier ones."""
        run, known = lines.groupBy("hash").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("top")), self.merged()
        if known is not None:
            run = run.join(known.where(F.col("n") >= self.least_docs), "hash", "left_anti")
        self._write(run, 0)

    def _write(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(materialize(run.sortWithinPartitions("hash"), f"line-run-{level}"))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._write(self.merged(full), level + 1)

    def settled(self) -> DataFrame | None:
        """Lines that enough documents hold."""
        known = self.merged()
        return None if known is None else known.where(F.col("n") >= self.least_docs)


def drop_shared_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3, batches: int = 4,
                      counts: bool = True) -> DataFrame:
    """Remove every line that at least ``least_docs`` documents hold, except from the largest doc_id among them.

    Lines are compared by ``line_key``; keys under ``least_chars`` characters
    always stay. Returns the rows of ``docs`` with their columns, the new
    ``text``, and with ``counts`` n_lines and n_dropped, which replace columns
    of these names. A null text is one empty line and
    becomes an empty text. Rows with the same doc_id are one document. Rows
    without a doc_id neither count nor lose lines.
    """
    long_keys = F.filter(F.transform(lines_of("text"), line_key), lambda x: F.char_length(x) >= least_chars)
    hashes = docs.where("doc_id is not null").select(
        "doc_id", F.explode(F.array_distinct(F.transform(long_keys, key_hash))).alias("hash"))
    bounds = docs.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    older = [F.when(F.col("doc_id") <= at, 1).otherwise(0) for at in sorted(set(bounds))]
    hashes = materialize(hashes.withColumn("batch", sum(older, F.lit(0))), "line-hashes")
    runs = LineRuns(least_docs)
    for k in range(len(older) + 1):
        runs.add(hashes.where(F.col("batch") == k).select("hash", "doc_id"))

    shared = unused(docs, "shared_lines")
    lost = hashes.join(materialize(runs.settled(), "settled-lines"), "hash").where("doc_id < top").groupBy("doc_id").agg(
        F.collect_set("hash").alias(shared))
    lines = lines_of("text")
    left = F.when(F.col(shared).isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains(shared, key_hash(line_key(x)))))
    added = {"n_lines": F.size(lines).cast("long"), "n_dropped": (F.size(lines) - F.size(left)).cast("long")} if counts else {}
    # The table of lost lines grows with the documents, so it is never broadcast.
    return docs.join(materialize(lost, "shared-lines").hint("merge"), "doc_id", "left").select(
        *(F.array_join(left, "\n").alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in added),
        *(value.alias(name) for name, value in added.items()))
