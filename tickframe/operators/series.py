"""Ordered-series building blocks that never put a whole series into one task.

A bar or fill series is keyed (``symbol``, ``strategy`` ...) and ordered (by
``bar_end``, ``seq`` ...). A busy key can hold a large share of all rows, so
``Window.partitionBy(key)`` would send its whole history to one task. Instead:

* ``with_position`` numbers rows 0..n-1 per key from per-block row counts and
  their prefix sums (a small table), then a window per (key, block).
* ``halo_chunks`` cuts a numbered series into fixed-size chunks and copies the
  ``behind`` rows before and ``ahead`` rows after each chunk into it, so any
  look-back or look-ahead of bounded length is exact inside the chunk.
* ``fill_linear`` / ``carry_last`` use per-chunk summaries to carry values
  across chunk borders for fills whose reach has no bound.

Every window built here is partitioned by (key, chunk), whose size is capped
by the chunk length plus the halo.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 16384

POS = "_pos"
CHUNK = "_chunk"
OWN = "_own"


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column, pos_col: str = POS) -> DataFrame:
    """Add a 0-based row position per key, in ``order``.

    ``block`` is a coarse, monotone function of the order (for example the
    day of a time) that splits each key into pieces of bounded size. Rows are
    numbered inside each (key, block) and shifted by the row count of the
    key's earlier blocks, so no task sees more than one block of one key.
    """
    keys = list(keys)
    d = df.withColumn("_blk", block)
    counts = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    return (
        d.join(offsets, on=[*keys, "_blk"], how="inner")
        .withColumn(pos_col, (F.row_number().over(w) - 1 + F.col("_off")).cast("long"))
        .drop("_blk", "_off")
    )


def halo_chunks(df: DataFrame, pos_col: str = POS, chunk_rows: int = DEFAULT_CHUNK_ROWS, behind: int = 0, ahead: int = 0) -> DataFrame:
    """Assign rows to chunks of ``chunk_rows`` positions with copied halo rows.

    Adds ``_chunk`` and ``_own`` (true for the row's home chunk). A row near
    the end of its chunk is copied into the next chunk when it lies within
    ``behind`` rows of it, and near the start into the previous chunk when
    within ``ahead`` rows. Windows partitioned by (key, ``_chunk``) and
    ordered by position then see every row within the halo; keep ``_own``
    rows afterwards.
    """
    if behind > chunk_rows or ahead > chunk_rows:
        raise ValueError("halo longer than a chunk")
    p = F.col(pos_col)
    home = F.floor(p / F.lit(chunk_rows)).cast("long")
    offset = p - home * F.lit(chunk_rows)
    targets = F.array(
        F.struct(home.alias("c"), F.lit(True).alias("own")),
        F.when(offset >= F.lit(chunk_rows - behind), F.struct((home + 1).alias("c"), F.lit(False).alias("own"))),
        F.when((offset < F.lit(ahead)) & (home > 0), F.struct((home - 1).alias("c"), F.lit(False).alias("own"))),
    )
    return (
        df.withColumn("_t", F.explode(F.filter(targets, lambda x: x.isNotNull())))
        .withColumn(CHUNK, F.col("_t.c"))
        .withColumn(OWN, F.col("_t.own"))
        .drop("_t")
    )


def chunk_window(keys: Sequence[str], pos_col: str = POS) -> Window:
    """Window over one chunk of one key, in position order."""
    return Window.partitionBy(*keys, CHUNK).orderBy(pos_col)


def _chunk_of(pos_col: str, chunk_rows: int) -> Column:
    return F.floor(F.col(pos_col) / F.lit(chunk_rows)).cast("long")


def _carry_table(d: DataFrame, keys: list[str], pos_col: str, cols: Sequence[str], forward: bool, backward: bool) -> DataFrame:
    """Per (key, chunk): the nearest non-null (pos, value) before and after the chunk."""
    aggs = []
    for c in cols:
        has = F.when(F.col(c).isNotNull(), F.col(pos_col))
        aggs += [
            F.max(has).alias(f"_lp_{c}"), F.max_by(F.col(c), has).alias(f"_lv_{c}"),
            F.min(has).alias(f"_fp_{c}"), F.min_by(F.col(c), has).alias(f"_fv_{c}"),
        ]
    summary = d.groupBy(*keys, CHUNK).agg(*aggs)
    w_before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    # A frame that grows from the far end: "first after" as "last before" in reverse order (linear, not quadratic).
    w_after = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    out = [*(F.col(k) for k in keys), F.col(CHUNK)]
    for c in cols:
        last_here = F.when(F.col(f"_lp_{c}").isNotNull(), F.struct(F.col(f"_lp_{c}").alias("p"), F.col(f"_lv_{c}").alias("v")))
        first_here = F.when(F.col(f"_fp_{c}").isNotNull(), F.struct(F.col(f"_fp_{c}").alias("p"), F.col(f"_fv_{c}").alias("v")))
        if forward:
            out.append(F.last(last_here, ignorenulls=True).over(w_before).alias(f"_cin_{c}"))
        if backward:
            out.append(F.last(first_here, ignorenulls=True).over(w_after).alias(f"_cout_{c}"))
    return summary.select(*out)


def _neighbours(df: DataFrame, keys: Sequence[str], pos_col: str, cols: Sequence[str], chunk_rows: int,
                forward: bool, backward: bool) -> DataFrame:
    """Attach, per column, the nearest non-null (pos, value) at or before (``_prev_c``) and at or after (``_next_c``)."""
    keys = list(keys)
    d = df.withColumn(CHUNK, _chunk_of(pos_col, chunk_rows))
    carry = _carry_table(d, keys, pos_col, cols, forward, backward)
    d = d.join(carry, on=[*keys, CHUNK], how="left")
    w_upto = Window.partitionBy(*keys, CHUNK).orderBy(pos_col).rowsBetween(Window.unboundedPreceding, 0)
    w_from = Window.partitionBy(*keys, CHUNK).orderBy(F.col(pos_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        here = F.when(F.col(c).isNotNull(), F.struct(F.col(pos_col).alias("p"), F.col(c).alias("v")))
        if forward:
            d = d.withColumn(f"_prev_{c}", F.coalesce(F.last(here, ignorenulls=True).over(w_upto), F.col(f"_cin_{c}")))
        if backward:
            d = d.withColumn(f"_next_{c}", F.coalesce(F.last(here, ignorenulls=True).over(w_from), F.col(f"_cout_{c}")))
    return d


def fill_linear(df: DataFrame, keys: Sequence[str], cols: Sequence[str], pos_col: str = POS,
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Fill nulls in ``cols`` linearly by row position, per key.

    Between two non-null values the fill is proportional to the position;
    leading nulls take the first non-null value and trailing nulls the last;
    a key without any non-null value stays null. The reach of a fill has no
    bound, so values cross chunk borders through per-chunk summaries.
    """
    d = _neighbours(df, keys, pos_col, cols, chunk_rows, True, True)
    p = F.col(pos_col)
    for c in cols:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        interp = prev["v"] + (nxt["v"] - prev["v"]) * (p - prev["p"]) / (nxt["p"] - prev["p"])
        d = d.withColumn(
            c,
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(prev.isNotNull() & nxt.isNotNull(), interp)
            .when(prev.isNotNull(), prev["v"])
            .otherwise(nxt["v"]),
        )
    drop = [x for x in d.columns if x.startswith(("_prev_", "_next_", "_cin_", "_cout_"))]
    return d.drop(*drop, CHUNK)


def carry_last(df: DataFrame, keys: Sequence[str], cols: Sequence[str], pos_col: str = POS,
               chunk_rows: int = DEFAULT_CHUNK_ROWS, suffix: str = "") -> DataFrame:
    """Replace each column by its last non-null value at or before the row (forward fill).

    With a ``suffix`` the filled values go to new columns and the originals stay.
    """
    d = _neighbours(df, keys, pos_col, cols, chunk_rows, True, False)
    for c in cols:
        d = d.withColumn(c + suffix, F.col(f"_prev_{c}")["v"])
    drop = [x for x in d.columns if x.startswith(("_prev_", "_cin_"))]
    return d.drop(*drop, CHUNK)


def running_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str], pos_col: str = POS,
                chunk_rows: int = DEFAULT_CHUNK_ROWS, suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``cols`` per key in position order.

    Sums inside a chunk come from a window; the total of all earlier chunks
    comes from a small per-chunk table, so a long series is never one task.
    """
    keys = list(keys)
    d = df.withColumn(CHUNK, _chunk_of(pos_col, chunk_rows))
    totals = d.groupBy(*keys, CHUNK).agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, CHUNK, *[F.sum(f"_t_{c}").over(before).alias(f"_b_{c}") for c in cols])
    d = d.join(carry, on=[*keys, CHUNK], how="left")
    w = Window.partitionBy(*keys, CHUNK).orderBy(pos_col).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        zero = F.lit(0).cast(df.schema[c].dataType)
        d = d.withColumn(c + suffix, F.sum(c).over(w) + F.coalesce(F.col(f"_b_{c}"), zero))
    return d.drop(*[f"_b_{c}" for c in cols], CHUNK)


def over_chunks(df: DataFrame, keys: Sequence[str], build, behind: int = 0, ahead: int = 0,
                pos_col: str = POS, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Run window expressions of bounded reach over a numbered series, chunk by chunk.

    ``build(frame, window)`` adds columns using ``window`` (partitioned by key
    and chunk, ordered by position); rows reaching at most ``behind`` rows
    back and ``ahead`` rows forward get exact values. Halo copies are removed
    afterwards.
    """
    d = halo_chunks(df, pos_col, chunk_rows, behind, ahead)
    d = build(d, chunk_window(keys, pos_col))
    return d.filter(F.col(OWN)).drop(CHUNK, OWN)


def carry_first_after(df: DataFrame, keys: Sequence[str], cols: Sequence[str], pos_col: str = POS,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Replace each column by its first non-null value at or after the row (backward fill)."""
    d = _neighbours(df, keys, pos_col, cols, chunk_rows, False, True)
    for c in cols:
        d = d.withColumn(c, F.col(f"_next_{c}")["v"])
    drop = [x for x in d.columns if x.startswith(("_next_", "_cout_"))]
    return d.drop(*drop, CHUNK)
