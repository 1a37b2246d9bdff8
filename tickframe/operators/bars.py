"""OHLC bars: from trades, from the minute archive, resampled, gap-filled and cascaded.

Bars are keyed by (``symbol``, ``bar_end``) and labelled by close time: a bar
labelled ``b`` of width ``w`` covers ``(b - w, b]``. Floor-labelled minute
bars from trades use ``bar_start`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import ceil_bucket, ceil_multiple, floor_bucket
from tickframe.operators import series
from tickframe.operators.series import POS

PRICES = ["open", "high", "low", "close"]



def _two_63() -> Column:
    return F.expr("CAST(9223372036854775808 AS DECIMAL(38,0))")


def _two_64() -> Column:
    return F.expr("CAST(18446744073709551616 AS DECIMAL(38,0))")


def time_then_id(micros: Column, row_id: Column) -> Column:
    """Exact single ordering key for (time, id): ``micros * 2^64 + id + 2^63`` as DECIMAL(38,0).

    One decimal key keeps ``min_by`` / ``max_by`` in a hash aggregate with
    map-side partial aggregation, which a struct key would not.
    """
    return micros.cast("decimal(38,0)") * _two_64() + row_id.cast("decimal(38,0)") + _two_63()


def direction(open_: Column, close: Column) -> Column:
    """+1 if open <= close (a flat bar is up), else -1; -1 when either price is missing."""
    return F.when(open_ <= close, F.lit(1)).otherwise(F.lit(-1)).cast("int")


def trades_to_bars(trades: DataFrame, width_s: int, label: str = "close", trade_ids: bool = False,
                   deduplicate: bool = True) -> DataFrame:
    """Aggregate trades into OHLC bars of ``width_s`` seconds.

    ``label="close"`` keys bars by ``bar_end`` (the smallest multiple of the
    width at or after the trade time); ``label="open"`` by ``bar_start`` (the
    floor). Open and close are the prices of the first and last trade by
    (time, trade id); periods without trades give no bar.

    With ``deduplicate`` the input may repeat trade ids: copies of a trade
    fall into the same bar, so the rows are shuffled once by (symbol, bar)
    and de-duplicated and aggregated inside that partitioning, with no
    second exchange.
    """
    us = F.col("ts_us")
    bar_col = "bar_end" if label == "close" else "bar_start"
    bar = ceil_bucket(us, width_s) if label == "close" else floor_bucket(us, width_s)
    t = trades.select("symbol", "trade_id", "ts_us", "price", "size_sat").withColumn(bar_col, bar)
    if deduplicate:
        t = t.repartition("symbol", bar_col).dropDuplicates(["symbol", bar_col, "trade_id"])
    key = time_then_id(us, F.col("trade_id"))
    aggs = [
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.sum("size_sat").cast("long").alias("volume_sat"),
    ]
    if trade_ids:
        aggs += [F.min("trade_id").alias("first_trade_id"), F.max("trade_id").alias("last_trade_id")]
    else:
        aggs += [F.count(F.lit(1)).alias("trades")]
    return t.groupBy("symbol", bar_col).agg(*aggs)


def _wider(bars: DataFrame, width_s: int, label: str, trade_ids: bool) -> DataFrame:
    """Bars of several minutes from minute bars of the same label."""
    name = "bar_end" if label == "close" else "bar_start"
    at = F.col(name)
    whole = ceil_multiple(at, width_s) if label == "close" else at - F.pmod(at, F.lit(width_s))
    ids = ([F.min("first_trade_id").alias("first_trade_id"), F.max("last_trade_id").alias("last_trade_id")] if trade_ids
           else [F.sum("trades").alias("trades")])
    return bars.groupBy("symbol", whole.alias("_whole")).agg(
        F.min_by("open", at).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), F.max_by("close", at).alias("close"),
        F.sum("volume_sat").cast("long").alias("volume_sat"), *ids).withColumnRenamed("_whole", name)


def archive_minute_bars(minute_archive: DataFrame) -> DataFrame:
    """Close-labelled minute bars from the minute archive, one per (symbol, minute).

    Archive rows carry the bar's open time; ``bar_end`` adds the 60-second
    width. Repeated fetches store identical rows, which count once. Empty
    minutes keep null prices and zero volume.
    """
    return (
        minute_archive.dropDuplicates(["symbol", "timestamp"])
        .select(
            "symbol",
            (F.col("timestamp") + F.lit(60)).cast("long").alias("bar_end"),
            *PRICES, "volume",
        )
    )


def bucket_aggregates() -> list[Column]:
    """What a coarser bar takes from its children, which have ``_child_up``, their direction."""
    end = F.col("bar_end")
    return [
        F.max(end).alias("last_ts"),
        F.min_by("open", F.when(F.col("open").isNotNull(), end)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), end)).alias("close"),
        F.sum("volume").alias("volume"),
        F.min_by("_child_up", end).alias("first_up"),
    ]


def resample(bars: DataFrame, width_s: int) -> DataFrame:
    """Coarser close-labelled bars from finer close-labelled ones.

    A child ``bar_end`` goes to the bucket at the smallest multiple of the
    width at or after it. Per bucket: ``last_ts`` is the last child label;
    open and close come from the first and last child with that price
    present; high and low skip missing prices; volume is summed;
    ``first_up`` is the first child's direction (the child's ``up`` column
    when it has one, else computed from its prices); ``up`` is the
    direction of the bucket's own open and close. Buckets without children
    give no row. This is a plain hash aggregate, so a busy symbol is spread
    over its buckets.
    """
    child_up = F.col("up") if "up" in bars.columns else direction(F.col("open"), F.col("close"))
    b = bars.select("symbol", "bar_end", *PRICES, "volume", child_up.alias("_child_up"))
    out = b.groupBy("symbol", ceil_multiple(F.col("bar_end"), width_s).alias("bucket")).agg(*bucket_aggregates())
    return out.select(
        "symbol", F.col("bucket").alias("bar_end"), "last_ts", *PRICES, "volume",
        F.col("first_up").cast("int").alias("first_up"), direction(F.col("open"), F.col("close")).alias("up"),
    )


def bucket_grid(bars: DataFrame, width_s: int, block_buckets: int = 4096, key: str = "symbol",
                label: str = "bar_end") -> DataFrame:
    """Every bucket label from each key's first to last label, with its row position.

    The grid is generated per block of ``block_buckets`` buckets after a
    shuffle of the (few) block rows, so a long series is generated by many
    tasks. ``_pos`` is the bucket's 0-based index in its key's grid.
    """
    span = bars.groupBy(key).agg(F.min(label).alias("_lo"), F.max(label).alias("_hi"))
    block = width_s * block_buckets
    n_blocks = ((F.col("_hi") - F.col("_lo")) / F.lit(block)).cast("long")
    blocks = span.withColumn("_b", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks))).repartition(key, "_b")
    start = F.col("_lo") + F.col("_b") * F.lit(block)
    stop = F.least(F.col("_hi"), start + F.lit(block - width_s))
    return (
        blocks.select(key, "_lo", F.explode(F.sequence(start, stop, F.lit(width_s).cast("long"))).alias(label))
        .withColumn(POS, ((F.col(label) - F.col("_lo")) / F.lit(width_s)).cast("long"))
        .drop("_lo")
    )


def gap_fill(resampled: DataFrame, width_s: int, chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Put resampled bars on a complete grid and fill missing prices.

    Buckets without children are added with null ``last_ts`` and
    ``first_up``, zero volume, ``up = -1`` and ``is_gap = true``. Each price
    column is then filled linearly by row position (``series.fill_linear``).
    ``up`` and ``first_up`` keep their pre-fill values. The raw open and
    close stay available as ``raw_open`` / ``raw_close`` and the grid index
    as ``_pos``.
    """
    grid = bucket_grid(resampled, width_s)
    r = resampled.withColumn("_has", F.lit(True))
    joined = grid.join(r, on=["symbol", "bar_end"], how="left").select(
        "symbol", "bar_end", POS, "last_ts", *PRICES,
        F.col("open").alias("raw_open"), F.col("close").alias("raw_close"),
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
        "first_up",
        F.coalesce(F.col("up"), F.lit(-1)).cast("int").alias("up"),
        F.col("_has").isNull().alias("is_gap"),
    )
    return series.fill_linear(joined, ["symbol"], PRICES, chunk_rows=chunk_rows)


GAP_FILLED_COLUMNS = ["symbol", "bar_end", "last_ts", *PRICES, "volume", "first_up", "up", "is_gap"]


def gap_filled(minute_bars: DataFrame, width_s: int = 300) -> DataFrame:
    """Resample close-labelled bars to ``width_s`` and gap-fill them (internal columns kept)."""
    return gap_fill(resample(minute_bars, width_s), width_s)


def cascade(minute_bars: DataFrame, widths=(300, 3600, 86400), materialize=None) -> DataFrame:
    """Bar tiers, each resampled from the gap-filled tier below.

    Only rows of the lower tier that had children (non-null ``last_ts``)
    feed the next tier, with their filled prices and their ``up``. Each
    tier is passed through ``materialize`` (a lineage cut) before the next
    is built from it, so the lower tiers are computed once.
    """
    tiers = []
    current = minute_bars
    for width in widths:
        tier = gap_filled(current, width).select(*GAP_FILLED_COLUMNS)
        if materialize is not None:
            tier = materialize(tier)
        tiers.append(tier.select(F.lit(width).cast("int").alias("width"), *GAP_FILLED_COLUMNS))
        current = tier.filter(F.col("last_ts").isNotNull())
    out = tiers[0]
    for t in tiers[1:]:
        out = out.unionByName(t)
    return out


def infer_period(labels: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Most frequent gap between consecutive distinct labels per series; ties go to the smallest gap.

    A series with one label gets null. Consecutive labels are paired with a
    chunked look-back of one row, and the mode is taken on the small table
    of gap counts.
    """
    d = labels.select(*keys, F.col(label).cast("long").alias("_l")).dropDuplicates([*keys, "_l"])
    d = series.with_position(d, keys, ["_l"], F.floor(F.col("_l") / F.lit(86400 * 7)))

    def build(frame, w):
        return frame.withColumn("_gap", F.col("_l") - F.lag("_l", 1).over(w))

    gaps = series.over_chunks(d, keys, build, behind=1)
    counts = gaps.filter(F.col("_gap").isNotNull()).groupBy(*keys, "_gap").agg(F.count(F.lit(1)).alias("_n"))
    # Highest count first, then smallest gap: one decimal key keeps this a hash aggregate.
    rank = F.col("_n").cast("decimal(38,0)") * _two_64() - F.col("_gap").cast("decimal(38,0)")
    modes = counts.groupBy(*keys).agg(F.max_by("_gap", rank).alias("inferred_period"))
    series_keys = labels.select(*keys).dropDuplicates()
    return series_keys.join(modes, on=keys, how="left")


def trailing_window(bars: DataFrame, seconds: int = 90) -> DataFrame:
    """Per symbol, the bars within ``seconds`` of the newest one, with ``n90``.

    ``n90`` counts the symbol's bars with ``bar_end`` in ``[bar_end - seconds,
    bar_end]``. Only bars within twice that span of the newest can be counted.
    Labels are distinct whole seconds, so a symbol keeps at most
    ``2 * seconds + 1`` rows before the window, however long its series is.
    """
    newest = bars.groupBy("symbol").agg(F.max("bar_end").alias("_newest"))
    recent = bars.join(newest, on="symbol").filter(F.col("bar_end") >= F.col("_newest") - F.lit(2 * seconds))
    w = Window.partitionBy("symbol").orderBy("bar_end").rangeBetween(-seconds, 0)
    counted = recent.withColumn("n90", F.count(F.lit(1)).over(w))
    return counted.filter(F.col("bar_end") >= F.col("_newest") - F.lit(seconds)).drop("_newest")


def last_n_bars(grid_bars: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` newest bars of each symbol of a gap-filled grid, ``rank`` 1 for the newest.

    On a grid the rank follows from the row position and the symbol's row
    count, so no window over the whole series is needed.
    """
    sizes = grid_bars.groupBy("symbol").agg(F.max(POS).alias("_maxpos"))
    return (
        grid_bars.join(sizes, on="symbol")
        .withColumn("rank", (F.col("_maxpos") - F.col(POS) + 1).cast("int"))
        .filter(F.col("rank") <= n)
        .drop("_maxpos")
    )
