"""Signal operators: predictions and bar states in, order intents out.

Nothing here sends an order; each operator returns rows of intended orders
so that a strategy's decisions can be replayed, audited and compared across
the whole history at once. Positions implied by earlier decisions are
carried with the chunked series helpers, never with a per-symbol loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators import features as FT
from tickframe.operators import series
from tickframe.operators.series import CHUNK, POS

UNIT_SAT = 1_000_000  # order unit: 0.01 coin
BAND_RATE = FT.BAND_RATE
CLOUD_WINDOW_S = 90
CLOUD_MIN_BARS = 78  # bars the 90 s buffer needs before the cloud exists


def stop_and_reverse(scored: DataFrame, prediction: str, threshold: float = 1.0, unit_sat: int = UNIT_SAT) -> DataFrame:
    """Long when the predicted ratio is at least ``threshold``, else short; trade only on a change.

    From flat a signal buys or sells one unit; against the current side it
    trades two units (close and reverse); on the same side nothing. A null
    prediction gives no signal and keeps the position. Input must be
    numbered per symbol (``_pos``).
    """
    sig = F.when(F.col(prediction).isNull(), F.lit(None)).when(F.col(prediction) >= threshold, F.lit(1)).otherwise(F.lit(-1))
    d = scored.withColumn("_sig", sig.cast("int"))
    d = series.carry_last(d, ["symbol"], ["_sig"], suffix="_held")

    def build(frame, w):
        return frame.withColumn("_before", F.lag("_sig_held", 1).over(w))

    d = series.over_chunks(d, ["symbol"], build, behind=1)
    order = F.col("_sig").isNotNull() & (F.col("_before").isNull() | (F.col("_before") != F.col("_sig")))
    size = F.when(F.col("_before").isNull(), F.lit(unit_sat)).otherwise(F.lit(2 * unit_sat)).cast("long")
    return d.filter(order).select("symbol", "bar_end", F.when(F.col("_sig") > 0, "BUY").otherwise("SELL").alias("side"),
                                  size.alias("size_sat"))


def vote_target_units(vote_sum: Column) -> Column:
    """Target position in units from a sum of five +-1 votes: +-1, +-3, +-5 map to +-1, +-2, +-3."""
    return (F.signum(vote_sum) * ((F.abs(vote_sum) + 1) / 2)).cast("long")


def ensemble_rebalance(bars: DataFrame, votes: list[Column], unit_sat: int = UNIT_SAT, first_pos: int = 0) -> DataFrame:
    """Sum the votes into a target position and emit the order that reaches it from the previous target.

    ``votes`` are Column expressions evaluated inside a chunk window (they
    may use ``lag``); rows before ``first_pos`` cast no vote. The position
    starts at zero on the first voting row.
    """
    n_back = len(votes)

    def build(frame, w):
        s = None
        for v in votes:
            e = v(w)
            s = e if s is None else s + e
        frame = frame.withColumn("vote_sum", F.when(F.col(POS) >= first_pos, s).cast("int"))
        frame = frame.withColumn("target_sat", vote_target_units(F.col("vote_sum")) * F.lit(unit_sat))
        return frame.withColumn("_prev_target", F.lag("target_sat", 1).over(w))

    d = series.over_chunks(bars, ["symbol"], build, behind=n_back + 1)
    d = d.filter(F.col("vote_sum").isNotNull())
    prev = F.when(F.col(POS) == first_pos, F.lit(0)).otherwise(F.coalesce(F.col("_prev_target"), F.lit(0)))
    order = (F.col("target_sat") - prev).cast("long")
    return d.withColumn("_order", order).filter(F.col("_order") != 0).select(
        "symbol", "bar_end", "vote_sum", F.col("target_sat").cast("long").alias("target_sat"),
        F.when(F.col("_order") > 0, "BUY").otherwise("SELL").alias("side"), F.abs("_order").cast("long").alias("size_sat"))


def cloud_breakouts(bars: DataFrame, window_s: int = CLOUD_WINDOW_S, min_bars: int = CLOUD_MIN_BARS,
                    unit_sat: int = UNIT_SAT, chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Ichimoku cloud breakout orders on bars held in a trailing ``window_s`` buffer.

    The cloud state of a bar (close above both spans: ``signal4``; below
    both: ``signal6``) exists only once the buffer holds ``min_bars`` bars,
    and the previous bar's state only once it holds one more; missing
    states count as 0. Buy when the above-cloud state switches on or the
    below-cloud state switches off; otherwise sell on the reverse. The limit
    price is the next bar's open. Bars must be numbered per symbol.
    """
    cloud = {"conversion", "base", "span1", "span2", "signal4", "signal6"}

    def build(frame, w):
        frame = FT._window_pass(frame, w, cloud)
        rw = Window.partitionBy("symbol", CHUNK).orderBy("bar_end").rangeBetween(-window_s, 0)
        frame = frame.withColumn("_n", F.count(F.lit(1)).over(rw))
        frame = frame.withColumn("_p4", F.lag("signal4", 1).over(w)).withColumn("_p6", F.lag("signal6", 1).over(w))
        return frame.withColumn("limit_price", F.lead("open", 1).over(w))

    d = series.over_chunks(bars, ["symbol"], build, behind=max(FT.BEHIND, window_s + 1), ahead=1, chunk_rows=chunk_rows)
    cur_ok, prev_ok = F.col("_n") >= min_bars, F.col("_n") >= min_bars + 1
    s4 = F.when(cur_ok, F.col("signal4")).otherwise(0) - F.when(prev_ok, F.coalesce(F.col("_p4"), F.lit(0))).otherwise(0)
    s6 = F.when(cur_ok, F.col("signal6")).otherwise(0) - F.when(prev_ok, F.coalesce(F.col("_p6"), F.lit(0))).otherwise(0)
    side = F.when((s4 == 1) | (s6 == -1), "BUY").when((s4 == -1) | (s6 == 1), "SELL")
    return d.withColumn("side", side).filter(F.col("side").isNotNull()).select(
        "symbol", "bar_end", "side", F.lit(unit_sat).cast("long").alias("size_sat"), "limit_price")


def band_quotes(scored: DataFrame, predicted: str, rate: float = BAND_RATE, unit_sat: int = UNIT_SAT) -> DataFrame:
    """Where a band touch is predicted, a bid below and an ask above the close, truncated to whole yen."""
    q = scored.filter(F.coalesce(F.col(predicted), F.lit(False)))
    legs = F.array(
        F.struct(F.lit("BUY").alias("side"), (F.col("close") * F.lit(1 - rate)).cast("long").alias("price")),
        F.struct(F.lit("SELL").alias("side"), (F.col("close") * F.lit(1 + rate)).cast("long").alias("price")),
    )
    return q.select("symbol", "bar_end", F.inline(legs)).select(
        "symbol", "bar_end", "side", "price", F.lit(unit_sat).cast("long").alias("size_sat"))


def running_rate(numbered: DataFrame, flag: str) -> DataFrame:
    """Share of rows so far (inclusive) with ``flag`` set, per symbol."""
    d = numbered.withColumn("_q", F.col(flag).cast("long"))
    d = series.running_sum(d, ["symbol"], ["_q"])
    return d.withColumn("rate", F.col("_q_cum") / (F.col(POS) + 1)).drop("_q", "_q_cum")
