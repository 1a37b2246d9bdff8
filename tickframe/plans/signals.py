"""Signal jobs: replay the strategies' decision rules over the stored bars.

The rules take predictions as input columns. The jobs here feed them naive
baseline predictors computed from the bars themselves (persistence of the
current bar's move or band touch, the last five directions as votes), which
is how a rule is checked before a model is attached; the model-driven
versions live in ``plans.models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import features as FT
from tickframe.operators import series
from tickframe.operators import signals as S
from tickframe.plans.bars import GAP_FILLED_CTE_SQL, MINUTE_BARS_CTE_SQL, RESAMPLE_CTE_SQL, TRADES_CTE_SQL, five_minute_bars, second_bars
from tickframe.plans.features import WINDOW_FEATURES_CTE_SQL

ENSEMBLE_SIZE = 5


def _bars_with(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return FT.build_features(five_minute_bars(spark, data_dir), columns, 300)


def threshold_reversal_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-and-reverse orders from a persistence forecast of the next close/open ratio (the bar's own c_o)."""
    return S.stop_and_reverse(_bars_with(spark, data_dir, ["c_o"]), "c_o")


def _vote(i: int):
    return lambda w: F.col("up") if i == 0 else F.lag("up", i).over(w)


def ensemble_vote_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five direction votes (the last five bars' directions) set a target position; rebalance to it."""
    votes = [_vote(i) for i in range(ENSEMBLE_SIZE)]
    return S.ensemble_rebalance(five_minute_bars(spark, data_dir), votes, first_pos=ENSEMBLE_SIZE - 1)


def numbered_second_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = second_bars(spark, data_dir)
    return series.with_position(bars, ["symbol"], ["bar_end"], F.floor(F.col("bar_end") / F.lit(86400)))


def cloud_signal_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ichimoku cloud breakout orders on one-second bars held in a 90-second buffer."""
    return S.cloud_breakouts(numbered_second_bars(spark, data_dir))


def band_quote_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes around the close where a band touch is predicted (persistence: the bar's own touch)."""
    return S.band_quotes(_bars_with(spark, data_dir, ["over"]), "over")


def running_quote_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of five-minute decisions so far that produced a quote, per symbol."""
    bars = _bars_with(spark, data_dir, ["over"]).withColumn("quoted", F.col("over").cast("int"))
    return S.running_rate(bars, "quoted").select("symbol", "bar_end", "quoted", "rate")


_SIGNAL_PREFIX_SQL = "WITH " + MINUTE_BARS_CTE_SQL + "," + RESAMPLE_CTE_SQL + "," + GAP_FILLED_CTE_SQL + "," + WINDOW_FEATURES_CTE_SQL

THRESHOLD_REVERSAL_ORDERS_SQL = _SIGNAL_PREFIX_SQL + r""",
sg AS (SELECT symbol, bar_end, pos, CASE WHEN c_o IS NULL THEN NULL WHEN c_o >= 1.0 THEN 1 ELSE -1 END AS sig FROM ichi3),
pv AS (SELECT *, last_value(sig IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM sg)
SELECT symbol, bar_end, CASE WHEN sig > 0 THEN 'BUY' ELSE 'SELL' END AS side,
       CAST(CASE WHEN before IS NULL THEN 1000000 ELSE 2000000 END AS BIGINT) AS size_sat
FROM pv WHERE sig IS NOT NULL AND (before IS NULL OR before <> sig)
"""

ENSEMBLE_VOTE_REBALANCE_SQL = _SIGNAL_PREFIX_SQL + r""",
v AS (SELECT symbol, bar_end, pos, up + lag(up, 1) OVER w + lag(up, 2) OVER w + lag(up, 3) OVER w + lag(up, 4) OVER w AS s
      FROM ichi3 WINDOW w AS (PARTITION BY symbol ORDER BY pos)),
t AS (SELECT *, CAST(sign(s) * ((abs(s) + 1) // 2) AS BIGINT) * 1000000 AS target_sat FROM v WHERE pos >= 4),
o AS (SELECT *, target_sat - coalesce(lag(target_sat) OVER (PARTITION BY symbol ORDER BY pos), 0) AS ord FROM t)
SELECT symbol, bar_end, CAST(s AS INTEGER) AS vote_sum, target_sat, CASE WHEN ord > 0 THEN 'BUY' ELSE 'SELL' END AS side,
       CAST(abs(ord) AS BIGINT) AS size_sat
FROM o WHERE ord <> 0
"""

BAND_QUOTE_ORDERS_SQL = _SIGNAL_PREFIX_SQL + r"""
SELECT symbol, bar_end, 'BUY' AS side, CAST(trunc(close * (1 - 0.00035)) AS BIGINT) AS price, CAST(1000000 AS BIGINT) AS size_sat FROM ichi3 WHERE over
UNION ALL
SELECT symbol, bar_end, 'SELL', CAST(trunc(close * (1 + 0.00035)) AS BIGINT), CAST(1000000 AS BIGINT) FROM ichi3 WHERE over
"""

RUNNING_QUOTE_RATE_SQL = _SIGNAL_PREFIX_SQL + r"""
SELECT symbol, bar_end, CAST(over AS INTEGER) AS quoted,
       avg(CAST(over AS INTEGER)) OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rate
FROM ichi3
"""

CLOUD_SIGNAL_ORDERS_SQL = "WITH " + TRADES_CTE_SQL + r""",
sb AS (
  SELECT symbol, (ts_us + 999999) // 1000000 AS bar_end,
         arg_min(price, struct_pack(t := ts_us, i := trade_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, struct_pack(t := ts_us, i := trade_id)) AS close
  FROM trades GROUP BY 1, 2
),
n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_end) - 1 AS pos FROM sb),
w1 AS (
  SELECT *,
    CASE WHEN pos >= 8 THEN (max(high) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) + min(low) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)) / 2 END AS conversion,
    CASE WHEN pos >= 25 THEN (max(high) OVER (w ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) + min(low) OVER (w ROWS BETWEEN 25 PRECEDING AND CURRENT ROW)) / 2 END AS base,
    CASE WHEN pos >= 51 THEN (max(high) OVER (w ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) + min(low) OVER (w ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)) / 2 END AS mid52,
    count(*) OVER (PARTITION BY symbol ORDER BY bar_end RANGE BETWEEN 90 PRECEDING AND CURRENT ROW) AS n90,
    lead(open) OVER w AS limit_price
  FROM n WINDOW w AS (PARTITION BY symbol ORDER BY pos)
),
w2 AS (SELECT *, lag((conversion + base) / 2, 26) OVER w AS span1, lag(mid52, 26) OVER w AS span2 FROM w1 WINDOW w AS (PARTITION BY symbol ORDER BY pos)),
w3 AS (SELECT *, CASE WHEN close > span1 AND close > span2 THEN 1 ELSE 0 END AS s4, CASE WHEN close < span1 AND close < span2 THEN 1 ELSE 0 END AS s6 FROM w2),
w4 AS (SELECT *, lag(s4) OVER w AS p4, lag(s6) OVER w AS p6 FROM w3 WINDOW w AS (PARTITION BY symbol ORDER BY pos)),
w5 AS (SELECT *,
    (CASE WHEN n90 >= 78 THEN s4 ELSE 0 END) - (CASE WHEN n90 >= 79 THEN coalesce(p4, 0) ELSE 0 END) AS sig3,
    (CASE WHEN n90 >= 78 THEN s6 ELSE 0 END) - (CASE WHEN n90 >= 79 THEN coalesce(p6, 0) ELSE 0 END) AS sig5 FROM w4)
SELECT symbol, bar_end, CASE WHEN sig3 = 1 OR sig5 = -1 THEN 'BUY' ELSE 'SELL' END AS side, CAST(1000000 AS BIGINT) AS size_sat, limit_price
FROM w5 WHERE sig3 = 1 OR sig5 = -1 OR sig3 = -1 OR sig5 = 1
"""
