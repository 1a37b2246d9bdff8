"""Feature jobs: bar features of the five-minute archive tier, feature tables and strategy rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.operators import features as FT
from tickframe.plans.bars import (
    GAP_FILLED_CTE_SQL,
    MINUTE_BARS_CTE_SQL,
    RESAMPLE_CTE_SQL,
    _minute_bars,
    five_minute_bars,
)
from tickframe.session import materialize, scratch_path

# Features and label of the shipped five-minute strategy.
STRATEGY_FEATURES = ["macd_s_o", "up", "first_up", "c_o", "c_1_c", "h_o", "l_o"]
STRATEGY_LABEL = "target_c_c"


def _five_minute_features(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return FT.select_features(five_minute_bars(spark, data_dir), columns, 300)


def bar_direction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction and sign-line flags of each five-minute bar, on prices before filling."""
    return _five_minute_features(spark, data_dir, FT.DIRECTION)


def price_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios of each bar's prices to its open and close, range ratios and the band-touch flag."""
    return _five_minute_features(spark, data_dir, FT.RATIOS)


def lag_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of the 12 previous bars over the current close (48 columns)."""
    return _five_minute_features(spark, data_dir, FT.LAG_RATIOS)


def sign_line_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling sums of bar direction over the last 3, 6 and 12 bars."""
    return _five_minute_features(spark, data_dir, FT.SIGN_SUMS)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-bar Bollinger bands of close (two population deviations) and band breaks."""
    return _five_minute_features(spark, data_dir, FT.BOLLINGER)


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short, medium and long MACD lines of close and of the close/open series."""
    return _five_minute_features(spark, data_dir, FT.MACD)


def atr_rsi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder 14-bar ATR, its open-relative variant, and 14-bar RSI."""
    return _five_minute_features(spark, data_dir, FT.ATR_RSI)


def ichimoku_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ichimoku lines, lagged spans, the forward late span, crossings and cloud signals."""
    return _five_minute_features(spark, data_dir, FT.ICHIMOKU)


def next_bar_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bar labels: next prices, their ratios, next direction and next band touch."""
    return _five_minute_features(spark, data_dir, FT.TARGETS)


def strategy_rows(bars: DataFrame, features: list[str], label: str, width_s: int = 300,
                  require_label: bool = True) -> DataFrame:
    """One strategy's features and label in the order asked; incomplete rows dropped."""
    cols = [*features, label]
    rows = FT.select_features(bars, cols, width_s)
    return FT.drop_incomplete(rows, cols if require_label else features)


def strategy_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-minute strategy's seven features and its label, complete rows only."""
    return strategy_rows(five_minute_bars(spark, data_dir), STRATEGY_FEATURES, STRATEGY_LABEL)


FEATURE_TABLE_COLUMNS = [c for c in FT.ALL_FEATURES if c != "late_span"] + ["first_up", "late_span"]


def tier_features(tier: DataFrame, width_s: int) -> DataFrame:
    """Full feature table of one gap-filled tier: bars, every feature and every label."""
    feats = FT.build_features(tier, FT.ALL_FEATURES, width_s)
    base = ["symbol", "bar_end", "last_ts", "open", "high", "low", "close", "volume", "is_gap"]
    names = [c for c in FT.ALL_FEATURES if c not in base]
    return feats.select(F.lit(width_s).cast("int").alias("timeframe"), *base, "first_up", *names)


def write_feature_tables(tables: DataFrame, path: str) -> DataFrame:
    """Write feature tables partitioned by timeframe, replacing only the timeframes present."""
    (tables.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("timeframe").parquet(path))
    return tables.sparkSession.read.parquet(path)


def feature_table_build(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The batch feature job: minute archive to 5-minute, hourly and daily feature tables.

    Each tier is resampled from the gap-filled tier below (checkpointed), its
    features and labels are computed, and the tables are written
    partitioned by timeframe. Returns the written tables.
    """
    minute = _minute_bars(spark, data_dir)
    tables = None
    current = minute
    for width in (300, 3600, 86400):
        tier = materialize(B.gap_filled(current, width))
        t = tier_features(tier, width)
        tables = t if tables is None else tables.unionByName(t)
        current = tier.filter(F.col("last_ts").isNotNull()).select(*B.GAP_FILLED_COLUMNS)
    return write_feature_tables(tables, out_path or scratch_path(spark, "feature-tables"))


def minute_feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every feature and label of gap-filled minute bars for every symbol, written by timeframe."""
    minute = B.gap_filled(_minute_bars(spark, data_dir), 60)
    return write_feature_tables(tier_features(minute, 60), out_path or scratch_path(spark, "minute-features"))


# Window features of the five-minute tier in DuckDB, over the gap-filled CTE ``gf``.
WINDOW_FEATURES_CTE_SQL = r"""
wf AS (
  SELECT gf.*,
    CAST(up AS INTEGER) AS up_i,
    CAST(CASE WHEN raw_open <= raw_close THEN 1 ELSE 0 END AS INTEGER) AS positive_line,
    CAST(CASE WHEN raw_open > raw_close THEN -1 ELSE 0 END AS INTEGER) AS negative_line,
    CAST(CASE WHEN up = first_up THEN 1 ELSE -1 END AS INTEGER) AS same_dir,
    open / nullif(open, 0) AS o_o, high / nullif(open, 0) AS h_o, low / nullif(open, 0) AS l_o, close / nullif(open, 0) AS c_o,
    open / nullif(close, 0) AS o_c, high / nullif(close, 0) AS h_c, low / nullif(close, 0) AS l_c, close / nullif(close, 0) AS c_c,
    coalesce(high >= open * (1 + 0.00035) AND low <= open * (1 - 0.00035), false) AS over,
    CASE WHEN pos >= 2 THEN CAST(sum(up) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS INTEGER) END AS sign3,
    CASE WHEN pos >= 5 THEN CAST(sum(up) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS INTEGER) END AS sign6,
    CASE WHEN pos >= 11 THEN CAST(sum(up) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS INTEGER) END AS sign12,
    CASE WHEN pos >= 8 THEN avg(close) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) END AS bb_middle,
    CASE WHEN pos >= 8 THEN stddev_pop(close) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) END AS bb_sd,
    CASE WHEN pos >= 8 THEN (max(high) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) + min(low) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)) / 2 END AS conversion,
    CASE WHEN pos >= 25 THEN (max(high) OVER (w ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) + min(low) OVER (w ROWS BETWEEN 25 PRECEDING AND CURRENT ROW)) / 2 END AS base,
    CASE WHEN pos >= 51 THEN (max(high) OVER (w ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) + min(low) OVER (w ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)) / 2 END AS mid52,
    lead(close, 26) OVER w AS late_span,
    lead(open) OVER w AS n_open, lead(high) OVER w AS n_high, lead(low) OVER w AS n_low, lead(close) OVER w AS n_close,
    lead(pos) OVER w AS n_pos
  FROM gf
  WINDOW w AS (PARTITION BY symbol ORDER BY pos)
),
ichi AS (
  SELECT *, lag((conversion + base) / 2, 26) OVER w AS span1, lag(mid52, 26) OVER w AS span2
  FROM wf WINDOW w AS (PARTITION BY symbol ORDER BY pos)
),
ichi2 AS (
  SELECT *,
    CAST(CASE WHEN conversion > base THEN 1 ELSE 0 END AS INTEGER) AS signal2,
    CAST(CASE WHEN close > span1 AND close > span2 THEN 1 ELSE 0 END AS INTEGER) AS signal4,
    CAST(CASE WHEN close < span1 AND close < span2 THEN 1 ELSE 0 END AS INTEGER) AS signal6
  FROM ichi
),
ichi3 AS (
  SELECT *,
    CAST(signal2 - lag(signal2) OVER w AS INTEGER) AS signal1,
    CAST(signal4 - lag(signal4) OVER w AS INTEGER) AS signal3,
    CAST(signal6 - lag(signal6) OVER w AS INTEGER) AS signal5
  FROM ichi2 WINDOW w AS (PARTITION BY symbol ORDER BY pos)
)"""

_FEATURE_PREFIX_SQL = "WITH " + MINUTE_BARS_CTE_SQL + "," + RESAMPLE_CTE_SQL + "," + GAP_FILLED_CTE_SQL + "," + WINDOW_FEATURES_CTE_SQL

BAR_DIRECTION_FLAGS_SQL = _FEATURE_PREFIX_SQL + r"""
SELECT symbol, bar_end, up, positive_line, negative_line, CAST(positive_line + negative_line AS INTEGER) AS sign_line, same_dir FROM ichi3
"""

PRICE_RATIO_FEATURES_SQL = _FEATURE_PREFIX_SQL + r"""
SELECT symbol, bar_end, o_o, h_o, l_o, c_o, o_c, h_c, l_c, c_c, h_o - l_o AS hl_o, h_c - l_c AS hl_c, over FROM ichi3
"""

SIGN_LINE_SUMS_SQL = _FEATURE_PREFIX_SQL + r"""
SELECT symbol, bar_end, sign3, sign6, sign12 FROM ichi3
"""

BOLLINGER_BANDS_SQL = _FEATURE_PREFIX_SQL + r"""
SELECT symbol, bar_end, bb_middle, bb_middle + 2 * bb_sd AS bb_upper, bb_middle - 2 * bb_sd AS bb_lower,
       coalesce(close > bb_middle + 2 * bb_sd, false) AS bb_over, coalesce(close < bb_middle - 2 * bb_sd, false) AS bb_under
FROM ichi3
"""

ICHIMOKU_FEATURES_SQL = _FEATURE_PREFIX_SQL + r"""
SELECT symbol, bar_end, conversion, base, span1, span2, late_span, signal1, signal2, signal3, signal4, signal5, signal6 FROM ichi3
"""

NEXT_BAR_TARGETS_SQL = _FEATURE_PREFIX_SQL + r"""
SELECT symbol, bar_end, n_open AS target_open, n_high AS target_high, n_low AS target_low, n_close AS target_close,
  n_open / nullif(open, 0) AS target_o_o, n_high / nullif(open, 0) AS target_h_o, n_low / nullif(open, 0) AS target_l_o, n_close / nullif(open, 0) AS target_c_o,
  n_open / nullif(close, 0) AS target_o_c, n_high / nullif(close, 0) AS target_h_c, n_low / nullif(close, 0) AS target_l_c, n_close / nullif(close, 0) AS target_c_c,
  CAST(CASE WHEN n_pos IS NULL THEN NULL WHEN n_open <= n_close THEN 1 ELSE -1 END AS INTEGER) AS target_up,
  CASE WHEN n_pos IS NULL THEN NULL ELSE coalesce(n_high >= n_open * (1 + 0.00035) AND n_low <= n_open * (1 - 0.00035), false) END AS target_over
FROM ichi3
"""

LAG_RATIO_FEATURES_SQL = _FEATURE_PREFIX_SQL + """
SELECT symbol, bar_end, """ + ", ".join(
    f"lag({p}, {i}) OVER w / nullif(close, 0) AS {p[0]}_{i}_c" for i in range(1, 13) for p in ("open", "high", "low", "close")
) + """
FROM ichi3 WINDOW w AS (PARTITION BY symbol ORDER BY pos)
"""
