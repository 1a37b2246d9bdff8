"""Bar jobs: trade tape and minute archive to bars, tiers, buffers and pages.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected. ``*_SQL`` constants state the same result
in DuckDB SQL over the same tables and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import local_month_label, time_slot
from tickframe.operators import bars as B
from tickframe.operators import series
from tickframe.session import materialize
from tickframe.sources.tables import read_table
from tickframe.sources.trades import clean_trades, typed_trades

# Trades in DuckDB: one row per trade id, exchange time text read as UTC
# microseconds (fraction truncated to 6 digits), size in satoshi.
TRADES_CTE_SQL = r"""
trades AS (
  SELECT trade_id, symbol, side, price,
         CAST(round_even(round_even(size, 8) * 100000000, 0) AS BIGINT) AS size_sat,
         epoch_us(CAST(substr(exec_date, 1, 19) AS TIMESTAMP))
           + CAST(rpad(substr(regexp_extract(exec_date, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) AS ts_us,
         buy_child_order_acceptance_id, sell_child_order_acceptance_id
  FROM (SELECT DISTINCT ON (trade_id) * FROM executions)
)"""

# Close-labelled minute bars of the archive in DuckDB.
MINUTE_BARS_CTE_SQL = r"""
minute_bars AS (
  SELECT symbol, CAST(timestamp + 60 AS BIGINT) AS bar_end, open, high, low, close, volume
  FROM (SELECT DISTINCT ON (symbol, timestamp) * FROM minute_archive)
)"""


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_trades(read_table(spark, data_dir, "executions"))


def _minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.archive_minute_bars(read_table(spark, data_dir, "minute_archive"))


def hourly_return_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars per symbol from trades, with direction, close/open and next-bar return.

    ``next_c_c`` is the next existing bar's close over this close (null on a
    symbol's last bar); hours without trades give no bar and are not filled.
    """
    bars = B.trades_to_bars(_trades(spark, data_dir), 3600)
    numbered = series.with_position(bars, ["symbol"], ["bar_end"], F.floor(F.col("bar_end") / F.lit(3600 * 24 * 64)))

    def build(frame, w):
        return frame.withColumn("next_c_c", F.try_divide(F.lead("close", 1).over(w), F.col("close")))

    out = series.over_chunks(numbered, ["symbol"], build, ahead=1)
    return out.select(
        "symbol", "bar_end", "open", "high", "low", "close", "volume_sat",
        B.direction(F.col("open"), F.col("close")).alias("up"),
        F.try_divide(F.col("close"), F.col("open")).alias("c_o"),
        "next_c_c",
    )


HOURLY_RETURN_SLICE_SQL = "WITH " + TRADES_CTE_SQL + r""",
b AS (
  SELECT symbol, ((ts_us + 3599999999) // 3600000000) * 3600 AS bar_end,
         arg_min(price, struct_pack(t := ts_us, i := trade_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, struct_pack(t := ts_us, i := trade_id)) AS close, CAST(sum(size_sat) AS BIGINT) AS volume_sat
  FROM trades GROUP BY 1, 2
)
SELECT symbol, bar_end, open, high, low, close, volume_sat,
       CAST(CASE WHEN open <= close THEN 1 ELSE -1 END AS INTEGER) AS up,
       close / nullif(open, 0) AS c_o,
       lead(close) OVER (PARTITION BY symbol ORDER BY bar_end) / nullif(close, 0) AS next_c_c
FROM b
"""


def second_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-second OHLC bars labelled by the ceiling second, with volume and trade count."""
    return B.trades_to_bars(_trades(spark, data_dir), 1).select(
        "symbol", "bar_end", "open", "high", "low", "close", "volume_sat", "trades")


SECOND_BARS_SQL = "WITH " + TRADES_CTE_SQL + r"""
SELECT symbol, (ts_us + 999999) // 1000000 AS bar_end,
       arg_min(price, struct_pack(t := ts_us, i := trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, struct_pack(t := ts_us, i := trade_id)) AS close,
       CAST(sum(size_sat) AS BIGINT) AS volume_sat, count(*) AS trades
FROM trades GROUP BY 1, 2
"""


def minute_bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor-labelled minute bars with volume and first and last trade id."""
    return B.trades_to_bars(_trades(spark, data_dir), 60, label="open", trade_ids=True).select(
        "symbol", "bar_start", "open", "high", "low", "close", "volume_sat", "first_trade_id", "last_trade_id")


MINUTE_BARS_FROM_TRADES_SQL = "WITH " + TRADES_CTE_SQL + r"""
SELECT symbol, (ts_us // 60000000) * 60 AS bar_start,
       arg_min(price, struct_pack(t := ts_us, i := trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, struct_pack(t := ts_us, i := trade_id)) AS close,
       CAST(sum(size_sat) AS BIGINT) AS volume_sat, min(trade_id) AS first_trade_id, max(trade_id) AS last_trade_id
FROM trades GROUP BY 1, 2
"""


def minute_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute archive as one close-labelled bar per symbol and minute."""
    return _minute_bars(spark, data_dir)


MINUTE_ARCHIVE_LOAD_SQL = "WITH " + MINUTE_BARS_CTE_SQL + "\nSELECT * FROM minute_bars"


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars from archive minute bars, with last child label and first child direction."""
    return B.resample(_minute_bars(spark, data_dir), 300).select(
        "symbol", "bar_end", "last_ts", "open", "high", "low", "close", "volume", "first_up", "up")


RESAMPLE_CTE_SQL = r"""
r5 AS (
  SELECT symbol, ((bar_end + 299) // 300) * 300 AS bar_end, max(bar_end) AS last_ts,
         arg_min(open, bar_end) FILTER (WHERE open IS NOT NULL) AS open,
         max(high) AS high, min(low) AS low,
         arg_max(close, bar_end) FILTER (WHERE close IS NOT NULL) AS close,
         sum(volume) AS volume,
         CAST(arg_min(CASE WHEN open <= close THEN 1 ELSE -1 END, bar_end) AS INTEGER) AS first_up
  FROM minute_bars GROUP BY 1, 2
)"""

RESAMPLE_BARS_SQL = "WITH " + MINUTE_BARS_CTE_SQL + "," + RESAMPLE_CTE_SQL + r"""
SELECT symbol, bar_end, last_ts, open, high, low, close, volume, first_up,
       CAST(CASE WHEN open <= close THEN 1 ELSE -1 END AS INTEGER) AS up
FROM r5
"""


def five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled five-minute bars of the archive, with internal columns (``_pos``, raw prices)."""
    return B.gap_filled(_minute_bars(spark, data_dir), 300)


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars on a complete grid, empty buckets added and prices interpolated."""
    return five_minute_bars(spark, data_dir).select(*B.GAP_FILLED_COLUMNS)


GAP_FILLED_CTE_SQL = r"""
grid AS (
  SELECT symbol, unnest(range(min(bar_end), max(bar_end) + 300, 300)) AS bar_end FROM r5 GROUP BY symbol
),
g AS (
  SELECT grid.symbol, grid.bar_end,
         row_number() OVER (PARTITION BY grid.symbol ORDER BY grid.bar_end) - 1 AS pos,
         r5.last_ts, r5.open, r5.high, r5.low, r5.close, coalesce(r5.volume, 0.0) AS volume, r5.first_up,
         CAST(CASE WHEN r5.open <= r5.close THEN 1 ELSE -1 END AS INTEGER) AS up,
         r5.last_ts IS NULL AND r5.volume IS NULL AS is_gap
  FROM grid LEFT JOIN r5 USING (symbol, bar_end)
),
nb AS (
  SELECT *,
    last_value(CASE WHEN open IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS po, last_value(open IGNORE NULLS) OVER wp AS vo,
    first_value(CASE WHEN open IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS no_, first_value(open IGNORE NULLS) OVER wn AS wo,
    last_value(CASE WHEN high IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS ph, last_value(high IGNORE NULLS) OVER wp AS vh,
    first_value(CASE WHEN high IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS nh, first_value(high IGNORE NULLS) OVER wn AS wh,
    last_value(CASE WHEN low IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS pl, last_value(low IGNORE NULLS) OVER wp AS vl,
    first_value(CASE WHEN low IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS nl, first_value(low IGNORE NULLS) OVER wn AS wl,
    last_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS pc, last_value(close IGNORE NULLS) OVER wp AS vc,
    first_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS nc, first_value(close IGNORE NULLS) OVER wn AS wc
  FROM g
  WINDOW wp AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wn AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
gf AS (
  SELECT symbol, bar_end, pos, last_ts,
    open AS raw_open, close AS raw_close,
    CASE WHEN open IS NOT NULL THEN open WHEN po IS NOT NULL AND no_ IS NOT NULL THEN vo + (wo - vo) * (pos - po) / (no_ - po) WHEN po IS NOT NULL THEN vo ELSE wo END AS open,
    CASE WHEN high IS NOT NULL THEN high WHEN ph IS NOT NULL AND nh IS NOT NULL THEN vh + (wh - vh) * (pos - ph) / (nh - ph) WHEN ph IS NOT NULL THEN vh ELSE wh END AS high,
    CASE WHEN low IS NOT NULL THEN low WHEN pl IS NOT NULL AND nl IS NOT NULL THEN vl + (wl - vl) * (pos - pl) / (nl - pl) WHEN pl IS NOT NULL THEN vl ELSE wl END AS low,
    CASE WHEN close IS NOT NULL THEN close WHEN pc IS NOT NULL AND nc IS NOT NULL THEN vc + (wc - vc) * (pos - pc) / (nc - pc) WHEN pc IS NOT NULL THEN vc ELSE wc END AS close,
    volume, first_up, up, is_gap
  FROM nb
)"""

GAP_FILLED_BARS_SQL = "WITH " + MINUTE_BARS_CTE_SQL + "," + RESAMPLE_CTE_SQL + "," + GAP_FILLED_CTE_SQL + r"""
SELECT symbol, bar_end, last_ts, open, high, low, close, volume, first_up, up, is_gap FROM gf
"""


def bar_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute, hourly and daily tiers, each built from the gap-filled tier below.

    Each tier is checkpointed before the next one reads it.
    """
    return B.cascade(_minute_bars(spark, data_dir), materialize=materialize)


def infer_bar_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent label gap of every stored bar series (archive, chart pages, vendor pages)."""
    from tickframe.sources.pages import decode_chart_pages, decode_vendor_pages

    archive = _minute_bars(spark, data_dir).select(
        F.lit("archive").alias("source"), "symbol", F.lit(60).alias("period"), F.col("bar_end").alias("label"))
    pages = read_table(spark, data_dir, "chart_pages")
    chart = decode_chart_pages(pages).select(F.lit("chart").alias("source"), "symbol", "period", F.col("bar_ts").alias("label"))
    vendor = decode_vendor_pages(pages).select(F.lit("vendor").alias("source"), "symbol", "period", F.col("bar_ts").alias("label"))
    labels = archive.unionByName(chart).unionByName(vendor).withColumn("period", F.col("period").cast("int"))
    return B.infer_period(labels, ["source", "symbol", "period"], "label").select(
        "source", "symbol", "period", F.col("inferred_period").cast("long").alias("inferred_period"))


def trailing_bar_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's one-second bars within 90 seconds of its newest bar, with the 90-second bar count."""
    bars = second_bars(spark, data_dir)
    return B.trailing_window(bars, 90).select(
        "symbol", "bar_end", "open", "high", "low", "close", "volume_sat", "trades", "n90")


TRAILING_BAR_BUFFER_SQL = "WITH " + TRADES_CTE_SQL + r""",
sb AS (
  SELECT symbol, (ts_us + 999999) // 1000000 AS bar_end,
         arg_min(price, struct_pack(t := ts_us, i := trade_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, struct_pack(t := ts_us, i := trade_id)) AS close,
         CAST(sum(size_sat) AS BIGINT) AS volume_sat, count(*) AS trades
  FROM trades GROUP BY 1, 2
),
c AS (
  SELECT *, count(*) OVER (PARTITION BY symbol ORDER BY bar_end RANGE BETWEEN 90 PRECEDING AND CURRENT ROW) AS n90,
         max(bar_end) OVER (PARTITION BY symbol) AS newest
  FROM sb
)
SELECT symbol, bar_end, open, high, low, close, volume_sat, trades, n90 FROM c WHERE bar_end >= newest - 90
"""


def last_bars_per_symbol(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The ``n`` newest gap-filled five-minute bars per symbol, the rows a live decision scores."""
    return B.last_n_bars(five_minute_bars(spark, data_dir), n).select(
        "symbol", "bar_end", "rank", "last_ts", "open", "high", "low", "close", "volume", "is_gap")


LAST_BARS_PER_SYMBOL_SQL = "WITH " + MINUTE_BARS_CTE_SQL + "," + RESAMPLE_CTE_SQL + "," + GAP_FILLED_CTE_SQL + r""",
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY bar_end DESC) AS INTEGER) AS rank FROM gf)
SELECT symbol, bar_end, rank, last_ts, open, high, low, close, volume, is_gap FROM rk WHERE rank <= 500
"""


def trade_page_before(spark: SparkSession, data_dir: str, symbol: str = "FX_KRN_JPY", n: int = 500) -> DataFrame:
    """The ``n`` newest trades of a symbol below the median trade id of that symbol, newest first.

    Row positions of the symbol's distinct ids (from per-block counts) give
    the lower median and the page without a global sort or a collect.
    """
    trades = clean_trades(read_table(spark, data_dir, "executions").filter(F.col("symbol") == symbol))
    numbered = series.with_position(trades, ["symbol"], ["trade_id"], F.floor(F.col("trade_id") / F.lit(1 << 24)))
    stats = numbered.groupBy("symbol").agg(F.count(F.lit(1)).alias("_k"))
    median_pos = F.floor((F.col("_k") - 1) / 2)
    page = numbered.join(stats, on="symbol").withColumn("rank", (median_pos - F.col(series.POS)).cast("int"))
    return page.filter((F.col("rank") >= 1) & (F.col("rank") <= n)).select(
        "trade_id", "rank", "ts", "price", "size_sat", "side")


TRADE_PAGE_BEFORE_SQL = "WITH " + TRADES_CTE_SQL + r""",
s AS (SELECT * FROM trades WHERE symbol = 'FX_KRN_JPY'),
m AS (SELECT trade_id AS before_id FROM (SELECT trade_id, row_number() OVER (ORDER BY trade_id) AS rn, count(*) OVER () AS k FROM s) WHERE rn = (k + 1) // 2),
p AS (SELECT s.*, CAST(row_number() OVER (ORDER BY trade_id DESC) AS INTEGER) AS rank FROM s, m WHERE s.trade_id < m.before_id)
SELECT trade_id, rank, make_timestamptz(ts_us) AS ts, price, size_sat, side FROM p WHERE rank <= 500
"""


SLOT_CYCLES = {60: 60, 300: 12, 3600: 24, 86400: 7}


def time_slot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclic time slot of every bar tier (minute to day), taken from the bar's last child label."""
    minute = _minute_bars(spark, data_dir).select(
        F.lit(60).cast("int").alias("width"), "symbol", "bar_end", F.col("bar_end").alias("last_ts"))
    tiers = bar_cascade(spark, data_dir).select("width", "symbol", "bar_end", "last_ts")
    rows = minute.unionByName(tiers)
    slot = None
    for width, cycle in SLOT_CYCLES.items():
        expr = time_slot(F.col("last_ts"), width, cycle)
        slot = F.when(F.col("width") == width, expr) if slot is None else slot.when(F.col("width") == width, expr)
    return rows.select("width", "symbol", "bar_end", slot.alias("slot"))


def _label_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("period_label", local_month_label(F.col("bar_end") - F.lit(60)))


def latest_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's bars of its newest UTC+9 calendar month (all bars when only one month is present)."""
    labelled = _label_month(_minute_bars(spark, data_dir))
    newest = labelled.groupBy("symbol").agg(F.max("period_label").alias("_newest"))
    return (
        labelled.join(newest, on="symbol")
        .filter(F.col("period_label") == F.col("_newest"))
        .select("symbol", "bar_end", "period_label", "open", "high", "low", "close", "volume")
    )


LATEST_PERIOD_BARS_SQL = "WITH " + MINUTE_BARS_CTE_SQL + r""",
l AS (SELECT *, strftime(make_timestamp((bar_end - 60 + 32400) * 1000000), '%Y-%m') AS period_label FROM minute_bars)
SELECT symbol, bar_end, period_label, open, high, low, close, volume
FROM l WHERE period_label = (SELECT max(period_label) FROM l l2 WHERE l2.symbol = l.symbol)
"""


def _tier_sql(source: str, width: int, out: str) -> str:
    """DuckDB CTEs for one gap-filled tier of ``width`` seconds resampled from the CTE ``source``."""
    w = width
    cols = ["open", "high", "low", "close"]
    nb = ",\n    ".join(
        f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS p_{c}, last_value({c} IGNORE NULLS) OVER wp AS v_{c}, "
        f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS n_{c}, first_value({c} IGNORE NULLS) OVER wn AS u_{c}"
        for c in cols)
    filled = ",\n    ".join(
        f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN p_{c} IS NOT NULL AND n_{c} IS NOT NULL THEN v_{c} + (u_{c} - v_{c}) * (pos - p_{c}) / (n_{c} - p_{c}) "
        f"WHEN p_{c} IS NOT NULL THEN v_{c} ELSE u_{c} END AS {c}" for c in cols)
    return f"""
{out}_r AS (
  SELECT symbol, ((bar_end + {w - 1}) // {w}) * {w} AS bar_end, max(bar_end) AS last_ts,
         arg_min(open, bar_end) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, bar_end) FILTER (WHERE close IS NOT NULL) AS close, sum(volume) AS volume,
         CAST(arg_min(child_up, bar_end) AS INTEGER) AS first_up
  FROM {source} GROUP BY 1, 2
),
{out}_g AS (
  SELECT grid.symbol, grid.bar_end, row_number() OVER (PARTITION BY grid.symbol ORDER BY grid.bar_end) - 1 AS pos,
         r.last_ts, r.open, r.high, r.low, r.close, coalesce(r.volume, 0.0) AS volume, r.first_up,
         CAST(CASE WHEN r.open <= r.close THEN 1 ELSE -1 END AS INTEGER) AS up, r.last_ts IS NULL AS is_gap
  FROM (SELECT symbol, unnest(range(min(bar_end), max(bar_end) + {w}, {w})) AS bar_end FROM {out}_r GROUP BY symbol) grid
  LEFT JOIN {out}_r r USING (symbol, bar_end)
),
{out}_n AS (
  SELECT *, {nb}
  FROM {out}_g
  WINDOW wp AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wn AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
{out} AS (
  SELECT {w} AS width, symbol, bar_end, last_ts, {filled}, volume, first_up, up, is_gap, up AS child_up
  FROM {out}_n
)"""


# The three bar tiers in DuckDB, each resampled from the rows with children of the gap-filled tier below.
CASCADE_CTE_SQL = (
    MINUTE_BARS_CTE_SQL + r""",
m1 AS (SELECT *, CASE WHEN open <= close THEN 1 ELSE -1 END AS child_up FROM minute_bars),"""
    + _tier_sql("m1", 300, "t300") + ","
    + "\nt300c AS (SELECT * FROM t300 WHERE last_ts IS NOT NULL)," + _tier_sql("t300c", 3600, "t3600") + ","
    + "\nt3600c AS (SELECT * FROM t3600 WHERE last_ts IS NOT NULL)," + _tier_sql("t3600c", 86400, "t86400")
    + r""",
tiers AS (
  SELECT * FROM t300 UNION ALL SELECT * FROM t3600 UNION ALL SELECT * FROM t86400
)"""
)

BAR_CASCADE_SQL = "WITH " + CASCADE_CTE_SQL + r"""
SELECT CAST(width AS INTEGER) AS width, symbol, bar_end, last_ts, open, high, low, close, volume, first_up, up, is_gap FROM tiers
"""

TIME_SLOT_FEATURES_SQL = "WITH " + CASCADE_CTE_SQL + r"""
SELECT CAST(60 AS INTEGER) AS width, symbol, bar_end, CAST((bar_end // 60) % 60 AS INTEGER) AS slot FROM minute_bars
UNION ALL
SELECT CAST(width AS INTEGER), symbol, bar_end,
       CAST(CASE WHEN width = 300 THEN (last_ts // 300) % 12 WHEN width = 3600 THEN (last_ts // 3600) % 24 ELSE (last_ts // 86400) % 7 END AS INTEGER)
FROM tiers
"""

INFER_BAR_PERIOD_SQL = "WITH " + MINUTE_BARS_CTE_SQL + r""",
labels AS (
  SELECT DISTINCT 'archive' AS source, symbol, 60 AS period, bar_end AS label FROM minute_bars
  UNION
  SELECT DISTINCT 'chart', symbol, period, CAST(floor(a[1] / 1000) AS BIGINT)
  FROM (SELECT symbol, period, unnest(CAST(body AS DOUBLE[][])) AS a FROM chart_pages
        WHERE source = 'chart' AND json_valid(body) AND json_type(body) = 'ARRAY')
  UNION
  SELECT DISTINCT 'vendor', symbol, period, CAST(a[1] AS BIGINT)
  FROM (SELECT symbol, period, unnest(CAST(json_extract(body, '$.result."' || CAST(period AS VARCHAR) || '"') AS DOUBLE[][])) AS a
        FROM chart_pages WHERE source = 'vendor' AND json_valid(body)
          AND json_type(json_extract(body, '$.result."' || CAST(period AS VARCHAR) || '"')) = 'ARRAY')
),
gaps AS (SELECT source, symbol, period, label - lag(label) OVER (PARTITION BY source, symbol, period ORDER BY label) AS gap FROM labels),
counts AS (SELECT source, symbol, period, gap, count(*) AS n FROM gaps WHERE gap IS NOT NULL GROUP BY ALL),
modes AS (SELECT source, symbol, period, arg_max(gap, struct_pack(n := n, neg := -gap)) AS inferred_period FROM counts GROUP BY ALL)
SELECT s.source, s.symbol, CAST(s.period AS INTEGER) AS period, m.inferred_period
FROM (SELECT DISTINCT source, symbol, period FROM labels) s LEFT JOIN modes m USING (source, symbol, period)
"""
