"""Market-state and profit-log jobs: tradable windows, decision phases, books, profit regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import ceil_bucket
from tickframe.operators import series
from tickframe.operators.books import book_levels, latest_snapshots
from tickframe.operators.bars import bucket_grid, time_then_id
from tickframe.operators.series import POS
from tickframe.plans.bars import TRADES_CTE_SQL
from tickframe.sources.tables import read_table
from tickframe.sources.trades import typed_trades

# Exchange states in which the strategies trade.
HEALTHY_STATE = "RUNNING"
HEALTHY_LEVELS = ["NORMAL", "BUSY", "VERY BUSY"]

DECISION_CYCLE_S = 300
# Phases of the cycle (open intervals, seconds after the boundary).
PHASES = {"decide": (1, 11), "flatten": (290, 295)}

# Node names of the running bots, as a process list reports them.
LIVE_NODES = ["/bot_alpha_00_main", "/beta_01", "/runner_gamma_00"]


def healthy_flag(state, health):
    return F.when((state == HEALTHY_STATE) & health.isin(HEALTHY_LEVELS), F.lit(1)).otherwise(F.lit(0))


def tradable_windows(status: DataFrame, width_s: int = DECISION_CYCLE_S) -> DataFrame:
    """Per symbol, every decision window end from the first to the last status, flagged healthy or not.

    A window ending at ``w`` takes the latest status at or before ``w``; at
    equal times any failing row makes it unhealthy. Status rows are reduced
    to one per (symbol, window) by a hash aggregate and carried forward over
    the window grid; windows before any status are unhealthy.
    """
    us = F.unix_micros("ts")
    h = healthy_flag(F.col("state"), F.col("health"))
    per = status.select("symbol", ceil_bucket(us, width_s).alias("bar_end"), (us * 2 + (1 - h)).alias("_k"), h.alias("_h")) \
        .groupBy("symbol", "bar_end").agg(F.max_by("_h", "_k").alias("_h"))
    grid = bucket_grid(per, width_s)
    g = grid.join(per, on=["symbol", "bar_end"], how="left")
    g = series.carry_last(g, ["symbol"], ["_h"])
    return g.select("symbol", F.col("bar_end").alias("window_end"), F.coalesce(F.col("_h") == 1, F.lit(False)).alias("healthy"))


def healthy_market_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute decision windows per symbol, tradable when the latest polled status is healthy."""
    return tradable_windows(read_table(spark, data_dir, "market_status"))


HEALTHY_MARKET_WINDOWS_SQL = r"""
WITH s AS (
  SELECT symbol, ts, CASE WHEN state = 'RUNNING' AND health IN ('NORMAL', 'BUSY', 'VERY BUSY') THEN 1 ELSE 0 END AS h,
         ((epoch_us(ts) + 299999999) // 300000000) * 300 AS w
  FROM market_status
),
grid AS (SELECT symbol, unnest(range(min(w), max(w) + 300, 300)) AS window_end FROM s GROUP BY symbol)
SELECT g.symbol, g.window_end,
  coalesce((SELECT arg_max(h, struct_pack(t := ts, bad := 1 - h)) = 1 FROM s WHERE s.symbol = g.symbol AND epoch_us(s.ts) <= g.window_end * 1000000), false) AS healthy
FROM grid g
"""


def phase_trades(trades: DataFrame, cycle_s: int = DECISION_CYCLE_S, phases: dict = PHASES) -> DataFrame:
    """Trades inside a phase of the decision cycle, labelled by phase (strict bounds, fractional seconds)."""
    phase = F.pmod(F.col("ts_us"), F.lit(cycle_s * 1_000_000))
    name = None
    for label, (lo, hi) in phases.items():
        cond = (phase > lo * 1_000_000) & (phase < hi * 1_000_000)
        name = F.when(cond, label) if name is None else name.when(cond, label)
    return trades.withColumn("phase_name", name).filter(F.col("phase_name").isNotNull())


def decision_phase_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades in the decision phase (1-11 s) or flatten phase (290-295 s) of each 5-minute cycle."""
    # Copies of a trade share its time, so the few trades in a phase are picked before copies are removed.
    picked = phase_trades(typed_trades(read_table(spark, data_dir, "executions")))
    return picked.select("trade_id", "symbol", "ts", "phase_name").dropDuplicates(["trade_id"])


DECISION_PHASE_TRADES_SQL = "WITH " + TRADES_CTE_SQL + r""",
p AS (SELECT *, ts_us % 300000000 AS ph FROM trades)
SELECT trade_id, symbol, make_timestamptz(ts_us) AS ts,
       CASE WHEN ph > 1000000 AND ph < 11000000 THEN 'decide' ELSE 'flatten' END AS phase_name
FROM p WHERE (ph > 1000000 AND ph < 11000000) OR (ph > 290000000 AND ph < 295000000)
"""


def latest_book_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest order-book snapshot per symbol as one row per price level."""
    return book_levels(latest_snapshots(read_table(spark, data_dir, "board_snapshots")))


LATEST_BOOK_LEVELS_SQL = r"""
WITH latest AS (SELECT * FROM board_snapshots b WHERE seq = (SELECT max(seq) FROM board_snapshots b2 WHERE b2.symbol = b.symbol)),
lv AS (
  SELECT symbol, seq, CAST(trunc(mid_price) AS BIGINT) AS mid, 'bid' AS side, unnest(bids) AS l FROM latest
  UNION ALL
  SELECT symbol, seq, CAST(trunc(mid_price) AS BIGINT), 'ask', unnest(asks) FROM latest
),
t AS (SELECT symbol, seq, mid, side, CAST(round_even(l.price, 0) AS BIGINT) AS price,
             CAST(round_even(l.size * 100000000, 0) AS BIGINT) AS size_sat FROM lv)
SELECT symbol, side,
  CAST(row_number() OVER (PARTITION BY symbol, side ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END, size_sat DESC) - 1 AS INTEGER) AS level_no,
  price, size_sat, mid, seq
FROM t
"""


def active_log_summary(log: DataFrame, nodes: list[str]) -> DataFrame:
    """Per strategy whose name is a substring of a live node name: row count, time span and income range.

    The node list is a short literal array, so the match is a per-row
    expression rather than a join.
    """
    names = F.array(*[F.lit(n) for n in nodes])
    active = F.exists(names, lambda n: F.instr(n, F.col("strategy")) > 0)
    rows = log.dropDuplicates().filter(active)
    last_key = time_then_id(F.unix_micros("ts"), F.col("income"))
    return rows.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max_by("income", last_key).alias("last_income"), F.min("income").alias("min_income"),
        F.max("income").alias("max_income"))


def equity_log_summary(spark: SparkSession, data_dir: str, nodes: list[str] | None = None) -> DataFrame:
    """Every strategy's profit log, summarised for the strategies that match a live node."""
    return active_log_summary(read_table(spark, data_dir, "equity_log"), nodes or LIVE_NODES)


EQUITY_LOG_SUMMARY_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM equity_log),
a AS (SELECT * FROM l WHERE strategy IN (SELECT DISTINCT strategy FROM l, (SELECT unnest(['/bot_alpha_00_main', '/beta_01', '/runner_gamma_00']) AS n) WHERE contains(n, strategy)))
SELECT strategy, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max(income, struct_pack(t := ts, i := income)) AS last_income, min(income) AS min_income, max(income) AS max_income
FROM a GROUP BY strategy
"""


def profit_regions(log: DataFrame) -> DataFrame:
    """Maximal runs of same-signed income per strategy, with interpolated zero crossings.

    Rows are numbered per strategy in (ts, income) order from per-day
    counts; neighbours come from a one-row halo and region numbers from a
    chunked running count, so a long log never lands in one task. Crossing
    times are exact integer microseconds, rounded down.
    """
    d = log.dropDuplicates().select("strategy", "ts", "income", F.unix_micros("ts").alias("_us"))
    d = series.with_position(d, ["strategy"], ["_us", "income"], F.floor(F.col("_us") / F.lit(86_400_000_000)))
    sign = F.signum(F.col("income")).cast("int")

    def build(frame, w):
        return (frame.withColumn("_sg", sign)
                .withColumn("_pu", F.lag("_us", 1).over(w)).withColumn("_pv", F.lag("income", 1).over(w))
                .withColumn("_nu", F.lead("_us", 1).over(w)).withColumn("_nv", F.lead("income", 1).over(w)))

    d = series.over_chunks(d, ["strategy"], build, behind=1, ahead=1)
    psg, nsg = F.signum(F.col("_pv")).cast("int"), F.signum(F.col("_nv")).cast("int")
    starts = (F.col("_sg") != 0) & (F.col("_pv").isNull() | (psg != F.col("_sg")))
    d = d.filter(F.col("_sg") != 0).withColumn("_start", F.when(starts, 1).otherwise(0))
    d = series.running_sum(d, ["strategy"], ["_start"])

    def crossing(t1, v1, t2, v2):
        a1, a2 = F.abs(v1).cast("decimal(19,0)"), F.abs(v2).cast("decimal(19,0)")
        scaled, total = (t2 - t1).cast("decimal(18,0)") * a1, a1 + a2
        return t1 + ((scaled - scaled % total) / total).cast("long")

    start_us = F.when(psg == -F.col("_sg"), crossing(F.col("_pu"), F.col("_pv"), F.col("_us"), F.col("income"))).otherwise(F.col("_us"))
    end_us = F.when(nsg == -F.col("_sg"), crossing(F.col("_us"), F.col("income"), F.col("_nu"), F.col("_nv"))).otherwise(F.col("_us"))
    d = d.withColumn("_s_us", start_us).withColumn("_e_us", end_us)
    g = d.groupBy("strategy", F.col("_start_cum").alias("region_no")).agg(
        F.first("_sg").alias("_sg"), F.min_by("_s_us", POS).alias("_s"), F.max_by("_e_us", POS).alias("_e"),
        F.max_by("income", F.abs("income")).alias("peak"), F.count(F.lit(1)).alias("n_rows"))
    return g.select(
        "strategy", F.col("region_no").cast("int").alias("region_no"),
        F.when(F.col("_sg") > 0, "gain").otherwise("loss").alias("kind"),
        F.timestamp_micros("_s").alias("start_ts"), F.timestamp_micros("_e").alias("end_ts"), "peak", "n_rows")


def pnl_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain and loss regions of every strategy's profit curve, with interpolated zero crossings."""
    return profit_regions(read_table(spark, data_dir, "equity_log"))


PNL_REGIONS_SQL = r"""
WITH l AS (SELECT DISTINCT strategy, ts, income, epoch_us(ts) AS us FROM equity_log),
o AS (SELECT *, sign(income) AS sg, lag(us) OVER w AS pu, lag(income) OVER w AS pv, lead(us) OVER w AS nu, lead(income) OVER w AS nv
      FROM l WINDOW w AS (PARTITION BY strategy ORDER BY us, income)),
z AS (SELECT *, CASE WHEN pv IS NULL OR sign(pv) <> sg THEN 1 ELSE 0 END AS st FROM o WHERE sg <> 0),
r AS (SELECT *, sum(st) OVER (PARTITION BY strategy ORDER BY us, income ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS region_no,
        CASE WHEN sign(pv) = -sg THEN pu + CAST(floor(CAST(us - pu AS HUGEINT) * abs(pv) / (abs(pv) + abs(income))) AS BIGINT) ELSE us END AS s_us,
        CASE WHEN sign(nv) = -sg THEN us + CAST(floor(CAST(nu - us AS HUGEINT) * abs(income) / (abs(income) + abs(nv))) AS BIGINT) ELSE us END AS e_us
      FROM z)
SELECT strategy, CAST(region_no AS INTEGER) AS region_no, CASE WHEN any_value(sg) > 0 THEN 'gain' ELSE 'loss' END AS kind,
       make_timestamptz(arg_min(s_us, struct_pack(u := us, i := income))) AS start_ts,
       make_timestamptz(arg_max(e_us, struct_pack(u := us, i := income))) AS end_ts,
       arg_max(income, abs(income)) AS peak, count(*) AS n_rows
FROM r GROUP BY strategy, region_no
"""
