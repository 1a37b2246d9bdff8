"""Order and ledger jobs: own orders and fills, FIFO ledger, profit and equity.

The accounting a live bot keeps in memory, rebuilt as batch jobs over the
recorded order events, submissions and book snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import ceil_bucket, order_size, trunc_long
from tickframe.operators import ledger as L
from tickframe.operators import orders as O
from tickframe.operators.asof import asof_backward
from tickframe.operators import series
from tickframe.operators.bars import bucket_grid
from tickframe.operators.series import POS
from tickframe.session import materialize, scratch_path
from tickframe.sources.tables import read_table


class OrderState:
    """Own orders and fills from raw event tables and submissions.

    Each table is written once, when a job first asks for it, because several
    later steps read it; a job never writes tables that it doesn't use.
    """

    def __init__(self, child_events: DataFrame, parent_events: DataFrame, submissions: DataFrame):
        self._raw_child, self._raw_parent, self.submissions = child_events, parent_events, submissions

    @cached_property
    def child_events(self) -> DataFrame:
        return materialize(O.typed_child_events(self._raw_child))

    @cached_property
    def parent_events(self) -> DataFrame:
        return materialize(O.typed_parent_events(self._raw_parent))

    @cached_property
    def orders(self) -> DataFrame:
        links = O.parent_child_links(self.parent_events, self.submissions)
        return materialize(O.own_child_orders(self.child_events, O.own_child_ids(self.submissions, links)))

    @cached_property
    def terminals(self) -> DataFrame:
        return materialize(O.order_terminals(self.child_events, self.orders))

    @cached_property
    def fills(self) -> DataFrame:
        return materialize(O.own_fills(self.child_events, self.orders, self.terminals))


def order_state(spark: SparkSession, data_dir: str) -> OrderState:
    return OrderState(
        read_table(spark, data_dir, "child_order_events"),
        read_table(spark, data_dir, "parent_order_events"),
        read_table(spark, data_dir, "submissions"),
    )


def own_child_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child orders each strategy placed itself: the first ORDER of every own acceptance id."""
    return order_state(spark, data_dir).orders.select(
        "strategy", "symbol", "child_order_acceptance_id", "child_order_id", "order_seq", "event_date", "side",
        "price", "size_sat", "expire_date")


def own_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions accepted against own open orders."""
    return order_state(spark, data_dir).fills


def parent_child_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own parent orders' TRIGGER events, which make the triggered children own ids."""
    pe = O.typed_parent_events(read_table(spark, data_dir, "parent_order_events"))
    return O.parent_child_links(pe, read_table(spark, data_dir, "submissions"))


def _progress(st: OrderState) -> DataFrame:
    return O.fill_progress(st.orders, st.fills, st.terminals)


def order_fill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executed and remaining satoshi and final status of every own child order."""
    return _progress(order_state(spark, data_dir)).select(
        "strategy", "child_order_acceptance_id", "size_sat", "executed_sat", "remaining_sat", "status")


def _open_orders(st: OrderState) -> DataFrame:
    return _progress(st).filter(F.col("status") == "open").select(
        "strategy", "symbol", "child_order_acceptance_id", "side", "price", "size_sat", "executed_sat",
        "remaining_sat", "expire_date")


def open_child_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own child orders still open at the end of the event log."""
    return _open_orders(order_state(spark, data_dir))


def open_parent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own parent orders not cancelled or expired, with their completed leg count."""
    pe = O.typed_parent_events(read_table(spark, data_dir, "parent_order_events"))
    return O.open_parent_orders(pe, read_table(spark, data_dir, "submissions"))


def expired_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own open child orders whose expiry has passed at the time of the last child-order event."""
    st = order_state(spark, data_dir)
    # One row: the end of the event log. Broadcasting it is bounded by construction.
    as_of = st.child_events.agg(F.max("event_date").alias("as_of")).withColumn("_one", F.lit(1))
    orders = _open_orders(st).withColumn("_one", F.lit(1))
    return orders.join(F.broadcast(as_of), on="_one").filter(F.col("expire_date") <= F.col("as_of")).select(
        "strategy", "child_order_acceptance_id", "expire_date", "as_of")


def order_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open position plus unfilled size of open orders, per strategy and symbol."""
    st = order_state(spark, data_dir)
    return O.exposure(st.fills, _open_orders(st))


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "board_snapshots").select(
        "symbol", "seq", "received_at", trunc_long("mid_price").alias("mid"))


def fills_with_mid(fills: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each fill with the truncated mid of the latest snapshot of its symbol at or before it."""
    probes = fills.select("strategy", "symbol", "seq", "event_date")
    return asof_backward(
        probes, snapshots.select("symbol", F.col("seq").alias("mid_seq"), "received_at", "mid"), ["symbol"],
        F.unix_micros("event_date"), F.unix_micros("received_at"), ["mid", "mid_seq"], F.col("mid_seq"))


def fill_mid_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own fills with the latest book mid seen at or before each of them."""
    st = order_state(spark, data_dir)
    return fills_with_mid(st.fills, _snapshots(spark, data_dir)).select("seq", "symbol", "event_date", "mid", "mid_seq")


@dataclass
class Ledger:
    """FIFO ledger tables of the own fills."""

    fills: DataFrame
    base: DataFrame
    matches: DataFrame
    realized: DataFrame


def ledger_of(fills: DataFrame) -> Ledger:
    """FIFO ledger of a fill table; the numbered base and the matches are checkpointed."""
    base = materialize(L.ledger_base(fills))
    matches = materialize(L.fifo_matches(base))
    return Ledger(fills, base, matches, materialize(L.realized(base, matches)))


def _ledger(spark: SparkSession, data_dir: str) -> Ledger:
    return ledger_of(order_state(spark, data_dir).fills)


def fifo_lot_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIFO matches of closing fills against the oldest open lots, with realised profit."""
    m = _ledger(spark, data_dir).matches
    return m.select("strategy", "symbol", "open_seq", "close_seq", "matched_sat", "open_price", "close_price",
                    L.yen(F.col("pnl_raw")).alias("pnl"))


def position_after_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position side and size after each own fill."""
    return L.positions(_ledger(spark, data_dir).base)


def open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched FIFO lots with entry prices after all fills."""
    return L.open_lots(_ledger(spark, data_dir).base)


def _realized_cols(r: DataFrame) -> DataFrame:
    return r.select("strategy", "symbol", "seq", L.yen(F.col("fill_pnl_raw")).alias("fill_pnl"),
                    L.yen(F.col("realized_raw")).alias("realized_to_date"))


def realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised profit of each fill and to date, per strategy and symbol."""
    return _realized_cols(_ledger(spark, data_dir).realized)


def unrealized_of(led: Ledger, snapshots: DataFrame) -> DataFrame:
    """Open lots after each fill marked at the latest mid at or before the fill."""
    mids = fills_with_mid(led.fills, snapshots).select("strategy", "symbol", "seq", "mid")
    return L.open_lot_value(led.base, mids).select("strategy", "symbol", "seq", "mid", L.yen(F.col("unrealized_raw")).alias("unrealized"))


def unrealized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrealised profit of the open lots after each fill."""
    return unrealized_of(_ledger(spark, data_dir), _snapshots(spark, data_dir))


TICK_S = 3600


def equity_of(led: Ledger, snapshots: DataFrame, tick_s: int = TICK_S) -> DataFrame:
    """Marked-to-market equity per strategy at every tick from its first to its last fill.

    Per (strategy, symbol) the per-tick increments of position, cash and
    realised profit are summed and accumulated over the strategy's tick grid;
    the mid at each tick comes from a backward as-of join onto the
    snapshots. A symbol without a mid contributes its realised profit.
    """
    signed = O.signed_sat(F.col("side"), F.col("size_sat"))
    incr = (
        led.realized.withColumn("tick", ceil_bucket(F.unix_micros("event_date"), tick_s))
        .groupBy("strategy", "symbol", "tick")
        .agg(F.sum(signed).alias("_n"),
             F.sum(L._money(-L._qty(signed) * L._price(F.col("price")))).alias("_c"),
             F.sum("fill_pnl_raw").alias("_r"))
    )
    ticks = bucket_grid(incr, tick_s, key="strategy", label="tick")
    symbols = incr.select("strategy", "symbol").dropDuplicates()
    g = (
        ticks.join(symbols, on="strategy")
        .join(incr, on=["strategy", "symbol", "tick"], how="left")
        .select("strategy", "symbol", "tick", POS,
                F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("_n"),
                L._money(F.coalesce(F.col("_c"), F.lit(0))).alias("_c"),
                L._money(F.coalesce(F.col("_r"), F.lit(0))).alias("_r"))
    )
    g = series.running_sum(g, ["strategy", "symbol"], ["_n", "_c", "_r"])
    marked = asof_backward(
        g.select("strategy", "symbol", "tick", "_n_cum", "_c_cum", "_r_cum"), snapshots, ["symbol"],
        F.col("tick") * F.lit(1_000_000), F.unix_micros("received_at"), ["mid"], F.col("seq"))
    value = L._money(F.col("_r_cum") + L.unrealized_raw(F.col("_c_cum"), F.col("_n_cum"), F.col("mid"), F.col("_r_cum")))
    eq = marked.groupBy("strategy", "tick").agg(F.sum(value).alias("_eq"))
    return eq.select("strategy", F.timestamp_seconds("tick").alias("tick"),
                     (F.col("_eq") / F.lit(100_000_000)).cast("long").alias("equity"))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly marked-to-market equity per strategy, truncated toward zero."""
    return equity_of(_ledger(spark, data_dir), _snapshots(spark, data_dir))


def flatten_intents_of(fills: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Cancel every open order and close each nonzero position with one opposite market order."""
    cancels = open_orders.select("strategy", "symbol", F.lit("CANCEL").alias("action"), "child_order_acceptance_id",
                                 F.lit(None).cast("double").alias("size"))
    net = fills.groupBy("strategy", "symbol").agg(F.sum(O.signed_sat(F.col("side"), F.col("size_sat"))).alias("_net"))
    close = net.select("strategy", "symbol", F.when(F.col("_net") > 0, "SELL").otherwise("BUY").alias("action"),
                       F.lit(None).cast("string").alias("child_order_acceptance_id"),
                       order_size(F.abs(F.col("_net"))).alias("size")).filter(F.col("size") > 0)
    return cancels.unionByName(close)


def flatten_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intents that flatten every strategy: cancels for open orders and a closing market order."""
    st = order_state(spark, data_dir)
    return flatten_intents_of(st.fills, _open_orders(st))


def strategy_ledger_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The live accounting job in batch: own fills, FIFO ledger, open orders and the equity log.

    Writes under ``out_root``: ``fills`` (own fills with position and
    realised profit), ``open_lots``, ``open_child_orders`` and
    ``open_parent_orders`` (snapshots at the end of the input, overwritten)
    and ``equity`` partitioned by strategy (each strategy's partition
    replaced by its recomputed curve, so a rerun writes the same rows and a
    longer log only extends them). Returns the equity rows as written.
    """
    root = (out_root or scratch_path(spark, "ledger")).rstrip("/")
    st = order_state(spark, data_dir)
    led = ledger_of(st.fills)
    snaps = _snapshots(spark, data_dir)
    fills_table = st.fills.join(L.positions(led.base), on=["strategy", "symbol", "seq"]).join(
        _realized_cols(led.realized), on=["strategy", "symbol", "seq"])
    fills_table.write.mode("overwrite").parquet(f"{root}/fills")
    L.open_lots(led.base).write.mode("overwrite").parquet(f"{root}/open_lots")
    _open_orders(st).write.mode("overwrite").parquet(f"{root}/open_child_orders")
    O.open_parent_orders(st.parent_events, st.submissions).write.mode("overwrite").parquet(f"{root}/open_parent_orders")
    eq = equity_of(led, snaps)
    (eq.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("strategy").parquet(f"{root}/equity"))
    return spark.read.schema(eq.schema).parquet(f"{root}/equity").select("strategy", "tick", "equity")


# Own orders and fills in DuckDB, stated directly from the event tables.
ORDER_STATE_CTE_SQL = r"""
ce AS (SELECT *, CAST(round_even(size * 100000000, 0) AS BIGINT) AS size_sat FROM (SELECT DISTINCT ON (seq) * FROM child_order_events)),
pe AS (SELECT DISTINCT ON (seq) * FROM parent_order_events),
own_parent AS (
  SELECT acceptance_id, arg_min(strategy, struct_pack(t := ts, s := strategy)) AS strategy
  FROM submissions WHERE kind = 'parent' GROUP BY acceptance_id
),
p_open AS (
  SELECT * FROM (
    SELECT pe.parent_order_acceptance_id, pe.seq AS open_seq, pe.symbol, pe.parent_order_type, pe.expire_date, o.strategy,
           row_number() OVER (PARTITION BY pe.parent_order_acceptance_id ORDER BY pe.seq) AS rn
    FROM pe JOIN own_parent o ON pe.parent_order_acceptance_id = o.acceptance_id WHERE pe.event_type = 'ORDER')
  WHERE rn = 1
),
p_span AS (
  SELECT p.*, (SELECT min(seq) FROM pe WHERE pe.parent_order_acceptance_id = p.parent_order_acceptance_id
                 AND pe.event_type IN ('CANCEL', 'EXPIRE') AND pe.seq > p.open_seq) AS close_seq
  FROM p_open p
),
links AS (
  SELECT s.strategy, t.symbol, t.parent_order_acceptance_id, t.child_order_acceptance_id, t.parameter_index, t.seq AS trigger_seq
  FROM pe t JOIN p_span s USING (parent_order_acceptance_id)
  WHERE t.event_type = 'TRIGGER' AND t.seq > s.open_seq AND (s.close_seq IS NULL OR t.seq < s.close_seq)
),
sub_child AS (
  SELECT acceptance_id, arg_min(strategy, struct_pack(t := ts, s := strategy)) AS strategy
  FROM submissions WHERE kind = 'child' GROUP BY acceptance_id
),
own_ids AS (
  SELECT acceptance_id AS child_order_acceptance_id, arg_min(strategy, struct_pack(src := src, q := tseq, s := strategy)) AS strategy
  FROM (SELECT acceptance_id, strategy, 0 AS src, CAST(-1 AS BIGINT) AS tseq FROM sub_child
        UNION ALL SELECT child_order_acceptance_id, strategy, 1, trigger_seq FROM links)
  GROUP BY 1
),
orders AS (
  SELECT strategy, symbol, child_order_acceptance_id, child_order_id, seq AS order_seq, event_date, side, price, size_sat, expire_date
  FROM (SELECT ce.*, o.strategy, row_number() OVER (PARTITION BY ce.child_order_acceptance_id ORDER BY ce.seq) AS rn
        FROM ce JOIN own_ids o USING (child_order_acceptance_id) WHERE ce.event_type = 'ORDER')
  WHERE rn = 1
),
terms AS (
  SELECT o.child_order_id, min(ce.seq) AS term_seq, arg_min(ce.event_type, ce.seq) AS term_type
  FROM orders o JOIN ce ON ce.child_order_id = o.child_order_id
  WHERE ce.event_type IN ('CANCEL', 'EXPIRE', 'ORDER_FAILED') AND ce.seq > o.order_seq GROUP BY 1
),
fills_span AS (
  SELECT o.strategy, ce.symbol, ce.seq, ce.event_date, ce.side, ce.price, ce.size_sat, ce.exec_id,
         o.child_order_acceptance_id, o.size_sat AS order_sat, ce.child_order_id
  FROM ce JOIN orders o ON ce.child_order_id = o.child_order_id LEFT JOIN terms t ON t.child_order_id = o.child_order_id
  WHERE ce.event_type = 'EXECUTION' AND ce.seq > o.order_seq AND (t.term_seq IS NULL OR ce.seq < t.term_seq)
),
fills AS (
  SELECT strategy, symbol, seq, event_date, side, price, size_sat, exec_id, child_order_acceptance_id FROM (
    SELECT *, coalesce(sum(size_sat) OVER (PARTITION BY child_order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM fills_span) WHERE before < order_sat
),
progress AS (
  SELECT o.*, coalesce(e.executed, 0) AS executed_sat, greatest(o.size_sat - coalesce(e.executed, 0), 0) AS remaining_sat,
         CASE WHEN coalesce(e.executed, 0) >= o.size_sat THEN 'filled' WHEN t.term_type = 'CANCEL' THEN 'cancelled'
              WHEN t.term_type = 'EXPIRE' THEN 'expired' WHEN t.term_type = 'ORDER_FAILED' THEN 'failed' ELSE 'open' END AS status
  FROM orders o LEFT JOIN (SELECT child_order_acceptance_id, CAST(sum(size_sat) AS BIGINT) AS executed FROM fills GROUP BY 1) e USING (child_order_acceptance_id)
  LEFT JOIN terms t ON t.child_order_id = o.child_order_id
),
open_orders AS (SELECT * FROM progress WHERE status = 'open')"""

# FIFO in DuckDB as an overlap join of cumulative-quantity intervals.
LEDGER_CTE_SQL = r"""
lb AS (
  SELECT *,
    sum(CASE WHEN side = 'BUY' THEN size_sat ELSE 0 END) OVER w AS cb,
    sum(CASE WHEN side = 'SELL' THEN size_sat ELSE 0 END) OVER w AS cs,
    sum(CASE WHEN side = 'BUY' THEN size_sat WHEN side = 'SELL' THEN -size_sat ELSE 0 END) OVER w AS net,
    sum(CASE WHEN side = 'BUY' THEN -size_sat * price WHEN side = 'SELL' THEN size_sat * price ELSE 0 END) OVER w AS cash
  FROM fills WINDOW w AS (PARTITION BY strategy, symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
bi AS (SELECT strategy, symbol, seq, price, cb - size_sat AS lo, cb AS hi FROM lb WHERE side = 'BUY'),
si AS (SELECT strategy, symbol, seq, price, cs - size_sat AS lo, cs AS hi FROM lb WHERE side = 'SELL'),
m AS (
  SELECT b.strategy, b.symbol, least(b.seq, s.seq) AS open_seq, greatest(b.seq, s.seq) AS close_seq,
         CAST(least(b.hi, s.hi) - greatest(b.lo, s.lo) AS BIGINT) AS matched_sat,
         CASE WHEN b.seq < s.seq THEN b.price ELSE s.price END AS open_price,
         CASE WHEN b.seq < s.seq THEN s.price ELSE b.price END AS close_price,
         (s.price - b.price) * (least(b.hi, s.hi) - greatest(b.lo, s.lo)) / 100000000 AS pnl
  FROM bi b JOIN si s ON b.strategy = s.strategy AND b.symbol = s.symbol AND b.lo < s.hi AND s.lo < b.hi
),
rp AS (
  SELECT lb.*, coalesce(fp.pnl, 0) AS fill_pnl,
         sum(coalesce(fp.pnl, 0)) OVER (PARTITION BY lb.strategy, lb.symbol ORDER BY lb.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS realized_to_date
  FROM lb LEFT JOIN (SELECT strategy, symbol, close_seq, sum(pnl) AS pnl FROM m GROUP BY ALL) fp
    ON fp.strategy = lb.strategy AND fp.symbol = lb.symbol AND fp.close_seq = lb.seq
),
fm AS (
  SELECT f.*,
    (SELECT arg_max(CAST(trunc(b.mid_price) AS BIGINT), struct_pack(r := b.received_at, q := b.seq)) FROM board_snapshots b
      WHERE b.symbol = f.symbol AND b.received_at <= f.event_date) AS mid,
    (SELECT arg_max(b.seq, struct_pack(r := b.received_at, q := b.seq)) FROM board_snapshots b
      WHERE b.symbol = f.symbol AND b.received_at <= f.event_date) AS mid_seq
  FROM fills f
)"""

_ORDERS_PREFIX_SQL = "WITH " + ORDER_STATE_CTE_SQL

OWN_CHILD_ORDERS_SQL = _ORDERS_PREFIX_SQL + "\nSELECT * FROM orders"
OWN_FILLS_SQL = _ORDERS_PREFIX_SQL + "\nSELECT * FROM fills"
PARENT_CHILD_LINKS_SQL = _ORDERS_PREFIX_SQL + "\nSELECT * FROM links"
ORDER_FILL_PROGRESS_SQL = _ORDERS_PREFIX_SQL + r"""
SELECT strategy, child_order_acceptance_id, size_sat, CAST(executed_sat AS BIGINT) AS executed_sat,
       CAST(remaining_sat AS BIGINT) AS remaining_sat, status FROM progress"""
OPEN_CHILD_ORDERS_SQL = _ORDERS_PREFIX_SQL + r"""
SELECT strategy, symbol, child_order_acceptance_id, side, price, size_sat, CAST(executed_sat AS BIGINT) AS executed_sat,
       CAST(remaining_sat AS BIGINT) AS remaining_sat, expire_date FROM open_orders"""
OPEN_PARENT_ORDERS_SQL = _ORDERS_PREFIX_SQL + r"""
SELECT s.strategy, s.symbol, s.parent_order_acceptance_id, s.parent_order_type, s.expire_date,
       CAST((SELECT count(DISTINCT seq) FROM pe WHERE pe.parent_order_acceptance_id = s.parent_order_acceptance_id
              AND pe.event_type = 'COMPLETE' AND pe.seq > s.open_seq) AS INTEGER) AS completed_legs
FROM p_span s WHERE s.close_seq IS NULL"""
EXPIRED_ORDERS_SQL = _ORDERS_PREFIX_SQL + r"""
SELECT strategy, child_order_acceptance_id, expire_date, (SELECT max(event_date) FROM child_order_events) AS as_of
FROM open_orders WHERE expire_date <= (SELECT max(event_date) FROM child_order_events)"""
ORDER_EXPOSURE_SQL = _ORDERS_PREFIX_SQL + r"""
, pos AS (SELECT strategy, symbol, abs(sum(CASE WHEN side = 'BUY' THEN size_sat WHEN side = 'SELL' THEN -size_sat ELSE 0 END)) AS p FROM fills GROUP BY ALL),
opn AS (SELECT strategy, symbol, sum(remaining_sat) AS o FROM open_orders GROUP BY ALL)
SELECT coalesce(pos.strategy, opn.strategy) AS strategy, coalesce(pos.symbol, opn.symbol) AS symbol,
       CAST(coalesce(p, 0) AS BIGINT) AS position_sat, CAST(coalesce(o, 0) AS BIGINT) AS open_sat,
       CAST(coalesce(p, 0) + coalesce(o, 0) AS BIGINT) AS exposure_sat
FROM pos FULL OUTER JOIN opn ON pos.strategy = opn.strategy AND pos.symbol = opn.symbol"""

_LEDGER_PREFIX_SQL = "WITH " + ORDER_STATE_CTE_SQL + "," + LEDGER_CTE_SQL

FILL_MID_ASOF_SQL = _LEDGER_PREFIX_SQL + "\nSELECT seq, symbol, event_date, mid, mid_seq FROM fm"
FIFO_LOT_MATCHES_SQL = _LEDGER_PREFIX_SQL + "\nSELECT * FROM m"
POSITION_AFTER_FILL_SQL = _LEDGER_PREFIX_SQL + r"""
SELECT strategy, symbol, seq, CASE WHEN net > 0 THEN 'BUY' WHEN net < 0 THEN 'SELL' ELSE 'NONE' END AS position_side,
       CAST(abs(net) AS BIGINT) AS position_sat FROM lb"""
REALIZED_PNL_SQL = _LEDGER_PREFIX_SQL + "\nSELECT strategy, symbol, seq, fill_pnl, realized_to_date FROM rp"
OPEN_LOTS_SQL = _LEDGER_PREFIX_SQL + r"""
, tot AS (SELECT strategy, symbol, max(cb) AS tb, max(cs) AS ts FROM lb GROUP BY ALL),
lots AS (
  SELECT bi.strategy, bi.symbol, bi.seq AS open_seq, 'BUY' AS side, bi.price, CAST(bi.hi - greatest(bi.lo, tot.ts) AS BIGINT) AS remaining_sat
  FROM bi JOIN tot USING (strategy, symbol)
  UNION ALL
  SELECT si.strategy, si.symbol, si.seq, 'SELL', si.price, CAST(si.hi - greatest(si.lo, tot.tb) AS BIGINT)
  FROM si JOIN tot USING (strategy, symbol)
)
SELECT * FROM lots WHERE remaining_sat > 0"""
UNREALIZED_PNL_SQL = _LEDGER_PREFIX_SQL + r"""
, f AS (SELECT lb.strategy, lb.symbol, lb.seq, lb.cb, lb.cs, lb.net, fm.mid FROM lb JOIN fm USING (strategy, symbol, seq)),
lots_after AS (
  SELECT f.strategy, f.symbol, f.seq, f.mid,
    coalesce((SELECT sum((f.mid - b.price) * (least(b.hi, f.cb) - greatest(b.lo, f.cs))) FROM bi b
              WHERE b.strategy = f.strategy AND b.symbol = f.symbol AND b.lo < f.cb AND b.hi > f.cs), 0)
  + coalesce((SELECT sum((s.price - f.mid) * (least(s.hi, f.cs) - greatest(s.lo, f.cb))) FROM si s
              WHERE s.strategy = f.strategy AND s.symbol = f.symbol AND s.lo < f.cs AND s.hi > f.cb), 0) AS u
  FROM f
)
SELECT strategy, symbol, seq, mid, CASE WHEN mid IS NULL THEN 0.0 ELSE u / 100000000 END AS unrealized FROM lots_after"""

EQUITY_CURVE_SQL = _LEDGER_PREFIX_SQL + r""",
f AS (
  SELECT strategy, symbol, seq, epoch_us(event_date) AS us, fill_pnl,
         CASE WHEN side = 'BUY' THEN size_sat WHEN side = 'SELL' THEN -size_sat ELSE 0 END AS q,
         CASE WHEN side = 'BUY' THEN -size_sat * price WHEN side = 'SELL' THEN size_sat * price ELSE 0 END AS c
  FROM rp
),
span AS (SELECT strategy, min((us + 3599999999) // 3600000000) * 3600 AS lo, max((us + 3599999999) // 3600000000) * 3600 AS hi FROM f GROUP BY 1),
g AS (
  SELECT t.strategy, s.symbol, t.tick
  FROM (SELECT strategy, unnest(range(lo, hi + 3600, 3600)) AS tick FROM span) t
  JOIN (SELECT DISTINCT strategy, symbol FROM f) s USING (strategy)
),
st AS (
  SELECT g.*,
    (SELECT sum(fill_pnl) FROM f WHERE f.strategy = g.strategy AND f.symbol = g.symbol AND f.us <= g.tick * 1000000) AS r,
    (SELECT sum(q) FROM f WHERE f.strategy = g.strategy AND f.symbol = g.symbol AND f.us <= g.tick * 1000000) AS n,
    (SELECT sum(c) FROM f WHERE f.strategy = g.strategy AND f.symbol = g.symbol AND f.us <= g.tick * 1000000) AS c,
    (SELECT arg_max(CAST(trunc(b.mid_price) AS BIGINT), struct_pack(r := b.received_at, q := b.seq)) FROM board_snapshots b
      WHERE b.symbol = g.symbol AND epoch_us(b.received_at) <= g.tick * 1000000) AS mid
  FROM g
)
SELECT strategy, make_timestamptz(tick * 1000000) AS tick,
  CAST(trunc(sum(coalesce(r, 0) + CASE WHEN mid IS NULL OR coalesce(n, 0) = 0 THEN 0
                   ELSE (coalesce(c, 0) + n * mid) / 100000000 - coalesce(r, 0) END)) AS BIGINT) AS equity
FROM st GROUP BY strategy, tick
"""

# The ledger job returns the equity rows it writes.
STRATEGY_LEDGER_JOB_SQL = EQUITY_CURVE_SQL

FLATTEN_INTENTS_SQL = _ORDERS_PREFIX_SQL + r""",
net AS (SELECT strategy, symbol, sum(CASE WHEN side = 'BUY' THEN size_sat WHEN side = 'SELL' THEN -size_sat ELSE 0 END) AS n FROM fills GROUP BY ALL)
SELECT strategy, symbol, 'CANCEL' AS action, child_order_acceptance_id, CAST(NULL AS DOUBLE) AS size FROM open_orders
UNION ALL
SELECT strategy, symbol, CASE WHEN n > 0 THEN 'SELL' ELSE 'BUY' END, CAST(NULL AS VARCHAR),
       CAST(round_even(abs(n) / 100000000, 3) AS DOUBLE)
FROM net WHERE round_even(abs(n) / 100000000, 3) > 0
"""
