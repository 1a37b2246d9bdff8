"""Order lifecycle and FIFO ledger: DuckDB SQL on stored tables and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, duck
from tickframe.plans import market as M
from tickframe.plans import orders as P

CHECKED = [
    "own_child_orders", "own_fills", "parent_child_links", "order_fill_progress", "open_child_orders",
    "open_parent_orders", "expired_orders", "order_exposure", "fill_mid_asof", "fifo_lot_matches",
    "position_after_fill", "open_lots", "realized_pnl", "unrealized_pnl", "equity_curve", "flatten_intents",
]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_order_jobs_match_sql(spark, which, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(getattr(P, name)(spark, d), duck(d), getattr(P, name.upper() + "_SQL"), rel=1e-9, abs_=1e-6)


MARKET = ["healthy_market_windows", "decision_phase_trades", "latest_book_levels", "equity_log_summary", "pnl_regions"]


@pytest.mark.parametrize("name", MARKET)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_market_jobs_match_sql(spark, which, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(getattr(M, name)(spark, d), duck(d), getattr(M, name.upper() + "_SQL"), abs_=1e-6)


def _fills(spark, rows):
    t0 = dt.datetime(2026, 10, 20, tzinfo=dt.timezone.utc)
    data = [("s", "X", seq, t0 + dt.timedelta(seconds=seq), side, float(px), sat) for seq, side, px, sat in rows]
    return spark.createDataFrame(data, "strategy string, symbol string, seq long, event_date timestamp, side string, price double, size_sat long")


def L_yen(row):
    return float(row.pnl_raw) / 1e8


def _events(spark, rows):
    t0 = dt.datetime(2026, 10, 20, tzinfo=dt.timezone.utc)
    data = [(seq, "X", oid, acc, t0 + dt.timedelta(seconds=seq), typ, "LIMIT" if typ == "ORDER" else None,
             t0 + dt.timedelta(days=1) if typ == "ORDER" else None, None, seq if typ == "EXECUTION" else None,
             "BUY" if typ in ("ORDER", "EXECUTION") else None, 100.0, size, 0.0, 0.0) for seq, oid, acc, typ, size in rows]
    schema = ("seq long, symbol string, child_order_id string, child_order_acceptance_id string, event_date timestamp, "
              "event_type string, child_order_type string, expire_date timestamp, reason string, exec_id long, side string, "
              "price double, size double, commission double, sfd double")
    return spark.createDataFrame(data + [data[0]], schema)  # the first event is delivered twice


def test_order_lifecycle_cases(spark):
    # Acceptance ids and orders are made up for the test.
    ev = _events(spark, [
        (1, "o1", "a1", "ORDER", 0.02), (2, "o1", "a1", "EXECUTION", 0.01),
        (3, "o2", "a2", "ORDER", 0.02), (4, "o2", "a2", "EXECUTION", 0.01), (5, "o2", "a2", "EXECUTION", 0.01),
        (6, "o3", "a3", "ORDER", 0.02), (7, "o3", "a3", "CANCEL", 0.02), (8, "o3", "a3", "EXECUTION", 0.01),
        (9, "o4", "zz", "ORDER", 0.02), (10, "o4", "zz", "EXECUTION", 0.01),
        (11, "o5", "a5", "ORDER", 0.01), (12, "o5", "a5", "EXECUTION", 0.02), (13, "o5", "a5", "EXECUTION", 0.01),
    ])
    t0 = dt.datetime(2026, 10, 20, tzinfo=dt.timezone.utc)
    subs = spark.createDataFrame([(a, "s", "X", t0, "child") for a in ["a1", "a2", "a3", "a5"]],
                                 "acceptance_id string, strategy string, symbol string, ts timestamp, kind string")
    parents = spark.createDataFrame([],
                                    "seq long, symbol string, parent_order_id string, parent_order_acceptance_id string, "
                                    "event_date timestamp, event_type string, parent_order_type string, reason string, "
                                    "child_order_type string, parameter_index int, child_order_acceptance_id string, side string, "
                                    "price double, size double, expire_date timestamp")
    st = P.OrderState(ev, parents, subs)
    fills = sorted(r.seq for r in st.fills.collect())
    assert fills == [2, 4, 5, 12]
    prog = {r.child_order_acceptance_id: (r.executed_sat, r.remaining_sat, r.status)
            for r in P._progress(st).collect()}
    assert prog == {"a1": (1_000_000, 1_000_000, "open"), "a2": (2_000_000, 0, "filled"),
                    "a3": (0, 2_000_000, "cancelled"), "a5": (2_000_000, 0, "filled")}
    exp = P.O.exposure(st.fills, P._open_orders(st)).collect()[0]
    assert (exp.position_sat, exp.open_sat, exp.exposure_sat) == (5_000_000, 1_000_000, 6_000_000)


def test_equity_identity_on_stored_tables(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    led = P._ledger(spark, d)
    snaps = P._snapshots(spark, d)
    u = P.unrealized_of(led, snaps)
    r = P._realized_cols(led.realized)
    j = u.join(r, on=["strategy", "symbol", "seq"]).join(led.base.select("strategy", "symbol", "seq", "cash_raw", "net"), on=["strategy", "symbol", "seq"])
    bad = j.filter(F.col("mid").isNotNull()).withColumn(
        "diff", F.col("realized_to_date") + F.col("unrealized") - (F.col("cash_raw").cast("double") + F.col("net") * F.col("mid")) / 1e8
    ).filter(F.abs("diff") > 1e-6)
    assert bad.count() == 0
    eq = P.equity_curve(spark, d)
    assert eq.count() > 0 and eq.filter(F.col("equity").isNull()).count() == 0
