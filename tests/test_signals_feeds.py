"""Signals, feed decoding, pages and archives: DuckDB SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, duck
from tickframe.operators import signals as S
from tickframe.plans import signals as P

SIGNALS = ["threshold_reversal_orders", "ensemble_vote_rebalance", "band_quote_orders", "running_quote_rate", "cloud_signal_orders"]


@pytest.mark.parametrize("name", SIGNALS)
def test_signal_jobs_match_sql(spark, sf001, name):
    assert_matches_sql(getattr(P, name)(spark, sf001), duck(sf001), getattr(P, name.upper() + "_SQL"), abs_=1e-6)


def _scored(spark, preds):
    rows = [("S", 300 * (i + 1), i, p) for i, p in enumerate(preds)]
    return spark.createDataFrame(rows, "symbol string, bar_end long, _pos long, pred double")


def test_stop_and_reverse_cases(spark):
    # short first (0.5), then exactly 1.0 reverses with two units, 0.999 after a short does nothing
    got = [(r.bar_end, r.side, r.size_sat) for r in
           S.stop_and_reverse(_scored(spark, [0.5, 1.0, None, 1.2, 0.999, 0.998]), "pred").orderBy("bar_end").collect()]
    assert got == [(300, "SELL", 1_000_000), (600, "BUY", 2_000_000), (1500, "SELL", 2_000_000)]


def test_ensemble_targets(spark):
    # votes made up for the test: sum 3 after a short of 1 unit buys 3 units
    rows = [("S", 300 * (i + 1), i, v) for i, v in enumerate([-1, 3, 1, 5, -5])]
    df = spark.createDataFrame(rows, "symbol string, bar_end long, _pos long, v int")
    got = [(r.vote_sum, r.target_sat, r.side, r.size_sat) for r in
           S.ensemble_rebalance(df, [lambda w: F.col("v")]).orderBy("bar_end").collect()]
    assert got == [(-1, -1_000_000, "SELL", 1_000_000), (3, 2_000_000, "BUY", 3_000_000),
                   (1, 1_000_000, "SELL", 1_000_000), (5, 3_000_000, "BUY", 2_000_000), (-5, -3_000_000, "SELL", 6_000_000)]


def test_band_quote_prices(spark):
    df = spark.createDataFrame([("S", 300, 1_234_567.0, True), ("S", 600, 1_000_000.0, False)],
                               "symbol string, bar_end long, close double, hit boolean")
    got = sorted((r.side, r.price) for r in S.band_quotes(df, "hit").collect())
    assert got == [("BUY", 1_234_134), ("SELL", 1_234_999)]
