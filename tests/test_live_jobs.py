"""Feed books, account statements and live decisions against SQL and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tickframe.plans import models as M
from tickframe.plans import orders as O


def test_replay_by_hand(spark):
    rows = [("S", 300, 100.0, 1.01), ("S", 600, 110.0, 1.0), ("S", 900, 120.0, 0.99), ("S", 1500, 100.0, 1.2), ("T", 300, 5.0, 0.5)]
    got = M.replay(spark.createDataFrame(rows, "symbol string, bar_end long, close double, prediction double"))
    assert [tuple(r)[4:] for r in got.orderBy("symbol", "bar_end").collect()] == [
        (1_000_000, 1_000_000, 0.0, 0.0), (1_000_000, 0, 0.1, 0.1), (-1_000_000, -2_000_000, 0.1, 0.2),
        (1_000_000, 2_000_000, 0.2, 0.4), (-1_000_000, -1_000_000, 0.0, 0.0)]


class _CloseOverOpen:
    """Stands in for a saved model: it predicts that the bar's own move goes on."""

    def transform(self, rows):
        return rows.withColumn("prediction", F.col("c_o"))


def test_threshold_decisions_by_hand(spark):
    # One five-minute bar every 300 s; features are complete from row 26 on.
    closes = {26: 101.0, 27: 102.0, 28: 99.0, 29: 98.0, 31: 103.0}
    minutes = [("S", 300 * i + 60, 100.0, 110.0, 90.0, closes.get(i, 100.0), 1.0) for i in range(33) if i != 30]
    windows = [("S", 300 * (i + 1), i not in (28, 32)) for i in range(33)] + [("T", 300, True)]
    got = M.threshold_decisions(
        _CloseOverOpen(), spark.createDataFrame(minutes, "symbol string, bar_end long, open double, high double, low double, close double, volume double"),
        spark.createDataFrame(windows, "symbol string, window_end long, healthy boolean"))
    assert sorted(tuple(r) for r in got.select("bar_end", "prediction", "side", "size_sat").collect()) == [
        (8100, 1.01, "BUY", 1_000_000), (8400, 1.02, None, None), (9000, 0.98, "SELL", 2_000_000), (9600, 1.03, "BUY", 2_000_000)]
