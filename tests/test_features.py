"""Feature catalogue: DuckDB SQL, hand-worked ramp values, chunking invariance."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, duck
from tickframe.operators import bars as B
from tickframe.operators import features as FT
from tickframe.operators import indicators as I
from tickframe.plans import features as P

CHECKED = [
    ("bar_direction_flags", P.BAR_DIRECTION_FLAGS_SQL),
    ("price_ratio_features", P.PRICE_RATIO_FEATURES_SQL),
    ("lag_ratio_features", P.LAG_RATIO_FEATURES_SQL),
    ("sign_line_sums", P.SIGN_LINE_SUMS_SQL),
    ("bollinger_bands", P.BOLLINGER_BANDS_SQL),
    ("ichimoku_features", P.ICHIMOKU_FEATURES_SQL),
    ("next_bar_targets", P.NEXT_BAR_TARGETS_SQL),
]


@pytest.mark.parametrize("name,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_window_features_match_sql(spark, name, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_matches_sql(getattr(P, name)(spark, d), duck(d), sql, rel=1e-7, abs_=1e-7)


def _ramp(spark, n=100):
    rows = [("S", 300 * (i + 1), i, 100.0 + i, 101.0 + i, 99.0 + i, 100.0 + i, 100.0 + i, 100.0 + i, 1, 1, 300 * (i + 1))
            for i in range(n)]
    return spark.createDataFrame(
        rows, "symbol string, bar_end long, _pos long, open double, high double, low double, close double, "
              "raw_open double, raw_close double, up int, first_up int, last_ts long")


def test_ramp_fixture(spark):
    feats = FT.build_features(_ramp(spark), FT.MACD + FT.ATR_RSI + FT.BOLLINGER + FT.ICHIMOKU, 300)
    rows = {r["_pos"]: r for r in feats.collect()}
    x = lambda i: 100.0 + i

    def check(col, first, value):
        for i in range(100):
            v = rows[i][col]
            if i < first:
                assert v is None, (col, i, v)
            else:
                assert math.isclose(v, value(i), rel_tol=1e-9, abs_tol=1e-9), (col, i, v)

    check("macd_s", 26, lambda i: 6.5)
    check("macd_m", 33, lambda i: 7.0)
    check("macd_l", 46, lambda i: 10.0)
    check("atr", 14, lambda i: 2.0)
    check("rsi", 14, lambda i: 100.0)
    check("bb_middle", 8, lambda i: x(i) - 4)
    check("bb_upper", 8, lambda i: x(i) - 4 + 2 * math.sqrt(20 / 3))
    check("conversion", 8, lambda i: x(i) - 4)
    check("base", 25, lambda i: x(i) - 12.5)
    check("span1", 51, lambda i: x(i) - 34.25)
    check("span2", 77, lambda i: x(i) - 51.5)
    assert [rows[i]["signal2"] for i in (24, 25, 26)] == [0, 1, 1]
    assert [rows[i]["signal4"] for i in (76, 77)] == [0, 1]
    assert rows[0]["signal1"] is None and rows[25]["signal1"] == 1 and rows[26]["signal1"] == 0
    assert rows[77]["signal3"] == 1 and rows[78]["signal3"] == 0


def test_macd_seed_alignment():
    fast, slow = (I._average(np.array([1.0, 2, 4, 8, 16]), 0, None, 2 / (n + 1), 2, n) for n in (2, 3))
    got = I.macd_line(fast, slow, np.arange(5), 3, 2)
    assert np.isnan(got[:3]).all()
    assert math.isclose(got[3], 7 / 6) and math.isclose(got[4], 79 / 36)


def test_recurrences_do_not_depend_on_chunking(spark):
    rng = np.random.default_rng(7)
    c = 1000 + np.cumsum(rng.normal(0, 3, 1500))
    rows = [("S", int(i), float(c[i] - 1), float(c[i] + 2), float(c[i] - 3), float(c[i])) for i in range(len(c))]
    rows += [("T", int(i), 5.0, 6.0, 4.0, 5.0 + (i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "symbol string, _pos long, open double, high double, low double, close double")
    whole = {(r.symbol, r._pos): r for r in I.recurrences(df, I.RECURRENCE_COLUMNS, chunk_rows=1 << 14).collect()}
    small = {(r.symbol, r._pos): r for r in I.recurrences(df, I.RECURRENCE_COLUMNS, chunk_rows=1100).collect()}
    assert whole.keys() == small.keys()
    for k, a in whole.items():
        b = small[k]
        for col in I.RECURRENCE_COLUMNS:
            if a[col] is None:
                assert b[col] is None
            else:
                assert math.isclose(a[col], b[col], rel_tol=1e-9, abs_tol=1e-12), (k, col, a[col], b[col])


def test_window_features_do_not_depend_on_chunking(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    bars = P.five_minute_bars(spark, d)
    cols = FT.LAG_RATIOS + FT.SIGN_SUMS + FT.BOLLINGER + FT.ICHIMOKU + FT.TARGETS
    a = FT.build_features(bars, cols, 300).select("symbol", "bar_end", *cols)
    b = FT.build_features(bars, cols, 300, chunk_rows=97).select("symbol", "bar_end", *cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_asking_for_a_subset_changes_nothing(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    bars = P.five_minute_bars(spark, d)
    full = FT.select_features(bars, FT.ALL_FEATURES, 300).select("symbol", "bar_end", "c_1_c", "macd_s_o", "up")
    part = FT.select_features(bars, ["C-1/C", "MACDS/O", "UP"], 300)
    assert full.exceptAll(part.toDF(*full.columns)).count() == 0


def test_strategy_rows_are_complete_and_ordered(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = P.strategy_feature_rows(spark, d)
    assert rows.columns == ["symbol", "bar_end", *P.STRATEGY_FEATURES, P.STRATEGY_LABEL]
    assert rows.dropna().count() == rows.count() > 0
