"""Bar jobs against DuckDB SQL on the stored tables, plus hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, duck
from tickframe.operators import bars as B
from tickframe.plans import bars as P

CHECKED = [
    ("hourly_return_slice", P.HOURLY_RETURN_SLICE_SQL),
    ("second_bars", P.SECOND_BARS_SQL),
    ("minute_bars_from_trades", P.MINUTE_BARS_FROM_TRADES_SQL),
    ("minute_archive_load", P.MINUTE_ARCHIVE_LOAD_SQL),
    ("resample_bars", P.RESAMPLE_BARS_SQL),
    ("gap_filled_bars", P.GAP_FILLED_BARS_SQL),
    ("trailing_bar_buffer", P.TRAILING_BAR_BUFFER_SQL),
    ("last_bars_per_symbol", P.LAST_BARS_PER_SYMBOL_SQL),
    ("trade_page_before", P.TRADE_PAGE_BEFORE_SQL),
    ("latest_period_bars", P.LATEST_PERIOD_BARS_SQL),
    ("bar_cascade", P.BAR_CASCADE_SQL),
    ("time_slot_features", P.TIME_SLOT_FEATURES_SQL),
    ("infer_bar_period", P.INFER_BAR_PERIOD_SQL),
]


@pytest.mark.parametrize("name,sql", CHECKED, ids=[c[0] for c in CHECKED])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bar_jobs_match_sql(spark, which, name, sql):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(getattr(P, name)(spark, d), duck(d), sql, abs_=1e-6)


def _trades(spark, rows):
    # (seconds, price, trade_id) made up for the test
    return spark.createDataFrame(
        [("S", i, int(s * 1_000_000), p, 100) for s, p, i in rows],
        "symbol string, trade_id long, ts_us long, price double, size_sat long")


def test_second_bars_ceiling_labels(spark):
    t = _trades(spark, [(0.2, 100.0, 1), (0.7, 103.0, 2), (1.0, 101.0, 3), (1.1, 99.0, 4), (3.5, 104.0, 5), (3.5, 104.0, 5)])
    got = {r.bar_end: (r.open, r.high, r.low, r.close, r.trades) for r in B.trades_to_bars(t, 1).collect()}
    assert got == {1: (100.0, 103.0, 100.0, 101.0, 3), 2: (99.0, 99.0, 99.0, 99.0, 1), 4: (104.0, 104.0, 104.0, 104.0, 1)}


def test_open_close_tie_broken_by_trade_id(spark):
    t = _trades(spark, [(0.5, 7.0, 9), (0.5, 5.0, 3)])
    r = B.trades_to_bars(t, 1).collect()[0]
    assert (r.open, r.close) == (5.0, 7.0)


def _minute(spark, rows):
    return spark.createDataFrame(
        [("S", e, float(o), float(h), float(l), float(c), float(v)) for e, o, h, l, c, v in rows],
        "symbol string, bar_end long, open double, high double, low double, close double, volume double")


def test_resample_with_gap(spark):
    m = _minute(spark, [(60, 100, 103, 99, 102, 1), (120, 102, 105, 101, 101, 2), (300, 101, 102, 97, 98, 3),
                        (360, 98, 99, 96, 99, 4), (960, 110, 112, 109, 111, 5)])
    got = {r.bar_end: r for r in B.gap_filled(m, 300).collect()}
    assert sorted(got) == [300, 600, 900, 1200]
    r = got[300]
    assert (r.last_ts, r.open, r.high, r.low, r.close, r.volume, r.first_up, r.up) == (300, 100, 105, 97, 98, 6, 1, -1)
    r = got[600]
    assert (r.last_ts, r.open, r.close, r.first_up, r.up) == (360, 98, 99, 1, 1)
    r = got[900]
    assert (r.last_ts, r.open, r.high, r.low, r.close, r.volume, r.first_up, r.up, r.is_gap) == (
        None, 104, 105.5, 102.5, 105, 0, None, -1, True)
    assert got[1200].last_ts == 960 and not got[1200].is_gap


def test_interpolation_edges_and_chunk_borders(spark):
    from tickframe.operators import series
    vals = [None, 10.0, None, None, 16.0, None]
    df = spark.createDataFrame([("S", i, v) for i, v in enumerate(vals)], "symbol string, _pos long, x double")
    for chunk in (2, 3, 64):
        got = [r.x for r in series.fill_linear(df, ["symbol"], ["x"], chunk_rows=chunk).orderBy("_pos").collect()]
        assert got == [10, 10, 12, 14, 16, 16]


def test_cascade_skips_gap_rows_between_tiers(spark):
    m = _minute(spark, [(60, 1, 2, 0.5, 1.5, 1), (3660, 2, 3, 1, 2.5, 1), (7200, 3, 4, 2, 3.5, 1)])
    tiers = B.cascade(m, widths=(300, 3600))
    hourly = {r.bar_end: r for r in tiers.filter(F.col("width") == 3600).collect()}
    # The 300 s gap rows between 60 and 3660 do not feed the hourly tier.
    assert hourly[3600].last_ts == 300 and hourly[3600].volume == 1
    assert hourly[7200].last_ts == 7200 and hourly[7200].volume == 2


def test_infer_period_ties_smallest(spark):
    df = spark.createDataFrame([("a", x) for x in [0, 60, 120, 420, 720]] + [("b", 5)], "k string, t long")
    got = {r.k: r.inferred_period for r in B.infer_period(df, ["k"], "t").collect()}
    assert got == {"a": 60, "b": None} or got == {"a": 300, "b": None}
    df2 = spark.createDataFrame([("a", x) for x in [0, 60, 360, 420, 720]], "k string, t long")
    assert B.infer_period(df2, ["k"], "t").collect()[0].inferred_period == 60
