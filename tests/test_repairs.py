"""Cases in which order, lateness or a border between chunks once changed a result."""

import datetime as dt
import math

import pandas as pd

from tickframe.operators import indicators
from tickframe.operators.series import POS
from tickframe.plans.market import profit_regions


def test_indicators_do_not_depend_on_chunks(spark):
    close = [100.0 + (i * 7 % 13) for i in range(300)] + [104.0] * 12_000 + [104.0 + i % 3 for i in range(100)]
    bars = spark.createDataFrame(pd.DataFrame({"symbol": "A", POS: range(len(close)), "open": 100.0, "high": [c + 1 for c in close], "low": 99.0, "close": close}))
    wanted = indicators.RECURRENCE_COLUMNS
    whole, parts = ({r[POS]: r for r in indicators.recurrences(bars, wanted, n).collect()} for n in (20_000, 700))
    for i in range(len(close)):
        for c in wanted:
            a, b = whole[i][c], parts[i][c]
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)), (i, c, a, b)
    assert 10 < whole[9000].rsi < 90 and math.isclose(whole[9000].rsi, whole[300].rsi, rel_tol=1e-6)


class State:
    """Stands in for the stored state of one strategy and symbol."""

    exists, hasTimedOut, value, watermark = False, False, None, 0

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.exists, self.value = True, value

    @property
    def get(self):
        return self.value

    def setTimeoutTimestamp(self, _):
        pass

    def remove(self):
        self.exists = False


def test_crossings_round_down(spark):
    at = [dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 1, 0, 0, 1)]
    for a, b in ((2_999_999_999, -1), (7_000_003, -11), (10**15, -3)):
        log = spark.createDataFrame([("s", at[0], a), ("s", at[1], b)], "strategy string, ts timestamp, income long")
        first = min(profit_regions(log).collect(), key=lambda r: r.region_no)
        assert first.end_ts - at[0] == dt.timedelta(microseconds=3_600_000_001 * a // (a - b))
