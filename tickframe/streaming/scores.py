"""Feature rows of closed five-minute bars, kept up to date bar by bar.

Each symbol's state holds the exponential averages and last prices behind its
features, so that a new bar needs no old ones. Missing prices are filled between
the known ones around them, as on stored bars; a bar therefore waits until
each of its prices, or a later one, is known.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickframe._shipping import ship_by_value
from tickframe.operators.bars import PRICES, bucket_aggregates, ceil_multiple, direction
from tickframe.operators.indicators import MACD_PARAMS, averages_of, seeded_average
from tickframe.streaming.runner import SENTINEL_TIME

ship_by_value(__name__)

WIDTH_S = 300
END_MS = int(SENTINEL_TIME.timestamp() * 1000) - 86_400_000
CLOSED_BARS = "symbol string, bar_end long, open double, high double, low double, close double, first_up int, up int, closed_at timestamp"
FEATURES = "symbol string, bar_end long, macd_s_o double, up int, first_up int, c_o double, c_1_c double, h_o double, l_o double"
MACD = "macd_s_o"


def closed_bar_stream(minutes: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Five-minute bars of a stream of archived minute bars, each emitted once when the watermark closes it."""
    m = minutes.withColumn("bar_end", (F.col("timestamp") + F.lit(60)).cast("long"))
    m = m.withColumn("closed_at", F.timestamp_seconds(ceil_multiple(F.col("bar_end"), WIDTH_S))).withWatermark("closed_at", watermark)
    m = m.dropDuplicatesWithinWatermark(["symbol", "timestamp"]).withColumn("_child_up", direction(F.col("open"), F.col("close")))
    bars = m.groupBy("symbol", "closed_at").agg(*bucket_aggregates())
    return bars.select("symbol", F.unix_seconds("closed_at").alias("bar_end"), *PRICES, F.col("first_up").cast("int").alias("first_up"),
                       direction(F.col("open"), F.col("close")).cast("int").alias("up"), "closed_at")


class Series:
    """One symbol's bars so far: what later features depend on, and the bars whose prices aren't final yet."""

    def __init__(self, saved: str | None):
        kept = json.loads(saved) if saved else {}
        self.count, self.end = kept.get("count", 0), kept.get("end")  # final bars, gaps included, and the last one's label
        self.known = kept.get("known", [None] * 4)  # newest known (row, price) of each price column
        self.close = kept.get("close")
        self.ratios = kept.get("ratios", [])  # close/open of all bars, until they seed the averages
        self.averages = kept.get("averages")
        self.waiting = kept.get("waiting", [])  # bars as (bar_end, open, high, low, close, first_up, up)

    def saved(self) -> str:
        return json.dumps(self.__dict__)

    def add(self, bars: list[list], last: bool) -> pd.DataFrame:
        """Take further bars, in order, and return the features of all that are final; with ``last`` all are."""
        rows = list(self.waiting)
        for bar in bars:
            while rows and rows[-1][0] + WIDTH_S < bar[0] or not rows and self.count and self.end + WIDTH_S < bar[0]:
                rows.append([(rows[-1][0] if rows else self.end) + WIDTH_S, None, None, None, None, None, -1])
            rows.append(bar)
        at, prices, final = self.count + np.arange(len(rows)), [], len(rows)
        for k in range(4):
            x = np.array([r[1 + k] for r in rows], float)
            real = np.flatnonzero(~np.isnan(x))
            points = ([self.known[k]] if self.known[k] else []) + [[int(at[i]), float(x[i])] for i in real]
            final = min(final, int(real[-1]) + 1 if len(real) else 0)
            prices.append(np.interp(at, *zip(*points, strict=True)) if points and len(rows) else x)
        final = len(rows) if last else final
        for k in range(4):
            real = [[int(at[i]), float(rows[i][1 + k])] for i in range(final) if rows[i][1 + k] is not None]
            self.known[k] = real[-1] if real else self.known[k]
        self.waiting = rows[final:]
        return self._features(rows[:final], *(p[:final] for p in prices))

    def _features(self, rows: list[list], o: np.ndarray, h: np.ndarray, lo: np.ndarray, c: np.ndarray) -> pd.DataFrame:
        if not rows:
            return pd.DataFrame(columns=["bar_end"])
        before = np.concatenate([[np.nan if self.close is None else self.close], c[:-1]])
        with np.errstate(divide="ignore", invalid="ignore"):
            c_o, h_o, l_o = (np.where(o != 0, x / o, np.nan) for x in (c, h, lo))
            c_1_c = np.where(c != 0, before / c, np.nan)
        rules = averages_of([MACD])
        x, first = (np.concatenate([self.ratios, c_o]), len(self.ratios)) if self.averages is None else (c_o, 0)
        lines = {n: seeded_average(x, self.averages and self.averages[n], *rule)[first:] for n, (_, *rule) in rules.items()}
        at = self.count + np.arange(len(rows))
        _, slow, signal = MACD_PARAMS["s"]
        macd = np.where(at >= slow + signal - 2, lines[f"{MACD}:fast"] - lines[f"{MACD}:slow"], np.nan)
        self.count, self.end, self.close = self.count + len(rows), rows[-1][0], float(c[-1])
        if self.averages is not None or self.count >= slow:
            self.averages, self.ratios = {n: float(v[-1]) for n, v in lines.items()}, []
        else:
            self.ratios = x.tolist()
        return pd.DataFrame({"bar_end": [r[0] for r in rows], MACD: macd, "up": [r[6] for r in rows], "first_up": [r[5] for r in rows],
                             "c_o": c_o, "c_1_c": c_1_c, "h_o": h_o, "l_o": l_o})


def _feature_step(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    series = Series(state.get[0] if state.exists else None)
    bars = [] if state.hasTimedOut else [p for p in parts if len(p)]
    table = pd.concat(bars).sort_values("bar_end") if bars else pd.DataFrame()
    columns = ["bar_end", *PRICES, "first_up", "up"]
    new = table[columns].astype(object).where(table[columns].notna(), None).to_numpy().tolist() if bars else []
    at_end = state.hasTimedOut or state.getCurrentWatermarkMs() >= END_MS
    found = series.add([[int(r[0]), *r[1:5], *(None if x is None else int(x) for x in r[5:])] for r in new], at_end)
    if at_end:
        state.remove()
    else:
        state.update((series.saved(),))
        state.setTimeoutTimestamp(END_MS)
    if len(found):
        found = found.dropna()
        yield found.assign(symbol=key[0])[[c.split()[0] for c in FEATURES.split(", ")]].astype({"up": "int32", "first_up": "int32"})


def feature_stream(bars: DataFrame) -> DataFrame:
    """The complete feature rows of a stream of closed bars; bars with a missing feature give none."""
    return bars.withWatermark("closed_at", "0 seconds").groupBy("symbol").applyInPandasWithState(
        _feature_step, FEATURES, "saved string", "append", GroupStateTimeout.EventTimeTimeout)
