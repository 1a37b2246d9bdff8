"""The bar feature catalogue: one name per feature, computed only when asked for.

Features are defined over a gap-filled, numbered bar series (``_pos`` is the
row index per symbol; see ``bars.gap_fill``). Window features run in one
chunked pass whose halo (``BEHIND`` rows back, ``AHEAD`` rows forward) covers
the longest reach of any of them; recurrences (MACD, ATR, RSI) run in
``indicators``. Asking for a subset never changes a feature's values: each
feature is a fixed expression of the bars, and Catalyst drops the unused ones.

Row ``i`` counts from 0 per symbol; a rolling value over ``n`` rows is null
until row ``n - 1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import time_slot
from tickframe.operators import indicators, series
from tickframe.operators.bars import direction
from tickframe.operators.series import CHUNK, POS

BEHIND = 78  # ichimoku span 2 (52 rows, lagged 26) plus one row for its first difference
AHEAD = 26  # ichimoku late span

BAND_RATE = 0.00035  # band-touch threshold around the open
BB_N, BB_K = 9, 2.0
LAGS = 12
SIGN_WINDOWS = (3, 6, 12)
ICHI_CONVERSION, ICHI_BASE, ICHI_SPAN2, ICHI_SHIFT = 9, 26, 52, 26

P = ["open", "high", "low", "close"]
_LETTER = {"open": "o", "high": "h", "low": "l", "close": "c"}

DIRECTION = ["up", "positive_line", "negative_line", "sign_line", "same_dir"]
RATIOS = ["o_o", "h_o", "l_o", "c_o", "o_c", "h_c", "l_c", "c_c", "hl_o", "hl_c", "over"]
LAG_RATIOS = [f"{_LETTER[p]}_{i}_c" for i in range(1, LAGS + 1) for p in P]
SIGN_SUMS = [f"sign{n}" for n in SIGN_WINDOWS]
BOLLINGER = ["bb_middle", "bb_upper", "bb_lower", "bb_over", "bb_under"]
MACD = ["macd_s", "macd_m", "macd_l", "macd_s_o", "macd_m_o", "macd_l_o"]
ATR_RSI = ["atr", "atr_o", "rsi"]
ICHIMOKU = ["conversion", "base", "span1", "span2", "late_span",
            "signal1", "signal2", "signal3", "signal4", "signal5", "signal6"]
TARGETS = ["target_open", "target_high", "target_low", "target_close",
           "target_o_o", "target_h_o", "target_l_o", "target_c_o",
           "target_o_c", "target_h_c", "target_l_c", "target_c_c", "target_up", "target_over"]
SLOT = ["time"]

FAMILIES = {
    "direction": DIRECTION, "ratios": RATIOS, "lags": LAG_RATIOS, "sign_sums": SIGN_SUMS,
    "bollinger": BOLLINGER, "macd": MACD, "atr_rsi": ATR_RSI, "ichimoku": ICHIMOKU,
    "targets": TARGETS, "slot": SLOT,
}
ALL_FEATURES = [c for cols in FAMILIES.values() for c in cols]
RECURSIVE = set(MACD) | set(ATR_RSI)

# Names used by existing strategy specs, mapped to the catalogue's names.
ALIASES = {
    "UP": "up", "FirstUP": "first_up", "PositiveLine": "positive_line", "NegativeLine": "negative_line",
    "SignLine": "sign_line", "first_last_samedir": "same_dir",
    "O/O": "o_o", "H/O": "h_o", "L/O": "l_o", "C/O": "c_o", "O/C": "o_c", "H/C": "h_c", "L/C": "l_c", "C/C": "c_c",
    "H-L/O": "hl_o", "H-L/C": "hl_c", "Over": "over",
    "3SignLine": "sign3", "6SignLine": "sign6", "12SignLine": "sign12",
    "BBMiddle": "bb_middle", "BBUpper": "bb_upper", "BBLower": "bb_lower", "BBOver": "bb_over", "BBUnder": "bb_under",
    "MACDS": "macd_s", "MACDM": "macd_m", "MACDL": "macd_l",
    "MACDS/O": "macd_s_o", "MACDM/O": "macd_m_o", "MACDL/O": "macd_l_o",
    "ATR": "atr", "ATR/O": "atr_o", "RSI": "rsi",
    "1moku-conversion": "conversion", "1moku-base": "base", "1moku-precedent-span1": "span1",
    "1moku-precedent-span2": "span2", "1moku-late-span": "late_span",
    "1moku-signal1": "signal1", "1moku-signal2": "signal2", "1moku-signal3": "signal3",
    "1moku-signal4": "signal4", "1moku-signal5": "signal5", "1moku-signal6": "signal6",
    "Target_Open": "target_open", "Target_High": "target_high", "Target_Low": "target_low",
    "Target_Close": "target_close", "Target_O/O": "target_o_o", "Target_H/O": "target_h_o",
    "Target_L/O": "target_l_o", "Target_C/O": "target_c_o", "Target_O/C": "target_o_c",
    "Target_H/C": "target_h_c", "Target_L/C": "target_l_c", "Target_C/C": "target_c_c",
    "Target_UP": "target_up", "Target_Over": "target_over", "Time": "time", "Hour": "time",
    **{f"{_LETTER[p].upper()}-{i}/C": f"{_LETTER[p]}_{i}_c" for i in range(1, LAGS + 1) for p in P},
}

# (width, cycle) of the cyclic time slot per bar width.
SLOT_CYCLES = {60: 60, 300: 12, 3600: 24, 86400: 7}


def canonical(name: str) -> str:
    """Catalogue name of a feature given either naming."""
    return ALIASES.get(name, name)


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def _band_touch(o: Column, h: Column, lo: Column) -> Column:
    return F.coalesce((h >= o * F.lit(1 + BAND_RATE)) & (lo <= o * F.lit(1 - BAND_RATE)), F.lit(False))


def _row_features(wanted: set[str]) -> list[Column]:
    """Features of a single row (no window)."""
    o, h, lo, c = (F.col(x) for x in P)
    ro, rc = F.col("raw_open"), F.col("raw_close")
    exprs = {
        "up": F.col("up"),
        "positive_line": F.when(ro <= rc, 1).otherwise(0).cast("int"),
        "negative_line": F.when(ro > rc, -1).otherwise(0).cast("int"),
        "same_dir": F.when(F.col("up") == F.col("first_up"), 1).otherwise(-1).cast("int"),
        "o_o": _div(o, o), "h_o": _div(h, o), "l_o": _div(lo, o), "c_o": _div(c, o),
        "o_c": _div(o, c), "h_c": _div(h, c), "l_c": _div(lo, c), "c_c": _div(c, c),
        "hl_o": _div(h, o) - _div(lo, o), "hl_c": _div(h, c) - _div(lo, c),
        "over": _band_touch(o, h, lo),
    }
    exprs["sign_line"] = (exprs["positive_line"] + exprs["negative_line"]).cast("int")
    return [exprs[k].alias(k) for k in exprs if k in wanted]


def _mid(n: int, w: Window) -> Column:
    f = w.rowsBetween(-(n - 1), 0)
    return F.when(F.col(POS) >= n - 1, (F.max("high").over(f) + F.min("low").over(f)) / 2)


def _window_pass(d: DataFrame, w: Window, wanted: set[str]) -> DataFrame:
    """Window features inside one chunk; ``w`` is partitioned by (symbol, chunk), ordered by position."""
    o, h, lo, c = (F.col(x) for x in P)
    pos = F.col(POS)
    first = []
    for i in range(1, LAGS + 1):
        for p in P:
            name = f"{_LETTER[p]}_{i}_c"
            if name in wanted:
                first.append(_div(F.lag(p, i).over(w), c).alias(name))
    for n in SIGN_WINDOWS:
        if f"sign{n}" in wanted:
            first.append(F.when(pos >= n - 1, F.sum("up").over(w.rowsBetween(-(n - 1), 0))).cast("int").alias(f"sign{n}"))
    if wanted & set(BOLLINGER):
        f = w.rowsBetween(-(BB_N - 1), 0)
        mean = F.when(pos >= BB_N - 1, F.avg("close").over(f))
        sd = F.when(pos >= BB_N - 1, F.stddev_pop("close").over(f))
        first += [mean.alias("bb_middle"), (mean + F.lit(BB_K) * sd).alias("bb_upper"), (mean - F.lit(BB_K) * sd).alias("bb_lower")]
    need_ichi = wanted & set(ICHIMOKU)
    if need_ichi:
        first += [_mid(ICHI_CONVERSION, w).alias("conversion"), _mid(ICHI_BASE, w).alias("base"),
                  _mid(ICHI_SPAN2, w).alias("_mid52")]
        if "late_span" in wanted:
            first.append(F.lead("close", ICHI_SHIFT).over(w).alias("late_span"))
    if wanted & set(TARGETS):
        nxt = {p: F.lead(p, 1).over(w) for p in P}
        has_next = F.lead(POS, 1).over(w).isNotNull()
        t = {
            "target_open": nxt["open"], "target_high": nxt["high"], "target_low": nxt["low"], "target_close": nxt["close"],
            "target_o_o": _div(nxt["open"], o), "target_h_o": _div(nxt["high"], o),
            "target_l_o": _div(nxt["low"], o), "target_c_o": _div(nxt["close"], o),
            "target_o_c": _div(nxt["open"], c), "target_h_c": _div(nxt["high"], c),
            "target_l_c": _div(nxt["low"], c), "target_c_c": _div(nxt["close"], c),
            "target_up": F.when(has_next, direction(nxt["open"], nxt["close"])),
            "target_over": F.when(has_next, _band_touch(nxt["open"], nxt["high"], nxt["low"])),
        }
        first += [v.alias(k) for k, v in t.items() if k in wanted]
    d = d.select("*", *first) if first else d
    if wanted & {"bb_over", "bb_under"}:
        d = d.withColumn("bb_over", F.coalesce(c > F.col("bb_upper"), F.lit(False)))
        d = d.withColumn("bb_under", F.coalesce(c < F.col("bb_lower"), F.lit(False)))
    if need_ichi:
        d = d.withColumn("span1", F.lag((F.col("conversion") + F.col("base")) / 2, ICHI_SHIFT).over(w))
        d = d.withColumn("span2", F.lag("_mid52", ICHI_SHIFT).over(w))
        d = d.withColumn("signal2", F.when(F.col("conversion") > F.col("base"), 1).otherwise(0).cast("int"))
        d = d.withColumn("signal4", F.when((c > F.col("span1")) & (c > F.col("span2")), 1).otherwise(0).cast("int"))
        d = d.withColumn("signal6", F.when((c < F.col("span1")) & (c < F.col("span2")), 1).otherwise(0).cast("int"))
        for diff, base in (("signal1", "signal2"), ("signal3", "signal4"), ("signal5", "signal6")):
            d = d.withColumn(diff, (F.col(base) - F.lag(base, 1).over(w)).cast("int"))
        d = d.drop("_mid52")
    return d


def build_features(bars: DataFrame, columns: Sequence[str], width_s: int = 300,
                   chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add the requested features (either naming) to gap-filled, numbered bars.

    ``bars`` must carry symbol, bar_end, ``_pos``, filled open/high/low/close,
    ``raw_open``/``raw_close``, ``up``, ``first_up`` and ``last_ts`` as made by
    ``bars.gap_fill``. Returns the input columns plus the features, named as
    in the catalogue.
    """
    wanted = {canonical(c) for c in columns}
    unknown = wanted - set(ALL_FEATURES) - {"first_up", "up"}
    if unknown:
        raise ValueError(f"unknown features: {sorted(unknown)}")
    rec = sorted(wanted & RECURSIVE)
    out = bars.select("*", *_row_features(wanted - {"up"}))
    if "time" in wanted:
        cycle = SLOT_CYCLES[width_s]
        out = out.withColumn("time", time_slot(F.col("last_ts"), width_s, cycle))
    windowed = wanted & (set(LAG_RATIOS) | set(SIGN_SUMS) | set(BOLLINGER) | set(ICHIMOKU) | set(TARGETS))
    if not windowed and not rec:
        return out
    behind = (BEHIND if wanted & set(ICHIMOKU) else LAGS) if windowed else 0
    if rec:
        behind, chunk_rows = max(behind, 1), max(chunk_rows, indicators.LEAST_CHUNK_ROWS)
    ahead = AHEAD if "late_span" in wanted else (1 if windowed else 0)
    d = series.halo_chunks(out, POS, chunk_rows, behind=behind, ahead=ahead)
    if windowed:
        d = _window_pass(d, series.chunk_window(["symbol"]), windowed)
    if rec:
        return indicators.append_recurrences(d, rec)
    return d.filter(F.col(series.OWN)).drop(CHUNK, series.OWN)


def select_features(bars: DataFrame, columns: Sequence[str], width_s: int = 300) -> DataFrame:
    """Keys plus the requested features in the order asked, named as asked."""
    feats = build_features(bars, columns, width_s)
    return feats.select("symbol", "bar_end", *[F.col(canonical(c)).alias(c) for c in columns])


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose listed columns are all present."""
    return df.dropna(how="any", subset=list(columns))
