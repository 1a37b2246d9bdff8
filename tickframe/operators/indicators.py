"""Recursive indicators: MACD lines, Wilder ATR and RSI.

These are recurrences, not window aggregates, so they run in pandas, one
group per (symbol, chunk) of a numbered bar series. Each chunk carries a
halo of ``HALO`` earlier rows; the recurrence starts at the first row it
holds. The slowest decay here is 0.95 per row (EMA of 39), so after 1,024
rows the influence of the start is below 1e-22 of the value: chunked output
equals the unchunked recurrence to double precision. The first chunk holds
position 0 and is exact by construction.

Conventions (warm-up counted from position 0):

* EMA(n) seeds with the mean of ``n`` values, then ``e = (x - e) * 2/(n+1) + e``.
* MACD(f, s, g) = EMA_f - EMA_s, both seeded at row ``s - 1`` (slow from rows
  ``0..s-1``, fast from rows ``s-f..s-1``); output from row ``s + g - 2``.
* True range at row ``i >= 1`` is ``max(H - L, |H - C[i-1]|, |L - C[i-1]|)``;
  ATR(14) seeds at row 14 with the mean of true ranges 1..14, then
  ``a = (a * 13 + TR) / 14``.
* RSI(14) smooths gains and losses of close changes like ATR;
  ``100 * gain / (gain + loss)``, or 0 when both are 0; first at row 14.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe._shipping import ship_by_value
from tickframe.operators import series
from tickframe.operators.series import CHUNK, OWN, POS

ship_by_value(__name__)

# MACD parameter sets (fast, slow, signal) of the short, medium and long lines.
MACD_PARAMS = {"s": (6, 19, 9), "m": (12, 26, 9), "l": (19, 39, 9)}

ATR_N = 14
RSI_N = 14

RECURRENCE_COLUMNS = [
    "macd_s", "macd_m", "macd_l", "macd_s_o", "macd_m_o", "macd_l_o", "atr", "atr_o", "rsi",
]


#: Every average is settled by row 39; the first chunk must hold the rows that seed it.
LEAST_CHUNK_ROWS = 64
#: Gain and loss averages below this keep their proportion instead of fading to zero in a flat stretch.
FAINT = 1e-200


def averages_of(wanted: list[str]) -> dict[str, tuple[str, float, int, int]]:
    """Exponential averages behind the wanted columns: input series, weight of a new value, seed row, seed length."""
    out = {}
    for key, (fast, slow, _) in MACD_PARAMS.items():
        for name, source in ((f"macd_{key}", "c"), (f"macd_{key}_o", "c_o")):
            if name in wanted:
                out[f"{name}:slow"] = (source, 2 / (slow + 1), slow - 1, slow)
                out[f"{name}:fast"] = (source, 2 / (fast + 1), slow - 1, fast)
    out |= {n: (n, 1 / ATR_N, ATR_N, ATR_N) for n in ("atr", "atr_o") if n in wanted}
    return out | ({n: (n, 1 / RSI_N, RSI_N, RSI_N) for n in ("gain", "loss")} if "rsi" in wanted else {})


def _inputs(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
    """The averaged series of one chunk, sorted by position; the first row has no previous close."""
    o, h, lo, c = (pdf[x].to_numpy(float) for x in ("open", "high", "low", "close"))
    prev = np.concatenate([[np.nan], c[:-1]])
    with np.errstate(divide="ignore", invalid="ignore"):
        c_o, h_o, l_o = (np.where(o != 0, x / o, np.nan) for x in (c, h, lo))
    change = c - prev
    return {"c": c, "c_o": c_o, "atr": _true_range(h, lo, prev), "atr_o": _true_range(h_o, l_o, np.ones(len(c))),
            "gain": np.where(np.isnan(change), np.nan, np.maximum(change, 0)),
            "loss": np.where(np.isnan(change), np.nan, np.maximum(-change, 0))}


def _true_range(h: np.ndarray, lo: np.ndarray, prev: np.ndarray) -> np.ndarray:
    return np.maximum(h - lo, np.maximum(np.abs(h - prev), np.abs(lo - prev)))


def _average(x: np.ndarray, first: int, start: float | None, weight: float, seed_row: int, seed_rows: int) -> np.ndarray:
    """The average on each row from index ``first`` on, from the state before it or else from its seed."""
    out = np.full(len(x), np.nan)
    if start is None:
        if len(x) <= seed_row:
            return out
        start = out[seed_row] = float(np.mean(x[seed_row - seed_rows + 1:seed_row + 1]))
        first = seed_row + 1
    # Once a value is missing, so are all averages from there on.
    missing = np.flatnonzero(np.isnan(x[first:]))
    end = first + int(missing[0]) if len(missing) else len(x)
    out[first:end] = _follow(x[first:end], start, 1 - weight)
    return out


def _follow(x: np.ndarray, start: float, kept: float, step: int = 64) -> np.ndarray:
    """``e = kept * e + (1 - kept) * x`` on every row after the value ``start``.

    Within a block of rows every average is a weighted sum of the block's
    values, which one matrix product gives for all blocks. Only the value that
    each block hands to the next takes a step of its own.
    """
    n = len(x)
    ages = np.subtract.outer(np.arange(step), np.arange(step))
    weights = np.where(ages >= 0, (1 - kept) * kept ** np.maximum(ages, 0), 0.0)
    own = np.pad(x, (0, -n % step)).reshape(-1, step) @ weights.T
    before = np.empty(len(own))
    for k, last in enumerate(own[:, -1]):
        before[k] = start
        start = start * kept**step + last
    return (own + before[:, None] * kept ** np.arange(1, step + 1)).ravel()[:n]


def seeded_average(x: np.ndarray, start: float | None, weight: float, seed_row: int, seed_rows: int) -> np.ndarray:
    """The average on each row of a series that follows the value ``start``, or begins at row 0 without one."""
    return _average(x, 0, start, weight, seed_row, seed_rows)


def _gain_and_loss(gain: np.ndarray, loss: np.ndarray, first: int, start: tuple[float, float] | None) -> tuple[np.ndarray, np.ndarray]:
    """Both averages behind the RSI, which depends on their proportion only."""
    a, b = (_average(x[:RSI_N + 1], 0, None, 1 / RSI_N, RSI_N, RSI_N) if start is None else np.full(first, np.nan) for x in (gain, loss))
    if len(gain) <= len(a):
        return a[:len(gain)], b[:len(loss)]
    a, b = np.concatenate([a, np.empty(len(gain) - len(a))]), np.concatenate([b, np.empty(len(loss) - len(b))])
    first = first if start else RSI_N + 1
    g, l = start or (a[RSI_N], b[RSI_N])
    ahead = [_average(x, first, s, 1 / RSI_N, RSI_N, RSI_N) for x, s in ((gain, g), (loss, l))]
    if (ahead[0][first:] + ahead[1][first:] > 1e-100).all():
        a[first:], b[first:] = ahead[0][first:], ahead[1][first:]
        return a, b
    # A long flat stretch: keep the proportion row by row.
    for i in range(first, len(gain)):
        g, l = _kept_apart(g + (gain[i] - g) / RSI_N, l + (loss[i] - l) / RSI_N)
        a[i], b[i] = g, l
    return a, b


def _kept_apart(gain: float, loss: float) -> tuple[float, float]:
    total = gain + loss
    return (gain / total * FAINT, loss / total * FAINT) if 0 < total < FAINT else (gain, loss)


def _chunk_averages(pdf: pd.DataFrame, wanted: list[str], start: dict[str, float] | None) -> dict[str, np.ndarray]:
    """All averages of one chunk. ``start`` holds their values before its own rows; the first chunk has none."""
    x, first = _inputs(pdf), int(pdf[OWN].to_numpy().argmax())
    out = {name: _average(x[source], first, start and start[name], *rule)
           for name, (source, *rule) in averages_of(wanted).items() if name not in ("gain", "loss")}
    if "rsi" in wanted:
        out["gain"], out["loss"] = _gain_and_loss(x["gain"], x["loss"], first, start and (start["gain"], start["loss"]))
    return out


def macd_line(fast: np.ndarray, slow: np.ndarray, pos: np.ndarray, slow_rows: int, signal: int) -> np.ndarray:
    """Fast minus slow average, from the row on which the signal line could start."""
    return np.where(pos >= slow_rows + signal - 2, fast - slow, np.nan)


def chunk_starts(chunked: DataFrame, wanted: list[str]) -> DataFrame:
    """Values of all averages before each later chunk: (symbol, ``_chunk``, starts).

    A chunk turns the value before it into the value after it by a linear map.
    The maps take one row a chunk, and following them gives every start.
    """
    rules = averages_of(wanted)

    def summary(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(POS, kind="stable").reset_index(drop=True)
        last = len(pdf) - int(pdf[OWN].to_numpy()[::-1].argmax())  # rows after the chunk's own are the next one's
        pdf, first = pdf[:last], pdf[CHUNK].iloc[0] == 0
        ends = _chunk_averages(pdf, wanted, None if first else dict.fromkeys(rules, 0.0))
        return pd.DataFrame({"symbol": pdf["symbol"][:1], CHUNK: pdf[CHUNK][:1], "n": [0 if first else int(pdf[OWN].sum())],
                             "ends": [[float(ends[k][-1]) for k in rules]]})

    def follow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, rows, state = pdf.sort_values(CHUNK), [], None
        for r in pdf.itertuples(index=False):
            ends = np.array(r[3], float)
            if state is not None:
                kept = dict(zip(rules, state * [(1 - rule[1]) ** r[2] for rule in rules.values()], strict=True))
                if "rsi" in wanted and 0 < state[-2] + state[-1] and kept["gain"] + kept["loss"] < FAINT:
                    share = state[-2] / (state[-2] + state[-1])
                    kept["gain"], kept["loss"] = share * FAINT, (1 - share) * FAINT
                ends = ends + list(kept.values())
            state = ends
            rows.append((r[0], r[1] + 1, state.tolist()))
        return pd.DataFrame(rows, columns=["symbol", CHUNK, "starts"])

    rows = chunked.select("symbol", CHUNK, OWN, POS, "open", "high", "low", "close")
    maps = rows.groupBy("symbol", CHUNK).applyInPandas(summary, f"symbol string, {CHUNK} long, n long, ends array<double>")
    return maps.groupBy("symbol").applyInPandas(follow, f"symbol string, {CHUNK} long, starts array<double>")


def compute(pdf: pd.DataFrame, wanted: list[str]) -> pd.DataFrame:
    """Recurrences of one chunk's own rows, with every input column but the chunk bookkeeping."""
    pdf = pdf.sort_values(POS, kind="stable").reset_index(drop=True)
    start = None if pdf[CHUNK].iloc[0] == 0 else dict(zip(averages_of(wanted), pdf["starts"].iloc[0], strict=True))
    a, pos, own = _chunk_averages(pdf, wanted, start), pdf[POS].to_numpy(), pdf[OWN].to_numpy()
    out = pdf.drop(columns=[CHUNK, OWN, "starts"])
    for key, (_, slow, signal) in MACD_PARAMS.items():
        for name in (f"macd_{key}", f"macd_{key}_o"):
            if name in wanted:
                out[name] = macd_line(a[f"{name}:fast"], a[f"{name}:slow"], pos, slow, signal)
    for name in ("atr", "atr_o"):
        if name in wanted:
            out[name] = a[name]
    if "rsi" in wanted:
        total = a["gain"] + a["loss"]
        with np.errstate(divide="ignore", invalid="ignore"):
            out["rsi"] = np.where(total == 0, 0.0, 100 * a["gain"] / total)
    return out[own]


def append_recurrences(chunked: DataFrame, wanted: list[str]) -> DataFrame:
    """Add recurrences to rows already cut into halo chunks (``_chunk``, ``_own``), keeping every column.

    Chunks need one halo row before their own, and at least
    ``LEAST_CHUNK_ROWS`` rows. Each continues exactly where the one before it
    ended. Halo rows are dropped.
    """
    from pyspark.sql import types as T

    wanted = [w for w in RECURRENCE_COLUMNS if w in wanted]
    fields = [f for f in chunked.schema.fields if f.name not in (CHUNK, OWN)]
    schema = T.StructType(fields + [T.StructField(w, T.DoubleType()) for w in wanted])
    started = chunked.join(chunk_starts(chunked, wanted), ["symbol", CHUNK], "left")
    out = started.groupBy("symbol", CHUNK).applyInPandas(lambda pdf: compute(pdf, wanted), schema)
    return out.select(*[f.name for f in fields], *[F.when(~F.isnan(w), F.col(w)).alias(w) for w in wanted])


def recurrences(bars: DataFrame, wanted: list[str], chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Recursive indicators ``wanted`` for a gap-filled, numbered bar series: (symbol, ``_pos``, *wanted)."""
    wanted = [w for w in RECURRENCE_COLUMNS if w in wanted]
    prices = bars.select("symbol", POS, "open", "high", "low", "close")
    d = series.halo_chunks(prices, POS, max(chunk_rows, LEAST_CHUNK_ROWS), behind=1)
    return append_recurrences(d, wanted).select("symbol", POS, *wanted)
