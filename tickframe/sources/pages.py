"""Stored HTTP responses of the two bar APIs, decoded into bars.

``chart`` pages are JSON arrays of ``[epoch_ms, open, high, low, close,
volume, ...]`` rows, newest first. ``vendor`` pages are objects whose
``result`` maps the period (as text) to arrays of ``[epoch_s, open, high,
low, close, ...]``. Consecutive pages of a series share their boundary bar and
some pages are stored twice, so bars are reduced to one row per
(symbol, period, bar_ts), the copy from the latest fetch winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators.bars import time_then_id

_ROWS = T.ArrayType(T.ArrayType(T.DoubleType()))
_VENDOR = T.StructType([T.StructField("result", T.MapType(T.StringType(), _ROWS))])


def _field(i: int):
    """Field ``i`` (0-based) of a decoded bar array, null when the array is shorter."""
    return F.try_element_at(F.col("r"), F.lit(i + 1))


def _latest_copy(rows: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per bar key, taken from the greatest (fetched_at, page_id)."""
    key = time_then_id(F.unix_micros("fetched_at"), F.col("page_id"))
    aggs = [F.max_by(c, key).alias(c) for c in value_cols]
    return rows.groupBy("symbol", "period", "bar_ts").agg(*aggs)


def chart_page_rows(pages: DataFrame) -> DataFrame:
    """Chart pages with their decoded bar arrays (``rows`` is null for error bodies)."""
    return pages.filter(F.col("source") == "chart").withColumn(
        "rows", F.from_json("body", _ROWS, {"mode": "PERMISSIVE"}))


def decode_chart_pages(pages: DataFrame, seen: Observation | None = None) -> DataFrame:
    """Bars of the chart pages; error bodies (objects, not arrays) are skipped.

    ``seen`` counts, while the bars are computed, the responses (``pages``) and
    those skipped (``errors``), repeats included.

    ``bar_ts`` is the API's label in epoch seconds (``epoch_ms / 1000``);
    fields after the sixth are ignored.
    """
    rows = chart_page_rows(pages)
    if seen:
        rows = rows.observe(seen, F.count(F.lit(1)).alias("pages"), F.count_if(F.col("rows").isNull()).alias("errors"))
    bars = rows.filter(F.col("rows").isNotNull()).select("symbol", "period", "page_id", "fetched_at", F.explode("rows").alias("r")).select(
        "symbol", "period", "page_id", "fetched_at",
        F.floor(_field(0) / 1000).cast("long").alias("bar_ts"),
        _field(1).alias("open"), _field(2).alias("high"), _field(3).alias("low"),
        _field(4).alias("close"), _field(5).alias("volume"),
    )
    return _latest_copy(bars, ["open", "high", "low", "close", "volume"])


def vendor_page_rows(pages: DataFrame) -> DataFrame:
    """Vendor pages with the bar arrays under ``result[<period>]`` (null when absent)."""
    parsed = F.from_json("body", _VENDOR, {"mode": "PERMISSIVE"})
    return pages.filter(F.col("source") == "vendor").withColumn(
        "rows", F.try_element_at(parsed["result"], F.col("period").cast("string")))


def decode_vendor_pages(pages: DataFrame) -> DataFrame:
    """Bars of the vendor pages: the first five fields of each array; pages without bars are skipped."""
    rows = vendor_page_rows(pages).filter(F.col("rows").isNotNull())
    bars = rows.select("symbol", "period", "page_id", "fetched_at", F.explode("rows").alias("r")).select(
        "symbol", "period", "page_id", "fetched_at",
        _field(0).cast("long").alias("bar_ts"),
        _field(1).alias("open"), _field(2).alias("high"), _field(3).alias("low"),
        _field(4).alias("close"),
    )
    return _latest_copy(bars, ["open", "high", "low", "close"])
