"""File formats the bots exchange: monthly minute-bar CSVs, trade pages and per-strategy profit logs.

All readers declare their schema. File names carry meaning (the month of a
bar file, the strategy of a log), so readers take it from each row's source
file through ``_metadata.file_path`` instead of listing files on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions import iso_to_micros, micros_to_ts, to_satoshi
from tickframe.schemas import MINUTE_CSV

TRADE_PAGE = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("exec_date", T.StringType()),
    T.StructField("buy_child_order_acceptance_id", T.StringType()),
    T.StructField("sell_child_order_acceptance_id", T.StringType()),
]))

EQUITY_CSV = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("income", T.LongType())])
LOG_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"  # microseconds with offset


def read_bar_files(spark: SparkSession, path: str, symbol: str | None = None) -> DataFrame:
    """Monthly minute-bar CSV files (``YYYY-MM-min.csv``) under ``path`` as one series.

    Only files named like a monthly bar file are read (a trade archive in the
    same folder is ignored). ``timestamp`` is the bar's open time in epoch
    seconds; empty prices stay null. Returns the minute archive's columns.
    """
    raw = (spark.read.schema(MINUTE_CSV).option("header", True).option("pathGlobFilter", "*-min.csv")
           .option("recursiveFileLookup", True).csv(path))
    file_name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return raw.select(
        (F.lit(symbol) if symbol else F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+$", 1)).alias("symbol"),
        file_name.alias("file_name"), "timestamp",
        F.col("Open").alias("open"), F.col("High").alias("high"), F.col("Low").alias("low"),
        F.col("Close").alias("close"), F.col("Volume").alias("volume"))


def is_trade_page(body: str = "body") -> Column:
    """Whether a stored response is a page of trades: a JSON array, not an error object or other text."""
    # from_json would wrap a single object into a one-element array; only arrays are pages.
    return F.coalesce(F.ltrim(F.col(body)).startswith("[") & F.from_json(F.col(body), TRADE_PAGE).isNotNull(), F.lit(False))


def decode_trade_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Trades of stored trade-history pages (JSON arrays of up to 500 trades, newest first).

    A body that is not an array (an error response) is skipped. Returns typed
    trades; repeated ids across overlapping pages are left for the caller's
    de-duplication.
    """
    parsed = pages.filter(is_trade_page(body)).withColumn("_t", F.from_json(F.col(body), TRADE_PAGE))
    keep = [c for c in pages.columns if c != body]
    t = parsed.select(*keep, F.explode("_t").alias("t"))
    us = iso_to_micros(F.col("t.exec_date"))
    return t.select(
        *keep, F.col("t.id").alias("trade_id"), us.alias("ts_us"), micros_to_ts(us).alias("ts"),
        F.col("t.side").alias("side"), F.col("t.price").alias("price"), to_satoshi(F.col("t.size")).alias("size_sat"),
        F.col("t.buy_child_order_acceptance_id").alias("buy_child_order_acceptance_id"),
        F.col("t.sell_child_order_acceptance_id").alias("sell_child_order_acceptance_id"))


def write_equity_logs(log: DataFrame, root: str) -> None:
    """Append each strategy's ``timestamp, income`` rows to its own CSV log folder under ``root``."""
    (log.select("strategy", F.col("ts").alias("timestamp"), "income")
     .write.mode("append").option("header", True).option("timestampFormat", LOG_TIME_FORMAT)
     .partitionBy("strategy").csv(root))


def read_equity_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every strategy's profit log under ``root``; the strategy comes from the log's folder name."""
    raw = (spark.read.schema(EQUITY_CSV).option("header", True).option("timestampFormat", LOG_TIME_FORMAT)
           .option("recursiveFileLookup", True).csv(root))
    strategy = F.regexp_extract(F.col("_metadata.file_path"), r"strategy=([^/]+)/", 1)
    return raw.filter(F.col("timestamp").isNotNull()).select(strategy.alias("strategy"), F.col("timestamp").alias("ts"), "income")
