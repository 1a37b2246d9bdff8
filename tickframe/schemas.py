"""Declared schemas of the input tables and the typed tables the jobs produce.

Inputs are read with these schemas, never inferred, so a drifted file fails
loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_level = T.StructType([T.StructField("price", T.DoubleType()), T.StructField("size", T.DoubleType())])

EXECUTIONS = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exec_date", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("buy_child_order_acceptance_id", T.StringType()),
    T.StructField("sell_child_order_acceptance_id", T.StringType()),
])

MINUTE_ARCHIVE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

# Header of the monthly minute CSV files (timestamp is float epoch seconds of the bar open).
MINUTE_CSV = T.StructType([
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.DoubleType()),
])

CHART_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TRADE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("before_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FEED_LINES = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

BOARD_SNAPSHOTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("mid_price", T.DoubleType()),
    T.StructField("bids", T.ArrayType(_level)),
    T.StructField("asks", T.ArrayType(_level)),
])

CHILD_ORDER_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("child_order_id", T.StringType()),
    T.StructField("child_order_acceptance_id", T.StringType()),
    T.StructField("event_date", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("child_order_type", T.StringType()),
    T.StructField("expire_date", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("exec_id", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("commission", T.DoubleType()),
    T.StructField("sfd", T.DoubleType()),
])

PARENT_ORDER_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("parent_order_id", T.StringType()),
    T.StructField("parent_order_acceptance_id", T.StringType()),
    T.StructField("event_date", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("parent_order_type", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("child_order_type", T.StringType()),
    T.StructField("parameter_index", T.IntegerType()),
    T.StructField("child_order_acceptance_id", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("expire_date", T.TimestampType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("acceptance_id", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
])

MARKET_STATUS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("health", T.StringType()),
])

EQUITY_LOG = T.StructType([
    T.StructField("strategy", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("income", T.LongType()),
])

INPUTS = {
    "executions": EXECUTIONS,
    "minute_archive": MINUTE_ARCHIVE,
    "chart_pages": CHART_PAGES,
    "trade_pages": TRADE_PAGES,
    "feed_lines": FEED_LINES,
    "board_snapshots": BOARD_SNAPSHOTS,
    "child_order_events": CHILD_ORDER_EVENTS,
    "parent_order_events": PARENT_ORDER_EVENTS,
    "submissions": SUBMISSIONS,
    "market_status": MARKET_STATUS,
    "equity_log": EQUITY_LOG,
}

BOOK_LEVEL = T.StructType([T.StructField("price", T.LongType()), T.StructField("size_sat", T.LongType())])
