"""Rebuilding a product's trade history from stored pages of the history API.

The API gives the newest trades below an id, so a crawl goes backwards page by
page. Pages overlap, fail, are stored twice or get lost. One job writes what
they hold as a trade archive; the other names the id ranges to ask for again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import utc_date
from tickframe.operators.bars import time_then_id
from tickframe.operators.ranges import gaps
from tickframe.session import scratch_path
from tickframe.sources.archive import write_trade_archive
from tickframe.sources.files import decode_trade_pages, is_trade_page
from tickframe.sources.tables import read_table
from tickframe.sources.trades import TRADE_COLUMNS

log = logging.getLogger(__name__)


def page_trades(pages: DataFrame) -> DataFrame:
    """One row per trade id of the pages, with its UTC date; the newest fetch of a trade wins, then the greater page id."""
    trades = decode_trade_pages(pages).withColumn("trade_date", utc_date(F.col("ts_us")))
    newest = F.max_by(F.struct(*TRADE_COLUMNS[1:], "trade_date"), time_then_id(F.unix_micros("fetched_at"), F.col("page_id")))
    return trades.filter(F.col("trade_id").isNotNull()).groupBy("trade_id").agg(newest.alias("t")).select("trade_id", "t.*")


def write_history(pages: DataFrame, path: str) -> dict[str, int]:
    """Write the trades of stored pages as an archive by UTC date, sorted by trade id.

    Returns how many responses there were and how many of them were errors
    and skipped, repeats included; both are counted while the pages are read
    for the archive. Writing the same pages again leaves the same archive.
    """
    seen = Observation("pages")
    counted = pages.observe(seen, F.count(F.lit(1)).alias("pages"), F.count_if(~is_trade_page()).alias("errors"))
    write_trade_archive(page_trades(counted), path)
    return seen.get


def trade_history_backfill(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rebuild the trade archive from all stored history pages and return it as written."""
    path = out_path or scratch_path(spark, "trade-history")
    counts = write_history(read_table(spark, data_dir, "trade_pages"), path)
    log.info("trade history: %(pages)d responses, %(errors)d errors skipped", counts)
    kept = page_trades(read_table(spark, data_dir, "trade_pages").limit(0)).schema
    return spark.read.schema(kept).parquet(path).select(*TRADE_COLUMNS, "trade_date")


def covered_ids(pages: DataFrame) -> DataFrame:
    """The ids that each page answers for: from its smallest trade id up to the one before the id it was asked for."""
    ids = F.from_json("body", "array<struct<id: bigint>>")["id"]
    held = pages.filter(is_trade_page()).select("symbol", F.array_min(F.filter(ids, lambda i: i.isNotNull())).alias("first_id"),
                                                (F.col("before_id") - 1).alias("last_id"))
    return held.filter(F.col("first_id").isNotNull())


def trade_backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-id ranges of each symbol that no stored page covers, as the backfill has to request them."""
    return gaps(covered_ids(read_table(spark, data_dir, "trade_pages")), "symbol", "first_id", "last_id")


# Pages with their trades as JSON; error responses are no arrays or no JSON at all.
_PAGES_CTE_SQL = r"""
pages AS (
  SELECT page_id, symbol, before_id, fetched_at, TRY_CAST(body AS JSON) AS j FROM trade_pages
  WHERE TRY_CAST(body AS JSON) IS NOT NULL AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
)"""

TRADE_HISTORY_BACKFILL_SQL = "WITH" + _PAGES_CTE_SQL + r""",
t AS (
  SELECT page_id, symbol, fetched_at, unnest(from_json(j, '[{"id":"BIGINT","side":"VARCHAR","price":"DOUBLE","size":"DOUBLE",
    "exec_date":"VARCHAR","buy_child_order_acceptance_id":"VARCHAR","sell_child_order_acceptance_id":"VARCHAR"}]')) AS t
  FROM pages
),
newest AS (SELECT *, row_number() OVER (PARTITION BY t.id ORDER BY fetched_at DESC, page_id DESC) AS k FROM t)
SELECT t.id AS trade_id, symbol, CAST(t.exec_date || '+00' AS TIMESTAMPTZ) AS ts, t.side AS side, t.price AS price,
       CAST(round_even(round_even(t.size, 8) * 100000000, 0) AS BIGINT) AS size_sat,
       t.buy_child_order_acceptance_id AS buy_child_order_acceptance_id,
       t.sell_child_order_acceptance_id AS sell_child_order_acceptance_id, CAST(CAST(t.exec_date AS TIMESTAMP) AS DATE) AS trade_date
FROM newest WHERE k = 1
"""

TRADE_BACKFILL_GAPS_SQL = "WITH" + _PAGES_CTE_SQL + r""",
covered AS (
  SELECT symbol, list_min(CAST(json_extract(j, '$[*].id') AS BIGINT[])) AS lo, before_id - 1 AS hi FROM pages WHERE json_array_length(j) > 0
),
reached AS (
  SELECT symbol, lo, max(hi) OVER (PARTITION BY symbol ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM covered WHERE lo <= hi
)
SELECT symbol, reach + 1 AS from_id, lo AS before_id FROM reached WHERE reach + 1 < lo
"""
