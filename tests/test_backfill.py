"""The trade history jobs on stored pages, and on made-up ones that overlap, repeat and fail."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import assert_matches_sql, assert_same_rows, data_root, duck, spark_rows
from tickframe import schemas
from tickframe.operators.ranges import gaps
from tickframe.plans import backfill as B


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_history_jobs_equal_sql(spark, name):
    folder = os.path.join(data_root(), name)
    con = duck(folder)
    assert_matches_sql(B.trade_history_backfill(spark, folder), con, B.TRADE_HISTORY_BACKFILL_SQL)
    assert_matches_sql(B.trade_backfill_gaps(spark, folder), con, B.TRADE_BACKFILL_GAPS_SQL)


def page(page_id, before_id, ids, minute=0, price=1.0, symbol="S"):
    """A made-up response with one trade for each id."""
    trades = [{"id": i, "side": "BUY", "price": price, "size": 0.30000000000000004, "exec_date": f"2026-10-{20 + i % 3}T00:00:0{i % 10}.5"} for i in ids]
    return page_id, symbol, before_id, dt.datetime(2026, 11, 1, 0, minute, tzinfo=dt.timezone.utc), json.dumps(trades)


def test_history_of_made_up_pages(spark, tmp_path):
    at = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    rows = [page(1, 100, [99, 97]), page(1, 100, [99, 97]), page(2, 98, [97, 90], minute=5, price=2.0), page(3, 50, []),
            page(4, 98, [97], minute=5, price=3.0), (5, "S", 80, at, '{"status": -1}'), (6, "S", 80, at, "<html>"), (6, "S", 80, at, "<html>"),
            (7, "S", 80, at, '[{"id": 7'), (8, "S", 80, at, None), page(9, 70, [60, 61]), page(10, 12, [11], symbol="T")]
    pages = spark.createDataFrame(rows, schemas.TRADE_PAGES)
    path = str(tmp_path / "archive")
    assert B.write_history(pages, path) == {"pages": 12, "errors": 5}
    first = spark_rows(spark.read.parquet(path))
    assert {(r.trade_id, r.price, r.size_sat) for r in spark.read.parquet(path).collect()} == {
        (99, 1.0, 30_000_000), (97, 3.0, 30_000_000), (90, 2.0, 30_000_000), (60, 1.0, 30_000_000), (61, 1.0, 30_000_000), (11, 1.0, 30_000_000)}
    B.write_history(pages.orderBy("fetched_at", ascending=False), path)
    assert_same_rows(spark_rows(spark.read.parquet(path)), first)
    assert [tuple(r) for r in gaps(B.covered_ids(pages), "symbol", "first_id", "last_id").collect()] == [("S", 70, 90)]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("AB"), st.integers(0, 60), st.integers(-2, 12)), min_size=1, max_size=25))
def test_gaps_are_the_ids_between_ranges(spark, parts):
    covered = {k: {i for s, lo, n in parts if s == k for i in range(lo, lo + n)} for k in "AB"}
    want = set()
    for k, ids in covered.items():
        missing = sorted(set(range(min(ids), max(ids))) - ids) if ids else []
        starts = [i for i in missing if i - 1 not in missing]
        want |= {(k, i, min(j for j in ids if j > i)) for i in starts}
    table = spark.createDataFrame([(s, lo, lo + n - 1) for s, lo, n in parts], "symbol string, lo long, hi long")
    assert {tuple(r) for r in gaps(table, "symbol", "lo", "hi", block_ids=7).collect()} == want
