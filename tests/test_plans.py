"""Physical plan properties that matter at scale: pushdown, pruning, shuffles and aggregate strategy."""

from __future__ import annotations

import re

from tickframe.plans import bars as P


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_bar_aggregate_is_one_shuffle_and_a_hash_aggregate(spark, sf001):
    plan = _plan(P.second_bars(spark, sf001))
    # de-duplication of trade ids and the bar aggregate share the (symbol, bar) partitioning
    assert len(re.findall(r"Exchange \(\d+\)", plan.split("\n\n")[0])) == 1
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(P.trade_page_before(spark, sf001))
    read_schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read_schemas and all("received_at" not in s and "buy_child" not in s for s in read_schemas)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(symbol,FX_KRN_JPY\)", plan)


def test_minute_archive_scan_reads_only_bar_columns(spark, sf001):
    plan = _plan(P.minute_archive_load(spark, sf001))
    read_schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read_schemas and all("file_name" not in s for s in read_schemas)
