"""File formats: exact round trips through minute CSVs, trade pages and profit logs."""

from __future__ import annotations

import os

from conftest import assert_same_rows, spark_rows
from tickframe.sources import files as FS
from tickframe.sources.tables import read_table


def test_equity_log_round_trip(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "equity_log")
    root = str(tmp_path / "logs")
    FS.write_equity_logs(log, root)
    back = FS.read_equity_logs(spark, root)
    assert_same_rows(spark_rows(back.select("strategy", "ts", "income")), spark_rows(log.select("strategy", "ts", "income")))
