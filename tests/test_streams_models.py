"""Streams equal batch across micro-batches and restarts; models learn a planted signal and reload."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F
from tickframe import schemas
from tickframe.ml import models as MM
from tickframe.plans import bars as B


def _split_by_time(sf001, tmp_path, parts=4):
    """Copy executions into several single files ordered by trade time, so no trade is late."""
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(sf001, "executions.parquet"))
    order = np.argsort(np.array(table.column("exec_date").to_pylist()), kind="stable")
    folder = tmp_path / "in"
    folder.mkdir()
    for k, idx in enumerate(np.array_split(order, parts)):
        pq.write_table(table.take(idx), str(folder / f"executions-{k:03d}.parquet"))
    return str(folder)


def test_tail_split(spark):
    rows = spark.createDataFrame([("A", i) for i in range(12)] + [("B", i) for i in range(3)], "symbol string, bar_end long")
    got = {(r.symbol, r.bar_end): r.split for r in MM.tail_split(rows, data_size=8, test_size=3).collect()}
    assert {k for k, v in got.items() if v == "test"} == {("A", 11), ("A", 10), ("A", 9), ("B", 2), ("B", 1), ("B", 0)}
    assert {k for k, v in got.items() if v == "train"} == {("A", i) for i in range(4, 9)}


def _planted(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 2))
    y = 1.0 + 0.01 * np.sign(x[:, 0])  # the label depends on the first feature only
    rows = [("S", int(i), float(a), float(b), float(t), 1 if t > 1 else -1) for i, ((a, b), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "symbol string, bar_end long, f1 double, f2 double, target double, direction int")


def test_planted_signal_is_learned_and_model_reloads(spark, tmp_path):
    data = _planted(spark)
    fit = MM.grid_fit(data, ["f1", "f2"], "target", depths=[2, 3], rates=[0.3])
    pred = MM.predict(fit.model, data)
    hits = pred.select(F.avg(((F.col("prediction") >= 1) == (F.col("target") >= 1)).cast("double"))).first()[0]
    assert hits > 0.95
    cls = MM.grid_fit(data, ["f1", "f2"], "direction", classify=True, depths=[2], rates=[0.3])
    acc = MM.predict(cls.model, data, classify=True).select(F.avg((F.col("prediction") == F.col("direction")).cast("double"))).first()[0]
    assert acc > 0.95
    path = str(tmp_path / "model")
    MM.save_model(fit.model, path, {"version": "t", "data_columns": ["f1", "f2"], "target_column": "target"})
    model, spec = MM.load_model(path)
    again = MM.predict(model, data)
    assert spec["data_columns"] == ["f1", "f2"]
    assert pred.select("bar_end", "prediction").exceptAll(again.select("bar_end", "prediction")).count() == 0


def test_folds_are_time_contiguous_and_stratified(spark):
    rows = spark.createDataFrame([("S", i, 1.0 if i % 2 else -1.0) for i in range(50)], "symbol string, bar_end long, label double")
    plain = {r.bar_end: r.fold for r in MM.with_folds(rows, 5).collect()}
    assert [plain[i] for i in range(50)] == sorted(plain[i] for i in range(50))
    strat = MM.with_folds(rows, 5, "label").groupBy("fold", "label").count().collect()
    assert all(r["count"] == 5 for r in strat)


def test_split_and_baseline_accuracy_match_sql(spark, sf001):
    from conftest import assert_matches_sql, duck
    from tickframe.plans import models as PM
    con = duck(sf001)
    assert_matches_sql(PM.tail_train_test_split(spark, sf001), con, PM.TAIL_TRAIN_TEST_SPLIT_SQL)
    assert_matches_sql(PM.holdout_accuracy(spark, sf001), con, PM.HOLDOUT_ACCURACY_SQL)


def test_folds_of_one_label_do_not_count(spark):
    rng = np.random.default_rng(1)
    rows = [("S", i, float(x), 1.0 + (0.01 if x > 0 and i < 240 else 0.0)) for i, x in enumerate(rng.normal(size=300))]
    data = spark.createDataFrame(rows, "symbol string, bar_end long, f double, target double")
    fit = MM.grid_fit(data, ["f"], "target", depths=[2, 3], rates=[0.3])
    assert 0.5 < fit.metric <= 1  # the newest fold has no spread to explain


def test_few_rows_still_give_a_classifier(spark):
    """With under ten rows a fold, no row is set aside to stop the boosting early, in all folds or in some."""
    for n, depths in ((10, [2]), (10, [2, 3]), (22, [2, 3])):
        data = spark.createDataFrame([("S", i, float(i % 2), 2 * (i % 2) - 1) for i in range(n)], "symbol string, bar_end long, f double, target int")
        model = MM.grid_fit(data, ["f"], "target", classify=True, depths=depths, rates=[0.3]).model
        assert MM.predict(model, data, classify=True).filter("prediction = target").count() == n


class _Unscored:
    """Stands in for a model and passes the feature rows on; the sum of the features is the prediction."""

    def transform(self, rows):
        return rows.withColumn("prediction", F.expr("macd_s_o + up + 2 * first_up + c_o + c_1_c + h_o + l_o"))



def test_tail_split_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def label(i):
        seen.add(1)
        return i * 300

    rows = spark.range(0, 40, 1, 2).select(F.lit("A").alias("symbol"), F.udf(label, "long")("id").alias("bar_end"))
    got = {r["bar_end"]: r["split"] for r in MM.tail_split(rows, data_size=10, test_size=4).collect()}
    assert got == {i * 300: "test" if i >= 36 else "train" for i in range(30, 40)}
    assert seen.value == 40


def _store(spark, folder, name, rows):
    """Store a table as a folder of part files."""
    spark.createDataFrame(rows, schemas.INPUTS[name.split("-")[0]]).repartition(2).write.parquet(f"{folder}/{name}.parquet")
