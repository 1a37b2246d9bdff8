"""Model jobs: splits, boosted-tree fits, the versioned model job, scoring and live decisions.

A strategy's model predicts a next-bar target from its feature rows. The
model job trains on the older rows of each symbol's recent history, scores
the newest ``TEST_SIZE`` rows, then searches and fits again on all recent
rows and saves that model with its spec. Live decision jobs load the saved
model and replay the strategy's rule over every bar.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions import from_satoshi
from tickframe.ml import models as MM
from tickframe.operators import features as FT
from tickframe.operators import signals as S
from tickframe.operators.bars import GAP_FILLED_COLUMNS, gap_filled
from tickframe.operators.series import POS, with_position
from tickframe.plans.bars import _minute_bars, five_minute_bars, minute_bars_from_trades
from tickframe.plans.features import STRATEGY_FEATURES, STRATEGY_LABEL, strategy_rows
from tickframe.plans.market import DECISION_CYCLE_S, tradable_windows
from tickframe.plans.orders import _open_orders, flatten_intents_of, order_state
from tickframe.session import checkpoint_root, materialize, path_exists
from tickframe.sources.tables import read_table

MODEL_VERSION = "m1001"


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-filled five-minute bars, stored once: features read their bars several times."""
    return materialize(five_minute_bars(spark, data_dir))


def strategy_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-minute strategy's feature rows with their train/test split (checkpointed)."""
    rows = strategy_rows(stored_bars(spark, data_dir), STRATEGY_FEATURES, STRATEGY_LABEL)
    return materialize(MM.tail_split(rows))


def tail_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest feature rows split into train and the newest test rows."""
    return strategy_split(spark, data_dir).select("symbol", "bar_end", "split")


def _fit_and_predict(split: DataFrame, features: list[str], label: str, classify: bool, **search) -> DataFrame:
    """Fit on the train rows and predict the test rows.

    Train rows that all have one label predict that label. Without train rows
    there is no model, and no row.
    """
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    labels = [r[0] for r in train.select(label).distinct().limit(2).collect()]
    if len(labels) < 2:
        return test.withColumn("prediction", F.lit(labels[0])) if labels else test.limit(0).withColumn("prediction", F.col(label))
    return MM.predict(MM.grid_fit(train, features, label, classify=classify, **search).model, test, classify)


def fit_return_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree regression of the next close ratio, grid-searched, predicting the test rows."""
    rows = strategy_rows(stored_bars(spark, data_dir), STRATEGY_FEATURES, STRATEGY_LABEL)
    pred = _fit_and_predict(MM.train_test_split(rows), STRATEGY_FEATURES, STRATEGY_LABEL, classify=False)
    return pred.select("symbol", "bar_end", F.col(STRATEGY_LABEL).alias("label"), F.col("prediction").cast("double").alias("prediction"))


def fit_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree classification of next-bar direction, grid-searched, predicting the test rows."""
    rows = strategy_rows(stored_bars(spark, data_dir), STRATEGY_FEATURES, "target_up")
    pred = _fit_and_predict(MM.train_test_split(rows), STRATEGY_FEATURES, "target_up", classify=True)
    return pred.select("symbol", "bar_end", F.col("target_up").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the share of test rows whose predicted direction equals the label.

    The prediction is the persistence forecast (the bar's own direction),
    the baseline any direction model has to beat.
    """
    bars = stored_bars(spark, data_dir)
    rows = strategy_rows(bars, STRATEGY_FEATURES, STRATEGY_LABEL)
    labelled = FT.build_features(bars, ["target_up"], 300).select("symbol", "bar_end", "target_up")
    test = MM.tail_split(rows).filter(F.col("split") == "test").join(labelled, on=["symbol", "bar_end"])
    hit = (F.col("up") == F.col("target_up")).cast("long")
    return test.groupBy("symbol").agg(F.count(F.lit(1)).alias("test_rows"), F.sum(hit).alias("hits")).select(
        "symbol", "test_rows", "hits", (F.col("hits") / F.col("test_rows")).alias("accuracy"))


def model_dir(spark: SparkSession, data_dir: str, version: str = MODEL_VERSION) -> str:
    """Registry folder of a model version trained on one input folder.

    It lies in the folder that ``spark.checkpoint.dir`` names, not in the
    session's own part of it, so later sessions find the model.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/models/{version}-{tag}"


def generate_model(spark: SparkSession, rows: DataFrame, features: list[str], label: str, version: str,
                   out_dir: str, classify: bool = False) -> DataFrame:
    """Train, evaluate and save a versioned model with its spec; export the splits.

    Fits on the train rows and scores the test rows (share of predictions
    on the same side of 1 as the label, or equal labels for classifiers),
    then searches and fits again on all rows and saves that model. The
    splits go to ``out_dir/splits`` partitioned by split, with the test rows
    also exported as 'backtest'.
    """
    split = MM.train_test_split(rows)
    created = MM.now_utc()
    pred = _fit_and_predict(split, features, label, classify)
    if classify:
        same = (F.col("prediction") == F.col(label)).cast("double")
    else:
        same = ((F.col("prediction") >= 1.0) == (F.col(label) >= 1.0)).cast("double")
    score_row = pred.agg(F.avg(same).alias("score")).first()
    score = float(score_row["score"]) if score_row["score"] is not None else None
    export = split.unionByName(split.filter(F.col("split") == "test").withColumn("split", F.lit("backtest")))
    export.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/splits")
    full = MM.grid_fit(split, features, label, classify=classify)
    spec = {"version": version, "created_at": created.isoformat(), "data_columns": list(features),
            "target_column": label, "score": score, "depth": full.depth, "rate": full.rate}
    MM.save_model(full.model, out_dir, spec)
    return spark.createDataFrame(
        [(version, created, list(features), label, score)],
        "version string, created_at timestamp, data_columns array<string>, target_column string, score double")


def strategy_model_generate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five-minute strategy's model job: train, evaluate, save model, spec and splits."""
    rows = strategy_rows(stored_bars(spark, data_dir), STRATEGY_FEATURES, STRATEGY_LABEL)
    return generate_model(spark, rows, STRATEGY_FEATURES, STRATEGY_LABEL, MODEL_VERSION,
                          out_dir or model_dir(spark, data_dir), classify=False)


def saved_model(spark: SparkSession, data_dir: str, path: str | None = None):
    """The saved strategy model, generated first when the registry has none."""
    path = path or model_dir(spark, data_dir)
    if not path_exists(spark, f"{path}/model"):
        strategy_model_generate(spark, data_dir, path)
    return MM.load_model(path)


def scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with all features present (the label may be missing, as on the newest bar)."""
    return strategy_rows(stored_bars(spark, data_dir), STRATEGY_FEATURES, STRATEGY_LABEL, require_label=False)


def score_latest_bar(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each symbol's newest complete feature row scored with the saved model."""
    model, _ = saved_model(spark, data_dir, model_path)
    rows = scoring_rows(spark, data_dir)
    newest = rows.groupBy("symbol").agg(F.max("bar_end").alias("bar_end"))
    latest = rows.join(newest, on=["symbol", "bar_end"])
    return MM.predict(model, latest).select("symbol", "bar_end", F.col("prediction").cast("double").alias("prediction"))


def replay(decided: DataFrame) -> DataFrame:
    """Hold one unit on the predicted side from each bar's close to the next one's: position, orders, profit and equity.

    ``decided`` has symbol, bar_end, close and prediction of the test rows, of
    which a symbol has at most ``TEST_SIZE``; so one task can replay a symbol.
    """
    w = Window.partitionBy("symbol").orderBy("bar_end")
    held = F.when(F.col("prediction") >= 1.0, S.UNIT_SAT).otherwise(-S.UNIT_SAT).cast("long")
    d = decided.withColumn("position_sat", held).withColumn("_before", F.coalesce(F.lag("position_sat", 1).over(w), F.lit(0)))
    gained = F.col("_before") * (F.col("close") - F.lag("close", 1).over(w)) / F.lit(100_000_000)
    d = d.withColumn("profit", F.coalesce(gained, F.lit(0.0)))
    return d.select("symbol", "bar_end", "close", "prediction", "position_sat", (F.col("position_sat") - F.col("_before")).alias("order_sat"),
                    "profit", F.sum("profit").over(w).alias("equity"))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stop-and-reverse strategy on the held-out bars, by a model fitted on the bars before them."""
    bars = stored_bars(spark, data_dir)
    split = MM.train_test_split(strategy_rows(bars, STRATEGY_FEATURES, STRATEGY_LABEL))
    decided = _fit_and_predict(split, STRATEGY_FEATURES, STRATEGY_LABEL, classify=False)
    decided = materialize(decided.select("symbol", "bar_end", F.col("prediction").cast("double").alias("prediction")))
    return replay(decided.join(bars.select("symbol", "bar_end", "close"), ["symbol", "bar_end"]))


def threshold_decisions(model, minutes: DataFrame, windows: DataFrame) -> DataFrame:
    """What the model predicts at each five-minute boundary, and the order that follows from it.

    ``minutes`` are close-labelled minute bars and ``windows`` the tradable
    windows of the market. A bar decides if it has trades, all features and a
    healthy window that ends with it; on other bars the position stays. One row per
    deciding bar; side and size are null where no order is due.
    """
    bars = materialize(gap_filled(minutes, DECISION_CYCLE_S))
    rows = strategy_rows(bars, STRATEGY_FEATURES, STRATEGY_LABEL, require_label=False)
    healthy = windows.filter("healthy").select("symbol", F.col("window_end").alias("bar_end"))
    deciding = materialize(MM.predict(model, rows.join(healthy, ["symbol", "bar_end"], "left_semi")).select(
        "symbol", "bar_end", F.col("prediction").cast("double").alias("prediction")))
    steps = bars.select("symbol", "bar_end", POS).join(deciding, ["symbol", "bar_end"], "left")
    return deciding.join(S.stop_and_reverse(steps, "prediction"), ["symbol", "bar_end"], "left")


def live_decision_threshold(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Decisions of the saved strategy model on the traded symbols, with the stop-and-reverse orders they cause."""
    model, _ = saved_model(spark, data_dir, model_path)
    trades = minute_bars_from_trades(spark, data_dir)
    minutes = trades.select("symbol", (F.col("bar_start") + 60).alias("bar_end"), "open", "high", "low", "close",
                            from_satoshi("volume_sat").alias("volume"))
    return threshold_decisions(model, minutes, tradable_windows(read_table(spark, data_dir, "market_status"), DECISION_CYCLE_S))


# Feature lists of the five hourly direction models that vote together.
ENSEMBLE_FEATURES = [
    ["time", "macd_m_o"],
    ["rsi", "time", "macd_l_o", "o_1_c"],
    ["macd_s_o", "rsi", "l_o", "time", "macd_l_o"],
    ["macd_s_o", "rsi", "c_o", "h_o", "time", "atr_o", "macd_l_o", "o_1_c", "l_1_c"],
    ["rsi", "time", "macd_s_o", "o_1_c"],
]


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled hourly bars built from the gap-filled five-minute tier (checkpointed)."""
    five = materialize(gap_filled(_minute_bars(spark, data_dir), 300).select(*GAP_FILLED_COLUMNS))
    return materialize(gap_filled(five.filter(F.col("last_ts").isNotNull()), 3600))


def decided(spark: SparkSession, data_dir: str, version: str, table: DataFrame, features: list[str], label: str, **search) -> DataFrame:
    """A saved classifier's decisions on the rows after those it learnt from: symbol, bar_end, prediction.

    Without a saved model of that version one is fitted on the older rows and
    saved; its spec says up to which bar of each symbol it has learnt.
    """
    path, rows = model_dir(spark, data_dir, version), table.dropna(subset=features)
    if not path_exists(spark, f"{path}/model"):
        split = MM.train_test_split(table.dropna(subset=[*features, label]))
        train = split.filter(F.col("split") == "train")
        if train.select(label).distinct().limit(2).count() < 2:
            return _fit_and_predict(split, features, label, True).select("symbol", "bar_end", F.col("prediction").cast("int").alias("prediction"))
        fit = MM.grid_fit(train, features, label, classify=True, **search)
        train.groupBy("symbol").agg(F.max("bar_end").alias("learnt")).write.mode("overwrite").parquet(f"{path}/learnt")
        MM.save_model(fit.model, path, {"version": version, "created_at": MM.now_utc().isoformat(), "data_columns": features, "target_column": label})
    model, _ = MM.load_model(path)
    learnt = spark.read.parquet(f"{path}/learnt")
    fresh = rows.join(learnt, "symbol", "left").filter(F.col("learnt").isNull() | (F.col("bar_end") > F.col("learnt")))
    return MM.predict(model, fresh, classify=True).select("symbol", "bar_end", "prediction")


def ensemble_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly: five saved direction models vote; the vote sets a target position and rebalancing orders.

    Each model classifies ``target_up`` from its own features. The +-1 votes
    on every hour after the models' training rows are summed into a target of
    1 to 3 units, with the orders that reach it. Hours on which a model can't
    vote leave the position as it is.
    """
    features = sorted({f for fs in ENSEMBLE_FEATURES for f in fs})
    table = materialize(FT.build_features(hourly_bars(spark, data_dir), [*features, "target_up"], 3600))
    votes = [decided(spark, data_dir, f"m2101_{i}", table, fs, "target_up", depths=[4], rates=[0.1]).withColumnRenamed("prediction", f"v{i}")
             for i, fs in enumerate(ENSEMBLE_FEATURES, 1)]
    voted = reduce(lambda a, b: a.join(b, ["symbol", "bar_end"]), votes)
    summed = voted.select("symbol", "bar_end", sum(F.col(f"v{i}") for i in range(1, len(votes) + 1)).alias("votes"))
    numbered = with_position(materialize(summed), ["symbol"], ["bar_end"], F.floor(F.col("bar_end") / F.lit(7 * 86400)))
    return S.ensemble_rebalance(numbered, [lambda w: F.col("votes")]).select(
        "symbol", "bar_end", "vote_sum", "target_sat", "side", "size_sat")


BAND_FEATURES = ["macd_s_o", "rsi", "atr_o", "time", "c_o", "o_1_c", "h_o", "l_o"]


def band_quote_decision(spark: SparkSession, data_dir: str, strategy: str | None = None) -> DataFrame:
    """Every five minutes a classifier predicts a band touch; quote both sides; flatten near the cycle end.

    The saved classifier (fixed deep, slow-learning trees) scores every bar
    after its training rows; predicted touches become a bid and an ask around
    the close. The flatten step cancels the strategy's open orders and closes
    its position from the recorded order events.
    """
    bars = stored_bars(spark, data_dir)
    table = materialize(FT.build_features(bars, [*BAND_FEATURES, "target_over"], 300))
    table = table.withColumn("_touch", F.when(F.col("target_over"), 1).when(~F.col("target_over"), -1))
    touch = decided(spark, data_dir, "m3001", table, BAND_FEATURES, "_touch", over_fit=True)
    pred = table.join(touch, ["symbol", "bar_end"]).withColumn("_touch_pred", F.col("prediction") > 0)
    quotes = S.band_quotes(pred, "_touch_pred").select(
        F.lit(strategy).cast("string").alias("strategy"), "symbol", "bar_end", F.col("side").alias("action"),
        F.lit(None).cast("string").alias("child_order_acceptance_id"), "price", "size_sat")
    st = order_state(spark, data_dir)
    fills, open_orders = st.fills, _open_orders(st)
    if strategy is not None:
        fills, open_orders = fills.filter(F.col("strategy") == strategy), open_orders.filter(F.col("strategy") == strategy)
    flat = flatten_intents_of(fills, open_orders).select(
        "strategy", "symbol", F.lit(None).cast("long").alias("bar_end"), "action", "child_order_acceptance_id",
        F.lit(None).cast("long").alias("price"), F.round(F.col("size") * 100_000_000).cast("long").alias("size_sat"))
    return quotes.unionByName(flat)


# The strategy's complete feature rows in DuckDB: every listed feature is present exactly from grid row 26
# (the first short MACD value of the close/open series) on bars with a first child and a next bar.
_STRATEGY_ROWS_CTE_SQL = r"""
srows AS (
  SELECT symbol, bar_end, up, n_open, n_close FROM ichi3
  WHERE pos >= 26 AND first_up IS NOT NULL AND n_pos IS NOT NULL AND open <> 0 AND close <> 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_end DESC) AS rk FROM srows)"""


def _models_prefix_sql() -> str:
    from tickframe.plans.bars import GAP_FILLED_CTE_SQL, MINUTE_BARS_CTE_SQL, RESAMPLE_CTE_SQL
    from tickframe.plans.features import WINDOW_FEATURES_CTE_SQL
    return ("WITH " + MINUTE_BARS_CTE_SQL + "," + RESAMPLE_CTE_SQL + "," + GAP_FILLED_CTE_SQL + ","
            + WINDOW_FEATURES_CTE_SQL + "," + _STRATEGY_ROWS_CTE_SQL)


TAIL_TRAIN_TEST_SPLIT_SQL = _models_prefix_sql() + r"""
SELECT symbol, bar_end, CASE WHEN rk <= 1000 THEN 'test' ELSE 'train' END AS split FROM ranked WHERE rk <= 5000
"""

HOLDOUT_ACCURACY_SQL = _models_prefix_sql() + r"""
SELECT symbol, count(*) AS test_rows,
       CAST(sum(CASE WHEN up = CASE WHEN n_open <= n_close THEN 1 ELSE -1 END THEN 1 ELSE 0 END) AS BIGINT) AS hits,
       sum(CASE WHEN up = CASE WHEN n_open <= n_close THEN 1 ELSE -1 END THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM ranked WHERE rk <= 1000 GROUP BY symbol
"""
