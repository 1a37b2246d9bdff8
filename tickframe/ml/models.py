"""Boosted-tree models of next-bar targets: splits, grid search, fit, save, load and score.

Models are MLlib pipelines (vector assembly plus a gradient-boosted tree), so
training is distributed and a saved model is a plain ``PipelineModel``
folder with a JSON spec beside it. The search covers tree depth and learning
rate with five time-ordered folds (stratified by label for classifiers),
scored by R^2 or accuracy, and refits the best setting on all training rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import series
from tickframe.operators.series import POS
from tickframe.session import materialize

DEPTHS = [2, 4, 6, 8, 10, 12]
RATES = [0.05, 0.1, 0.3]
FOLDS = 5
DATA_SIZE = 5000
TEST_SIZE = 1000
OVERFIT_DEPTH, OVERFIT_RATE = 10, 0.001

STANDARD, STANDARD_LABEL, NEWEST = "_standard", "_standard_label", "_newest"


def tail_split(rows: DataFrame, data_size: int = DATA_SIZE, test_size: int = TEST_SIZE, test_share: float | None = None) -> DataFrame:
    """Label each symbol's newest ``data_size`` rows: the newest ``test_size`` 'test', the rest 'train'.

    With ``test_share`` that share of them, rounded up, is 'test' instead.
    Older rows are dropped. Ranks come from row positions numbered per
    symbol from per-week counts, so a long history is never one task. The rows
    are stored first, because numbering and counting read them several times.
    """
    numbered = series.with_position(materialize(rows), ["symbol"], ["bar_end"], F.floor(F.col("bar_end") / F.lit(7 * 86400)))
    sizes = numbered.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    ranked = numbered.join(sizes, on="symbol").withColumn("_rank", F.col("_n") - F.col(POS))
    tests = F.lit(test_size) if test_share is None else F.ceil(F.least("_n", F.lit(data_size)) * F.lit(test_share))
    return (ranked.filter(F.col("_rank") <= data_size)
            .withColumn("split", F.when(F.col("_rank") <= tests, "test").otherwise("train"))
            .drop("_n", "_rank"))


def train_test_split(rows: DataFrame) -> DataFrame:
    """``tail_split``; where no symbol has rows beyond the test size, each symbol's newest fifth is 'test'."""
    split = materialize(tail_split(rows))
    return split if has_rows(split.filter(F.col("split") == "train")) else materialize(tail_split(rows, test_share=0.2))


def with_folds(train: DataFrame, k: int = FOLDS, stratify: str | None = None) -> DataFrame:
    """Add ``fold`` (0..k-1): contiguous blocks of each symbol's rows in time order.

    ``_newest`` marks the newest tenth of each block.

    With ``stratify`` the blocks are formed separately within each label
    value, so every fold holds each class in proportion.
    """
    keys = ["symbol"] + ([stratify] if stratify else [])
    numbered = series.with_position(train, keys, ["bar_end"], F.floor(F.col("bar_end") / F.lit(7 * 86400)), pos_col="_fpos")
    sizes = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_fn"))
    return (numbered.join(sizes, on=keys)
            .withColumn("_place", F.col("_fpos") * F.lit(k) / F.col("_fn"))
            .withColumn("fold", F.floor("_place").cast("int"))
            .withColumn(NEWEST, F.col("_place") - F.col("fold") >= 0.9)
            .drop("_fpos", "_fn", "_place"))


@dataclass
class FitResult:
    model: PipelineModel
    depth: int
    rate: float
    metric: float | None


def _estimator(classify: bool, seed: int):
    """Boosted trees that stop once the newest part of the training rows is predicted no better."""
    kind = GBTClassifier if classify else GBTRegressor
    out = {} if classify else {"predictionCol": STANDARD}
    return kind(featuresCol="features", labelCol=STANDARD_LABEL, validationIndicatorCol=NEWEST, seed=seed, **out)


def _assembled(data: DataFrame, assembler: VectorAssembler, centre: float, spread: float) -> DataFrame:
    """Feature vectors with the label in units of its spread, so that the stopping rule suits any target."""
    standard = (F.col("label") - F.lit(centre)) / F.lit(spread)
    return assembler.transform(data).withColumn(STANDARD_LABEL, standard)


def _fitted(estimator, train: DataFrame, setting: dict, stops: bool):
    """Fit one setting; without newest rows (``stops`` false) boosting can't stop early and runs all its rounds."""
    if not stops:
        estimator = estimator.copy()
        estimator.clear(estimator.validationIndicatorCol)
    return estimator.fit(train, setting)


def _scored(fitted, test: DataFrame, classify: bool) -> float:
    """R^2 of a regressor or accuracy of a classifier."""
    out = fitted.transform(test)
    if classify:
        return out.agg(F.avg((F.col("prediction") == F.col(STANDARD_LABEL)).cast("double"))).first()[0]
    error = F.sum(F.pow(F.col(STANDARD_LABEL) - F.col(STANDARD), F.lit(2.0)))
    row = out.agg(error, F.var_pop(STANDARD_LABEL) * F.count(F.lit(1))).first()
    return 1 - row[0] / row[1]


def _search(rows: DataFrame, estimator, grid: list[dict], classify: bool, parallelism: int) -> list[float | None]:
    """Mean score of each setting over the folds that can be scored; None if there is none."""
    spans = rows.groupBy("fold").agg(F.min(STANDARD_LABEL).alias("low"), F.max(STANDARD_LABEL).alias("high"), F.max(NEWEST).alias("newest")).collect()
    folds = sorted(r["fold"] for r in spans if classify or r["low"] < r["high"]) if len(spans) > 1 else []
    parts = {f: (rows.filter(F.col("fold") != f), rows.filter(F.col("fold") == f), any(r["newest"] for r in spans if r["fold"] != f)) for f in folds}

    def one(task: tuple[int, dict]) -> float:
        fold, setting = task
        train, test, stops = parts[fold]
        return _scored(_fitted(estimator, train, setting, stops), test, classify)

    # Small training sets leave most of the cluster idle, so several fits run at once.
    with ThreadPool(parallelism) as pool:
        scores = pool.map(one, [(f, g) for g in grid for f in folds], chunksize=1)
    return [sum(scores[i:i + len(folds)]) / len(folds) if folds else None for i in range(0, len(grid) * len(folds) or len(grid), len(folds) or 1)]


def grid_fit(train: DataFrame, features: list[str], label: str, classify: bool = False, over_fit: bool = False,
             depths=DEPTHS, rates=RATES, parallelism: int = 8, seed: int = 7) -> FitResult:
    """Search depth x rate with time-ordered folds, then refit the best setting on all rows.

    Regressors are scored by R^2; classifiers (labels -1/+1, mapped to 0/1)
    by accuracy. Folds without rows, and for regressors those whose labels are
    all equal, can't be scored and don't count. Boosting stops early by the
    newest tenth of each fold's rows. ``over_fit`` skips the search and uses
    depth 10, rate 0.001.
    """
    data = train.withColumn("label", _label(label, classify)).dropna(subset=[*features, "label"])
    folded = with_folds(data, FOLDS, "label" if classify else None)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
    centre, spread = (0.0, 1.0) if classify else data.agg(F.avg("label"), F.stddev_pop("label")).first()
    spread = spread or 1.0
    rows = _sized(_assembled(folded, assembler, centre or 0.0, spread).select("fold", NEWEST, "features", STANDARD_LABEL)).persist()
    est = _estimator(classify, seed)
    if over_fit:
        grid = [{est.maxDepth: OVERFIT_DEPTH, est.stepSize: OVERFIT_RATE}]
    else:
        grid = [{est.maxDepth: d, est.stepSize: r} for d in depths for r in rates]
    # With one setting there is nothing to choose.
    scores = _search(rows, est, grid, classify, parallelism) if len(grid) > 1 else [None]
    best = max(range(len(grid)), key=lambda i: -math.inf if scores[i] is None else scores[i])
    stages = [assembler, _fitted(est, rows, grid[best], has_rows(rows.filter(NEWEST)))]
    if not classify:
        stages.append(SQLTransformer(statement=f"SELECT *, {STANDARD} * {spread!r}D + {centre!r}D AS prediction FROM __THIS__"))
    rows.unpersist()
    return FitResult(PipelineModel(stages), grid[best][est.maxDepth], grid[best][est.stepSize], scores[best])


ROWS_PER_PARTITION = 50_000


def _sized(data: DataFrame) -> DataFrame:
    """Training rows spread over one partition per ``ROWS_PER_PARTITION`` rows.

    Boosted trees run one job per tree level, so small training sets train
    fastest in few partitions, and large ones still spread over the cluster.
    """
    n = data.count()
    return data.repartition(max(1, -(-n // ROWS_PER_PARTITION)))


def _label(label: str, classify: bool):
    if classify:
        return F.when(F.col(label) > 0, 1.0).when(F.col(label) < 0, 0.0)
    return F.col(label).cast("double")


def predict(model: PipelineModel, rows: DataFrame, classify: bool = False) -> DataFrame:
    """Rows with ``prediction`` (+-1 for classifiers); rows with a missing feature are skipped."""
    out = model.transform(rows)
    if classify:
        out = out.withColumn("prediction", F.when(F.col("prediction") > 0.5, 1).otherwise(-1).cast("int"))
    return out.drop("features", "rawPrediction", "probability", STANDARD)


def has_rows(df: DataFrame) -> bool:
    """Whether a DataFrame has at least one row (reads at most one row)."""
    return len(df.limit(1).collect()) > 0


def save_model(model: PipelineModel, path: str, spec: dict) -> None:
    """Save a model folder and its JSON spec (version, time, features, target, score)."""
    model.write().overwrite().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(spec, default=str),)], "spec string").coalesce(1).write.mode("overwrite").text(f"{path}/spec")


def load_model(path: str) -> tuple[PipelineModel, dict]:
    """Load a model folder saved by ``save_model`` with its spec."""
    spark = SparkSession.getActiveSession()
    spec = json.loads(spark.read.text(f"{path}/spec").first()[0])
    return PipelineModel.load(f"{path}/model"), spec


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)
