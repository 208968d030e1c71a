"""Training set, gradient-boosted regression, holdout and cross-validated evaluation, scoring.

The fitted state is one MLlib ``PipelineModel``:

1. a ``SQLTransformer`` that fills a missing ``exist_days`` with the fitted mean, min-max scales it with the fitted
   bounds (0.0 when they coincide), fills every other missing feature with 0 and casts all to double; the
   three statistics are written into it as exact literals, so they are saved and reloaded with the model;
2. a ``VectorAssembler`` over those columns;
3. a ``GBTRegressionModel``.

Boosting starts from the mean label. Spark's first tree takes a full step and every later one fits twice the residual,
so a step size of 0.05 is a learning rate of 0.1. ``anchor_rows`` make that first tree a constant: a few weightless rows
with huge labels and a mark of their own (``f_anchor``) use up its splits, one per level, and leave all companies in one
leaf, whose value is their mean label. The rows are pure leaves then, so later trees see no residual on them.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.operators.features import FEATURES
from firmscope.operators.ranking import assign_folds, assign_holdout, exact_median
from firmscope.specs import ID, NAME

LABEL = "label"
PREDICTION = "prediction"
PREFIX = "f_"
SPLIT_KEYS = (NAME, LABEL)
ANCHOR = PREFIX + "anchor"  # 0 for companies, k for the k-th anchor row
INPUTS = tuple(PREFIX + f for f in FEATURES) + (ANCHOR,)
# Weight of an anchor row beside a company's 1, and how much larger each anchor's label is than what is left to split.
ANCHOR_WEIGHT, ANCHOR_STEP = 1e-9, 100.0
# Rows per partition of the training data: boosting runs several jobs per tree, so tiny sets use one partition.
ROWS_PER_PARTITION = 25_000


@dataclass(frozen=True)
class BoostingParams:
    """Gradient-boosted trees with squared error: trees, depth and learning rate (on the residual)."""

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    max_bins: int = 32
    seed: int = 1

    def estimator(self) -> GBTRegressor:
        return GBTRegressor(
            featuresCol="_features",
            labelCol=LABEL,
            predictionCol=PREDICTION,
            weightCol="_weight",
            maxIter=self.n_trees + 1,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate / 2.0,
            maxBins=self.max_bins,
            lossType="squared",
            subsamplingRate=1.0,
            featureSubsetStrategy="all",
            seed=self.seed,
        )


@dataclass(frozen=True)
class AgeStats:
    """Fitted ``exist_days`` mean, minimum and maximum (None when no value exists)."""

    mean: float | None
    min: float | None
    max: float | None

    def as_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(self.mean, self.min, self.max)],
            "exist_days_mean double, exist_days_min double, exist_days_max double",
        )


def labelled_rows(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of parsed labels with feature rows on the exact name; repeated label lines repeat rows."""
    return labels.select(NAME, LABEL).join(features, NAME, "inner").select(ID, NAME, LABEL, *FEATURES)


def age_statistics(df: DataFrame) -> DataFrame:
    """One row: mean, min and max of the non-null ``exist_days`` (all null when there is none)."""
    x = F.col("exist_days").cast("double")
    return df.agg(F.avg(x).alias("exist_days_mean"), F.min(x).alias("exist_days_min"),
                  F.max(x).alias("exist_days_max"))


def fit_age_stats(df: DataFrame) -> AgeStats:
    row = age_statistics(df).first()
    return AgeStats(row["exist_days_mean"], row["exist_days_min"], row["exist_days_max"])


def _double_literal(x: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if x is None else f"CAST('{float(x)!r}' AS DOUBLE)"


def imputed_age(stats: AgeStats) -> Column:
    """``exist_days`` as a double, missing values filled with the fitted mean (0.0 without one)."""
    return F.coalesce(F.col("exist_days").cast("double"), F.expr(_double_literal(stats.mean)), F.lit(0.0))


def scaled_age(stats: AgeStats) -> Column:
    """Min-max scaling with the fitted bounds; 0.0 when the bounds coincide or are missing. No clipping."""
    lo, hi = F.expr(_double_literal(stats.min)), F.expr(_double_literal(stats.max))
    return F.coalesce(F.try_divide(imputed_age(stats) - lo, F.when(hi != lo, hi - lo)), F.lit(0.0))


def preparation_sql(stats: AgeStats) -> str:
    """The SQL statement of the preparation stage, with the statistics as exact literals."""
    mean, lo, hi = (_double_literal(v) for v in (stats.mean, stats.min, stats.max))
    age = f"COALESCE(CAST(exist_days AS DOUBLE), {mean}, 0.0D)"
    scaled = f"COALESCE(try_divide({age} - {lo}, CASE WHEN {hi} != {lo} THEN {hi} - {lo} END), 0.0D)"
    cols = [
        f"{scaled} AS {PREFIX}exist_days" if f == "exist_days" else f"CAST(COALESCE({f}, 0) AS DOUBLE) AS {PREFIX}{f}"
        for f in FEATURES
    ]
    cols.append(f"0.0D AS {ANCHOR}")
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


def prepared_features(df: DataFrame, stats: AgeStats) -> DataFrame:
    """The model's all-double input columns (``f_<feature>``) added to ``df``."""
    return SQLTransformer(statement=preparation_sql(stats)).transform(df)


def right_sized(df: DataFrame, n_rows: int) -> DataFrame:
    return df.repartition(max(1, math.ceil(n_rows / ROWS_PER_PARTITION)))


def anchor_rows(spark: SparkSession, squared_deviation: float, depth: int) -> DataFrame:
    """One row per tree level whose label outweighs the companies' ``squared_deviation`` and every smaller anchor."""
    first = ANCHOR_STEP * math.sqrt((1.0 + squared_deviation) / ANCHOR_WEIGHT)
    rows = [(first * ANCHOR_STEP**k, ANCHOR_WEIGHT, *[0.0] * len(FEATURES), k + 1.0) for k in range(depth)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in (LABEL, "_weight", *INPUTS)))


def fit_model(train: DataFrame, params: BoostingParams = BoostingParams()) -> tuple[PipelineModel, AgeStats]:
    """Fit the age statistics and the boosted regressor on ``train`` (labelled feature rows)."""
    stats = fit_age_stats(train)
    n, variance = train.agg(F.count(LABEL), F.coalesce(F.var_pop(LABEL), F.lit(0.0))).first()
    prepare = SQLTransformer(statement=preparation_sql(stats))
    assemble = VectorAssembler(inputCols=list(INPUTS), outputCol="_features")
    companies = prepare.transform(train).select(LABEL, F.lit(1.0).alias("_weight"), *INPUTS)
    rows = companies.union(anchor_rows(train.sparkSession, n * variance, params.max_depth))
    marks = {"ml_attr": {"type": "nominal", "vals": [str(k) for k in range(params.max_depth + 1)]}}
    data = right_sized(assemble.transform(rows.withMetadata(ANCHOR, marks)), n).cache()
    boosted = params.estimator().fit(data)
    data.unpersist()
    return PipelineModel([prepare, assemble, boosted]), stats


def model_input(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with the model's feature vector, always dense: trees find a value there by position.

    The assembler stores rows with many zeros as sparse vectors, in which every node of every tree has to search.
    """
    return model.stages[0].transform(df).withColumn("_features", array_to_vector(F.array(*INPUTS)))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with a ``prediction`` column; helper columns of the model are dropped."""
    return model.stages[-1].transform(model_input(model, df)).select(*df.columns, PREDICTION)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(company_name, company_score)`` for every feature row: the prediction, unrounded and unclipped."""
    return predict(model, features).select(NAME, F.col(PREDICTION).alias("company_score"))


def split_rows(labelled: DataFrame, seed: int = 1) -> DataFrame:
    """Labelled rows with ``split`` = ``train`` or ``holdout`` (exactly ceil(n/5) holdout rows)."""
    return assign_holdout(labelled, seed, SPLIT_KEYS)


def fold_rows(labelled: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """Labelled rows with a ``fold``, checkpointed for the fits that share them."""
    return assign_folds(labelled, seed, SPLIT_KEYS, k).checkpoint(eager=True)


def predict_folds(folded: DataFrame, k: int = 10, params: BoostingParams = BoostingParams(),
                  parallelism: int = 10) -> DataFrame:
    """One prediction per row of ``fold_rows``: a fold's model and its age statistics see the other folds only.

    The ``k`` fits are independent Spark jobs and are submitted concurrently.
    """

    def one(fold: int) -> DataFrame:
        model, _ = fit_model(folded.where(F.col("fold") != fold).drop("fold"), params)
        return predict(model, folded.where(F.col("fold") == fold))

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, range(k)))


def cross_val_predict(labelled: DataFrame, k: int = 10, seed: int = 1,
                      params: BoostingParams = BoostingParams()) -> DataFrame:
    """One out-of-fold prediction per labelled row."""
    return predict_folds(fold_rows(labelled, k, seed), k, params)


def score_effects(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Per company and feature: the value, the company's score, and by how much the score exceeds the one that the
    company gets when this feature alone is missing. Every company is scored once per feature where it lies: no shuffle.
    """
    scored = predict(model, features).withColumnRenamed(PREDICTION, "company_score")
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])
    rows = scored.select("*", F.inline(cells))
    types = dict(features.dtypes)
    without = rows.withColumns(
        {f: F.when(F.col("feature") != f, F.col(f)).cast(types[f]) for f in FEATURES})
    return predict(model, without).select(
        ID, NAME, "feature", "value", "company_score", (F.col("company_score") - F.col(PREDICTION)).alias("effect"))


def regression_metrics(pred: DataFrame, label_col: str = LABEL, pred_col: str = PREDICTION) -> DataFrame:
    """``(metric, value)`` rows: mae, mse, rmse, r2 and median_abs_error over all rows of ``pred``."""
    e = F.col(label_col) - F.col(pred_col)
    row = pred.agg(
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.var_pop(F.col(label_col)).alias("var_y"),
    ).first()
    median = exact_median(pred.select(F.abs(e).alias("abs_e")), "abs_e")
    mse = row["mse"]
    values = {
        "mae": row["mae"],
        "mse": mse,
        "rmse": None if mse is None else math.sqrt(mse),
        "r2": None if mse is None or not row["var_y"] else 1.0 - mse / row["var_y"],
        "median_abs_error": median,
    }
    return pred.sparkSession.createDataFrame(list(values.items()), "metric string, value double")
