"""Training and scoring jobs, and the named queries of the modelling path.

``train`` is the training entry point: labelled feature rows, an exact 80/20 split (seed 1), the saved model
fitted on the 80% part, holdout metrics, pooled 10-fold out-of-fold metrics, the residual table and the rejected
label lines, all written under one output folder. ``score_registry`` is the batch entry point: it loads a saved
state and scores every cleaned company. The holdout fit and the fold fits run as concurrent Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.model.persist import ScoringState, load_state, save_state
from firmscope.model.training import (
    LABEL,
    PREDICTION,
    PREFIX,
    BoostingParams,
    age_statistics,
    cross_val_predict,
    fit_age_stats,
    fit_model,
    imputed_age,
    labelled_rows,
    predict,
    prepared_features,
    regression_metrics,
    scaled_age,
    score,
    split_rows,
)
from firmscope.operators.features import FEATURES, build_features
from firmscope.operators.labels import parse_labels, rejected_labels
from firmscope.plans.jobs import Registry
from firmscope.session import scratch_path
from firmscope.sources.sinks import write_rejected_labels, write_scores
from firmscope.streaming import jobs as stream_jobs
from firmscope.specs import COMPANY_TABLES, ID, NAME

MIN_LABELLED_ROWS = 10
FOLDS = 10
SEED = 1


@dataclass
class TrainingReport:
    """What ``train`` wrote: the state folder, metrics, residuals, rejected lines and their count."""

    state_dir: str
    metrics: DataFrame
    residuals: DataFrame
    rejected: DataFrame
    n_rejected: int


def labelled(reg: Registry) -> DataFrame:
    """Labelled feature rows (checkpointed: every fit reads them)."""
    labels = parse_labels(reg.raw("score_labels"))
    return labelled_rows(reg.features_of(labels), labels).checkpoint(eager=True)


def require_rows(df: DataFrame) -> int:
    n = df.count()
    if n < MIN_LABELLED_ROWS:
        raise ValueError(f"only {n} labelled rows; training needs at least {MIN_LABELLED_ROWS}")
    return n


def _split(reg: Registry) -> DataFrame:
    rows = labelled(reg)
    require_rows(rows)
    return split_rows(rows, SEED).checkpoint(eager=True)


def _holdout_predictions(split: DataFrame, params: BoostingParams):
    train = split.where(F.col("split") == "train").drop("split")
    hold = split.where(F.col("split") == "holdout").drop("split")
    model, stats = fit_model(train, params)
    return model, stats, predict(model, hold)


def _residuals(pred: DataFrame, split_name: str) -> DataFrame:
    return pred.select(
        F.lit(split_name).alias("split"),
        NAME,
        F.col(LABEL).alias("actual"),
        F.col(PREDICTION).alias("predicted"),
        (F.col(LABEL) - F.col(PREDICTION)).alias("residual"),
    )


def train(spark: SparkSession, data_dir: str, out_dir: str, params: BoostingParams = BoostingParams(),
          folds: int = FOLDS) -> TrainingReport:
    """Fit, evaluate and save the scoring model from the tables of ``data_dir``; outputs go under ``out_dir``."""
    reg = Registry(spark, data_dir)
    reg.validate()
    split = _split(reg)
    rows = split.drop("split")
    with ThreadPoolExecutor(max_workers=2) as pool:
        hold_future = pool.submit(_holdout_predictions, split, params)
        cv_future = pool.submit(cross_val_predict, rows, folds, SEED, params)
        model, stats, hold_pred = hold_future.result()
        cv_pred = cv_future.result()
    hold_pred = hold_pred.checkpoint(eager=True)
    cv_pred = cv_pred.checkpoint(eager=True)
    state_dir = f"{out_dir}/state"
    save_state(
        ScoringState(model, stats, {"industry": reg.industry_lookup, "company_type": reg.type_lookup,
                                    "district": reg.district_lookup}),
        state_dir,
        spark,
    )
    metrics = regression_metrics(hold_pred).select(F.lit("holdout").alias("evaluation"), "metric", "value")
    metrics = metrics.unionByName(
        regression_metrics(cv_pred).select(F.lit("cross_validation").alias("evaluation"), "metric", "value")
    )
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    _residuals(hold_pred, "holdout").unionByName(_residuals(cv_pred, "cross_validation")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/residuals")
    rejected, n_rejected = write_rejected_labels(rejected_labels(reg.raw("score_labels")), out_dir)
    return TrainingReport(
        state_dir,
        spark.read.parquet(f"{out_dir}/metrics"),
        spark.read.parquet(f"{out_dir}/residuals"),
        rejected,
        n_rejected,
    )


def fit_and_save(spark: SparkSession, data_dir: str, state_dir: str,
                 params: BoostingParams = BoostingParams(), reg: Registry | None = None) -> ScoringState:
    """Fit the saved model of ``train`` (the 80% part) without the evaluations, and save it."""
    reg = reg or Registry(spark, data_dir)
    split = _split(reg)
    model, stats = fit_model(split.where(F.col("split") == "train").drop("split"), params)
    state = ScoringState(model, stats, {"industry": reg.industry_lookup, "company_type": reg.type_lookup,
                                        "district": reg.district_lookup})
    save_state(state, state_dir, spark)
    return state


def score_registry(spark: SparkSession, data_dir: str, state_dir: str, table_path: str, csv_path: str,
                   reg: Registry | None = None) -> DataFrame:
    """Score every cleaned company with the saved state; replace the score table and its CSV copy."""
    state = load_state(spark, state_dir)
    reg = reg or Registry(spark, data_dir)
    reg.validate([s.name for s in COMPANY_TABLES])
    features = build_features(
        reg.profiles, state.lookups["industry"], state.lookups["company_type"], state.lookups["district"]
    )
    return write_scores(score(state.model, features), table_path, csv_path)


# ---------------------------------------------------------------- named queries


def join_labels_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = Registry(spark, data_dir)
    return labelled_rows(reg.features, parse_labels(reg.raw("score_labels"))).select(ID, NAME, LABEL)


def exist_days_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_statistics(labelled(Registry(spark, data_dir)))


def impute_exist_days(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled(Registry(spark, data_dir))
    stats = fit_age_stats(rows)
    return rows.select(ID, NAME, LABEL, imputed_age(stats).alias("exist_days"))


def scale_exist_days(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled(Registry(spark, data_dir))
    stats = fit_age_stats(rows)
    return rows.select(ID, NAME, LABEL, scaled_age(stats).alias("exist_days_scaled"))


def training_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows as the all-double model input, with age statistics fitted over all labelled rows."""
    rows = labelled(Registry(spark, data_dir))
    prepared = prepared_features(rows, fit_age_stats(rows))
    return prepared.select(NAME, LABEL, *[F.col(PREFIX + f).alias(f) for f in FEATURES])


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(Registry(spark, data_dir)).select(NAME, LABEL, "split")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, pred = _holdout_predictions(_split(Registry(spark, data_dir)), BoostingParams())
    return regression_metrics(pred.checkpoint(eager=True))


def cross_validated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled(Registry(spark, data_dir))
    require_rows(rows)
    return cross_val_predict(rows, FOLDS, SEED).select(NAME, LABEL, "fold", PREDICTION)


def cross_validated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled(Registry(spark, data_dir))
    require_rows(rows)
    return regression_metrics(cross_val_predict(rows, FOLDS, SEED).checkpoint(eager=True))


def residual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(Registry(spark, data_dir))
    with ThreadPoolExecutor(max_workers=2) as pool:
        hold = pool.submit(_holdout_predictions, split, BoostingParams())
        cv = pool.submit(cross_val_predict, split.drop("split"), FOLDS, SEED)
        hold_pred, cv_pred = hold.result()[2], cv.result()
    return _residuals(hold_pred, "holdout").unionByName(_residuals(cv_pred, "cross_validation"))


def train_company_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train(spark, data_dir, scratch_path(spark, "training")).metrics


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every company from the in-memory state and from the state saved and read back."""
    state_dir = scratch_path(spark, "state")
    reg = Registry(spark, data_dir, reuse_profiles=True)
    state = fit_and_save(spark, data_dir, state_dir, reg=reg)
    reloaded = load_state(spark, state_dir)
    features = reg.features
    before = score(state.model, features).withColumnRenamed("company_score", "score_before")
    after = score(reloaded.model, features).withColumnRenamed("company_score", "score_after")
    return before.join(after, NAME)


def score_companies(spark: SparkSession, data_dir: str, reg: Registry | None = None) -> DataFrame:
    """Fit and save a model as the training entry point does, then run the batch scoring entry point on it."""
    out = scratch_path(spark, "scoring")
    reg = reg or Registry(spark, data_dir, reuse_profiles=True)
    fit_and_save(spark, data_dir, f"{out}/state", reg=reg)
    return score_registry(spark, data_dir, f"{out}/state", f"{out}/company_name_score",
                          f"{out}/company_name_score_csv", reg=reg)


def summarise_scores(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Number of scored companies, and their mean, lowest and highest score, per coded district (null: none known)."""
    return scores.join(features.select(NAME, "district_class"), NAME).groupBy("district_class").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.avg("company_score").alias("avg_score"),
        F.min("company_score").alias("min_score"),
        F.max("company_score").alias("max_score"),
    )


def score_summary_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = Registry(spark, data_dir, reuse_profiles=True)
    return summarise_scores(score_companies(spark, data_dir, reg), reg.features)


def score_companies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then score the master as a stream, each arriving batch on its own."""
    out = scratch_path(spark, "score-stream")
    satellites = stream_jobs.store_satellites(spark, data_dir, f"{out}/satellites")
    fit_and_save(spark, data_dir, f"{out}/state", reg=Registry(spark, data_dir, satellites_dir=satellites))
    return stream_jobs.score_stream(spark, data_dir, data_dir, f"{out}/state", f"{out}/scores", f"{out}/checkpoint",
                                    satellites_dir=satellites)
