"""Model path: metric formulas, exact splits and folds, the fitted model on the given labels, save and reload."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from firmscope.model.training import cross_val_predict, regression_metrics, score
from firmscope.operators.ranking import assign_folds, exact_median, global_rank
from firmscope.plans import modelling
from firmscope.plans.jobs import Registry


def metrics_of(df):
    return {r.metric: r.value for r in regression_metrics(df).collect()}


def test_metric_vector(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0), (4.0, 6.0)], "label double, prediction double")
    m = metrics_of(df)
    assert m["mae"] == pytest.approx(0.75)
    assert m["mse"] == pytest.approx(1.25)
    assert m["rmse"] == pytest.approx(1.118034, abs=1e-6)
    assert m["r2"] == pytest.approx(0.0)
    assert m["median_abs_error"] == pytest.approx(0.5)


def test_exact_median_and_rank_across_partitions(spark):
    values = spark.range(0, 1001).select(((F.col("id") * 7919) % 1001).cast("double").alias("v")).repartition(7)
    assert exact_median(values, "v") == 500.0
    assert exact_median(values.where(F.col("v") < 10), "v") == 4.5
    ranked = global_rank(values, [F.col("v")]).collect()
    assert sorted(r._rank for r in ranked) == list(range(1001))
    assert all(r._rank == int(r.v) for r in ranked)


@pytest.fixture(scope="module")
def labelled(spark, sf_dir):
    return modelling.labelled(Registry(spark, sf_dir))


def test_holdout_is_exact_and_repeatable(spark, labelled):
    n = labelled.count()
    a = modelling.split_rows(labelled)
    b = modelling.split_rows(labelled.repartition(5).orderBy(F.rand(3)))
    assert a.where(F.col("split") == "holdout").count() == math.ceil(n / 5)
    key = ["company_name", "label", "split"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))


def test_folds_are_balanced(spark, labelled):
    sizes = [r["count"] for r in assign_folds(labelled, 1, ["company_name", "label"], 10).groupBy("fold").count()
             .collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1 and sum(sizes) == labelled.count()


def test_training_feature_set_is_all_double_without_nulls(spark, sf_dir):
    df = modelling.training_feature_set(spark, sf_dir)
    assert all(t == "double" for c, t in df.dtypes if c != "company_name")
    nulls = df.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in df.columns if c != "company_name"])
    assert all(v == 0 for v in nulls.first())
    scaled = df.agg(F.min("exist_days"), F.max("exist_days")).first()
    assert scaled[0] >= 0.0 and scaled[1] <= 1.0


def test_cross_validation_predicts_every_row_once(spark, labelled):
    pred = cross_val_predict(labelled).cache()
    assert pred.count() == labelled.count()
    assert pred.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    assert metrics_of(pred)["r2"] > 0


def test_training_fails_without_enough_labels(spark):
    with pytest.raises(ValueError):
        modelling.require_rows(spark.range(3))


def test_labelled_features_equal_those_of_all_companies(spark, small_dir):
    reg = Registry(spark, small_dir)
    labels = modelling.parse_labels(reg.raw("score_labels"))
    some = reg.features_of(labels)
    every = reg.features.join(labels, "company_name", "left_semi").select(*some.columns)
    assert sorted(map(str, some.collect())) == sorted(map(str, every.collect()))
