"""Changes, ranks among peers, distribution distances, score effects, settings and refreshed scores."""

from __future__ import annotations

import random
import threading
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from firmscope.model.training import BoostingParams, fit_model, model_input, predict, right_sized, score_effects
from firmscope.operators.changes import changed_rows
from firmscope.operators.features import FEATURES
from firmscope.operators.peers import distribution_distances, rank_among_peers
from firmscope.plans import modelling
from firmscope.plans.jobs import Registry


def test_ranks_equal_brute_force_in_a_group_that_holds_most_rows(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 1, 1, 1, 2, None]), float(rng.randrange(40))) for i in range(900)] + [(900, 7, 1.5)]
    got = rank_among_peers(spark.createDataFrame(rows, "id int, g int, s double").repartition(6), "g", "s").collect()
    groups = defaultdict(list)
    for _, g, s in rows:
        groups[g].append(s)
    assert len(got) == len(rows)
    for r in got:
        peers = groups[r.g]
        assert (r.n_peers, r.peer_rank) == (len(peers), 1 + sum(s > r.s for s in peers))
        below = sum(s < r.s for s in peers) / (len(peers) - 1) if len(peers) > 1 else None
        assert r.share_below == (None if below is None else pytest.approx(below))


def test_distance_is_the_largest_gap_between_the_distributions(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 2, 3, 9]), rng.randrange(500), None, rng.random() < 0.2) for _ in range(700)]
    df = spark.createDataFrame(rows, "a int, b int, c int, part boolean").repartition(5)
    got = {r.feature: r for r in distribution_distances(df, ["a", "b", "c"], "part").collect()}
    for k, name in enumerate("ab"):
        every, part = [r[k] for r in rows if r[k] is not None], [r[k] for r in rows if r[3] and r[k] is not None]
        gap = max(abs(sum(v <= x for v in part) / len(part) - sum(v <= x for v in every) / len(every)) for x in every)
        assert got[name].distance == pytest.approx(gap)
        assert got[name].null_share_all == pytest.approx(1 - len(every) / len(rows))
    assert (got["c"].distance, got["c"].null_share_all, got["c"].null_share_part) == (None, 1.0, 1.0)
    nobody = distribution_distances(df.withColumn("part", F.lit(False)), ["a"], "part").first()
    assert (nobody.distance, nobody.null_share_part) == (None, None)
    everybody = distribution_distances(df.withColumn("part", F.lit(True)), ["a"], "part").first()
    assert everybody.distance == 0.0


def test_changed_rows_lists_new_gone_and_changed(spark):
    schema = "chanle_id bigint, company_name string, x int, y int"
    before = spark.createDataFrame([(1, "a", 1, None), (2, "b", 1, 1), (3, "c", 1, 1), (5, "e", None, 2)], schema)
    after = spark.createDataFrame([(1, "a", 1, None), (2, "b2", 1, None), (4, "d", 1, 1), (5, "e", 0, 2)], schema)
    assert {tuple(map(str, r)) for r in changed_rows(before, after).collect()} == {
        ("2", "b2", "changed", "['company_name', 'y']"), ("3", "c", "gone", "[]"), ("4", "d", "new", "[]"),
        ("5", "e", "changed", "['x']")}
    assert changed_rows(after, after).isEmpty()


@pytest.fixture(scope="module")
def labelled(spark, sf_dir):
    return modelling.labelled(Registry(spark, sf_dir))


@pytest.mark.parametrize("depth", [2, 4])
def test_one_tree_takes_a_small_step_from_the_mean(spark, labelled, depth):
    model, _ = fit_model(labelled, BoostingParams(n_trees=1, max_depth=depth))
    mean = labelled.agg(F.avg("label")).first()[0]
    leaves = predict(model, labelled).groupBy("prediction").agg(F.avg("label").alias("leaf")).collect()
    assert len(leaves) > 2
    for r in leaves:
        assert r.prediction == pytest.approx(mean + 0.1 * (r.leaf - mean), abs=1e-5)


def test_effects_compare_with_the_score_without_the_feature(spark, labelled):
    model, stats = fit_model(labelled, BoostingParams(n_trees=8))
    rows = labelled.drop("label").dropDuplicates(["chanle_id"])
    effects = score_effects(model, rows).cache()
    assert effects.count() == len(FEATURES) * rows.count()
    assert effects.where("value IS NULL AND effect <> 0").isEmpty()
    assert effects.where("value = 0 AND feature <> 'exist_days' AND effect <> 0").isEmpty()
    for feature in ("exist_days", "company_operat_state"):
        fill = stats.mean if feature == "exist_days" else 0
        filled = predict(model, rows.withColumn(feature, F.lit(fill))).select("chanle_id", F.col("prediction").alias("p"))
        both = effects.where(F.col("feature") == feature).join(filled, "chanle_id")
        assert both.where("abs(company_score - p - effect) > 1e-9").isEmpty()


def test_trees_get_dense_rows_with_the_values_of_the_assembler(spark, labelled):
    model, _ = fit_model(labelled, BoostingParams(n_trees=1))
    rows = model_input(model, labelled).select("chanle_id", F.col("_features").alias("v")).collect()
    assert {type(r.v).__name__ for r in rows} == {"DenseVector"}
    assembled = model.transform(labelled).select("chanle_id", F.col("_features").alias("v")).collect()
    assert sorted((r.chanle_id, *r.v.toArray()) for r in rows) == sorted((r.chanle_id, *r.v.toArray()) for r in assembled)


def test_larger_training_sets_use_several_tasks(spark):
    assert right_sized(spark.range(10), 150_000).rdd.getNumPartitions() == 6
    assert right_sized(spark.range(10), 1_000).rdd.getNumPartitions() == 1


def test_scores_are_summarised_per_district(spark):
    rng = random.Random(11)
    scores = [(f"n{i}", rng.uniform(20, 99)) for i in range(300)]
    district = {f"n{i}": rng.choice([None, 1, 2, 2, 2]) for i in range(310)}
    got = modelling.summarise_scores(
        spark.createDataFrame(scores, "company_name string, company_score double"),
        spark.createDataFrame(list(district.items()), "company_name string, district_class int")).collect()
    groups = defaultdict(list)
    for name, score in scores:
        groups[district[name]].append(score)
    assert len(got) == len(groups)
    for r in got:
        own = groups[r.district_class]
        assert (r.n_companies, r.min_score, r.max_score) == (len(own), min(own), max(own))
        assert r.avg_score == pytest.approx(sum(own) / len(own))
