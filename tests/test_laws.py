"""Queries whose result is not fixed row for row, checked by their laws against exact or brute-force values."""

from __future__ import annotations

import math

import pytest

from firmscope.plans import modelling, queries
from firmscope.plans.reference_sql import REFERENCE_SQL
from tests.conftest import duck


def test_approx_distinct_names_within_tolerance(spark, sf_dir):
    approx = {r.area_prefix: r.approx_names for r in queries.approx_distinct_names_by_district(spark, sf_dir).collect()}
    exact = {
        r[0]: r[1]
        for r in duck(sf_dir).execute(
            f"SELECT substr(company_area_code, 1, 4), count(DISTINCT company_name) FROM "
            f"({REFERENCE_SQL['require_company_keys']}) GROUP BY 1"
        ).fetchall()
    }
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles_rank_error(spark, sf_dir):
    rows = queries.approx_exist_days_quantiles(spark, sf_dir).orderBy("q").collect()
    values = sorted(r.exist_days for r in queries.company_age_days(spark, sf_dir).collect() if r.exist_days is not None)
    n = len(values)
    assert [r.q for r in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    assert all(a.exist_days <= b.exist_days for a, b in zip(rows, rows[1:]))
    for r in rows:
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.exist_days]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_sort_by_recency_order_and_rows(spark, sf_dir):
    rows = queries.sort_by_recency(spark, sf_dir).collect()
    times = [r.gather_time for r in rows]
    timed = [t for t in times if t is not None]
    assert timed == sorted(timed, reverse=True)
    assert all(t is None for t in times[len(timed):])
    assert len(rows) == queries.require_company_keys(spark, sf_dir).count()


def test_limit_and_count(spark, sf_dir):
    n = queries.master_row_count(spark, sf_dir).first().n_rows
    assert queries.limit_master_rows(spark, sf_dir).count() == min(n, 1_000_000)
    assert queries.limit_master_rows(spark, sf_dir, cap=n - 7).count() == n - 7


def test_holdout_split_law(spark, sf_dir):
    df = modelling.holdout_split(spark, sf_dir)
    rows = df.collect()
    n = len(rows)
    hold = [r.label for r in rows if r.split == "holdout"]
    assert len(hold) == math.ceil(n / 5)
    labels = [r.label for r in rows]
    mean = sum(labels) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in labels) / n)
    assert abs(sum(hold) / len(hold) - mean) <= 3 * sd / math.sqrt(len(hold))


def test_scoring_without_a_model_fails(spark, sf_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        modelling.score_registry(spark, sf_dir, str(tmp_path / "none"), str(tmp_path / "t"), str(tmp_path / "c"))
