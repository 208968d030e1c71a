"""Validity periods and the row cap on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from firmscope.operators.history import registry_history, state_periods
from firmscope.plans import queries
from firmscope.specs import REGISTRY


def test_periods_of_a_company_with_most_rows_equal_a_plain_walk(spark):
    rng, start = random.Random(2), datetime(2016, 1, 1)
    rows = [(7, start + timedelta(hours=i), rng.choice(["x", "x", "y", None])) for i in range(2000)]
    rows += [(k, start, "z") for k in (1, 9, 12)]
    expected = set()
    for key, own in groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[0]):
        runs = [list(g) for _, g in groupby(own, key=lambda r: r[2])]
        ends = [r[0][1] for r in runs[1:]] + [None]
        expected |= {(key, r[0][2], r[0][1], end, len(r)) for r, end in zip(runs, ends)}
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, s string").repartition(5)
    assert {tuple(r) for r in state_periods(df, "k", "t", ["s"]).collect()} == expected


def test_a_state_that_returns_opens_a_new_period(spark):
    def row(state, time, name="甲"):
        return ("1", state, None, None, None, None, None, 5, time, name)

    versions = [row("在业", "2016-01-01"), row("注销", "2017-01-01"), row("在业", "2018-01-01"), row("在业", "20180301"),
                row("在业", "2018-03-01"), row("吊销", "未知"), row("暂无", "2018-04-01"), row("在业", "2018-05-01", "暂无")]
    periods = registry_history(spark.createDataFrame(versions, REGISTRY.schema())).orderBy("valid_from").collect()
    assert [(p.company_operat_state, p.valid_to is None, p.n_times) for p in periods] == [
        ("在业", False, 1), ("注销", False, 1), ("在业", False, 2), (None, True, 1)]


@pytest.mark.parametrize("cap", [0, 1, 300, 100_000])
def test_row_cap_cuts_only_the_last_file(spark, small_dir, tmp_path, cap):
    source = spark.read.parquet(f"{small_dir}/company_registry.parquet")
    source.repartition(4).write.parquet(f"{tmp_path}/company_registry.parquet")
    capped = queries.limit_master_rows(spark, str(tmp_path), cap)
    assert capped.count() == min(cap, source.count())
    assert capped.exceptAll(source).isEmpty()
