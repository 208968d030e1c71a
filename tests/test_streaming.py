"""Streaming jobs: results independent of batch boundaries, late repeats and restarts."""

from __future__ import annotations

import os
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest

from firmscope.model.training import BoostingParams
from firmscope.operators import enrich
from firmscope.plans import modelling, queries
from firmscope.specs import EVENTS
from firmscope.streaming.keyed_table import KeyedTable


def write_chunks(src, folder, table, chunks, start=0):
    """Split the rows of ``src`` into ``chunks`` parquet files named after ``table`` in ``folder``."""
    t = pq.read_table(src)
    n = t.num_rows
    step = -(-n // chunks)
    for i in range(chunks):
        pq.write_table(t.slice(i * step, step), folder / f"{table}-{start + i:03d}.parquet")
    return t


@pytest.fixture()
def source(tmp_path, small_dir):
    folder = tmp_path / "in"
    folder.mkdir()
    return folder


def test_keyed_table_goes_on_under_a_new_checkpoint(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k int, v int")
    table.merge(rows((1, 1), (2, 1)), 0, "first")
    table.merge(rows((2, 2)), 1, "first")
    table.merge(rows((3, 3)), 0, "second")
    table.merge(rows((3, 4)), 0, "second")  # a retry replaces what the batch wrote
    assert {tuple(r) for r in table.read().collect()} == {(1, 1), (2, 2), (3, 4)}


def test_a_merge_writes_only_the_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    assert table.read() is None
    schema = "k int, v string, w int"
    table.merge(spark.createDataFrame([(i, "a", i) for i in range(50)] + [(None, "a", 0)], schema), 0)
    table.merge(spark.createDataFrame([(7, None, 1), (None, "b", 2)], schema), 1)
    assert spark.read.parquet(f"{table.path}/version=1").count() == 2
    rows = {r["k"]: tuple(r)[1:] for r in table.read().collect()}
    assert len(rows) == 51 and rows[7] == (None, 1) and rows[None] == ("b", 2) and rows[8] == ("a", 8)
    # A version that was written but never committed is not read, and the next merge replaces it.
    spark.createDataFrame([(8, "lost", 0)], schema).write.parquet(f"{table.path}/version=2")
    assert table.read().where("v = 'lost'").isEmpty()
    table.merge(spark.createDataFrame([(9, "c", 3)], schema), 2)
    assert {r["k"] for r in table.read().where("v = 'c' or v = 'lost'").collect()} == {9}


def test_training_and_streamed_scoring_share_one_reduction_of_the_satellites(spark, small_dir, monkeypatch):
    reduced, totals, fit = [], enrich.event_totals, modelling.fit_and_save
    monkeypatch.setattr(enrich, "event_totals", lambda raw, spec, *a: reduced.append(spec.name) or totals(raw, spec, *a))
    monkeypatch.setattr(modelling, "fit_and_save", partial(fit, params=BoostingParams(n_trees=1)))
    scores = modelling.score_companies_stream(spark, small_dir)
    assert sorted(reduced) == sorted(s.name for s in EVENTS)
    assert scores.count() == queries.clean_master_records(spark, small_dir).count()
