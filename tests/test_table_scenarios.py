"""Small hand-built tables: master cleaning, event pooling by name, empty satellites, invariants of the fold."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from firmscope.functions import code_debtor_type
from firmscope.operators.clean import clean_table, dedup_name_then_id, prepare_rows
from firmscope.operators.enrich import assemble_entities, event_summary
from firmscope.specs import EXECUTE_PERSONS, ID, NAME, REGISTRY, SATELLITES

MASTER_OWN = [None] * len(REGISTRY.own_columns)


def master_frame(spark, rows):
    """Rows of (id, time text, name) with empty own columns; the names are made up for the test."""
    data = [tuple(MASTER_OWN) + r for r in rows]
    return spark.createDataFrame(data, REGISTRY.schema())


def empty(spark, spec):
    return spark.createDataFrame([], spec.schema())


def test_master_cleaning_scenario(spark):
    raw = master_frame(spark, [
        (None, "gather_time", "company_name"),
        (1, "2018-05-03", "A"),
        (1, "2018-05-03", "A"),
        (2, "2018-05-02", "A"),
        (2, "2018-05-01", "B"),
        (1, "2018-04-30", "C"),
        (3, "bad", "D"),
        (4, "2018-05-03", "E"),
        (None, "2018-05-04", "F"),
    ])
    out = {(r.chanle_id, r.company_name, r.gather_time) for r in clean_table(raw, REGISTRY).collect()}
    assert out == {
        (1, "A", datetime(2018, 5, 3)),
        (2, "B", datetime(2018, 5, 1)),
        (3, "D", datetime(2018, 5, 3)),
        (4, "E", datetime(2018, 5, 3)),
    }


def test_name_then_id_is_not_a_composite_key(spark):
    # Id 1 renamed from X to Y; Y is also held by a newer row of id 2, so id 1 survives under its older name.
    raw = master_frame(spark, [(1, "2018-01-01", "X"), (1, "2018-02-01", "Y"), (2, "2018-03-01", "Y")])
    rows = prepare_rows(raw, REGISTRY)
    out = {(r.chanle_id, r.company_name) for r in dedup_name_then_id(rows, REGISTRY).collect()}
    assert out == {(1, "X"), (2, "Y")}


def test_ties_go_to_smaller_id_then_columns(spark):
    raw = master_frame(spark, [(5, "2018-01-01", "A"), (3, "2018-01-01", "A"), (3, None, "B")])
    out = {(r.chanle_id, r.company_name) for r in clean_table(raw, REGISTRY).collect()}
    assert out == {(3, "A")}


def test_event_counts_pool_on_newest_id(spark):
    master = clean_table(master_frame(spark, [(i, "2018-05-03", n) for i, n in
                                              [(1, "A"), (2, "B"), (3, "C"), (4, "B2")]]), REGISTRY)
    execute = spark.createDataFrame(
        [("0", None, 1, "2018-01-01", "A"), ("0", None, 1, "2018-01-01", "A"), ("1", None, 1, "2018-02-01", "A"),
         ("0", None, 9, "2018-03-01", "A"), ("0", None, 2, "2018-01-05", "B"), ("1", None, 4, "2018-01-06", "B")],
        EXECUTE_PERSONS.schema(),
    )
    summary = event_summary(execute, EXECUTE_PERSONS, master.select("chanle_id"))
    joined = master.select("chanle_id").join(summary, "chanle_id", "left").select(
        "chanle_id",
        F.coalesce("execute_persons_num", F.lit(0)).alias("n"),
        code_debtor_type(F.col("execute_type")).alias("t"),
    )
    assert sorted(tuple(r) for r in joined.collect()) == [(1, 2, 2), (2, 0, 0), (3, 0, 0), (4, 2, 2)]


def test_satellites_attach_by_id_or_by_name(spark):
    """Two ids share the name A in the events; the newest event of A carries the id of company B. Rows are made up."""
    master = clean_table(master_frame(spark, [(1, "2018-05-03", "A"), (2, "2018-05-02", "B")]), REGISTRY)
    events = spark.createDataFrame(
        [("0", None, 1, "2018-01-01", "A"), ("1", None, 2, "2018-02-01", "A")], EXECUTE_PERSONS.schema())
    satellites = {s.name: empty(spark, s) for s in SATELLITES} | {EXECUTE_PERSONS.name: events}

    def counts(by):
        rows = assemble_entities(master, satellites, by=by).collect()
        return sorted((r.chanle_id, r.company_name, r.execute_persons_num) for r in rows)

    assert counts(ID) == [(1, "A", 0), (2, "B", 2)]
    assert counts(NAME) == [(1, "A", 2), (2, "B", 0)]


def test_empty_satellites_give_zero_counts_and_one_row_per_company(spark):
    master = clean_table(master_frame(spark, [(1, "2018-05-03", "A"), (2, "2018-05-02", "B")]), REGISTRY)
    profiles = assemble_entities(master, {s.name: empty(spark, s) for s in SATELLITES})
    rows = profiles.collect()
    assert len(rows) == 2
    for r in rows:
        assert (r.business_change_num, r.senior_manager_num, r.outbound_investment_num, r.execute_persons_num) == (
            0, 0, 0, 0)
        assert r.company_email is None and r.business_level is None


def test_profiles_one_row_per_company_under_repartitioning(spark, sf_dir):
    from firmscope.plans.jobs import Registry

    reg = Registry(spark, sf_dir)
    profiles = reg.profiles
    n = profiles.count()
    assert profiles.select("chanle_id").distinct().count() == n
    assert profiles.select("company_name").distinct().count() == n
    assert n == reg.clean_master.count()
    shuffled = assemble_entities(
        reg.clean_master.repartition(3), {s.name: reg.raw(s.name).repartition(5) for s in SATELLITES}
    )
    assert Counter(map(tuple, shuffled.collect())) == Counter(map(tuple, profiles.collect()))
