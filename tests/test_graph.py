"""Connected components against a brute-force union-find on the same edges."""

from __future__ import annotations

import random

from firmscope.operators.graph import connected_components, debt_exposure, investment_edges, investment_groups
from firmscope.operators.identity import company_identities
from firmscope.operators.clean import prepare_rows
from firmscope.plans.jobs import Registry
from firmscope.specs import CONTACT, OUTBOUND_INVESTMENTS, REGISTRY


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        if u == v:
            continue
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {x for e in edges if e[0] != e[1] for x in e}
    return {x: min(y for y in nodes if find(y) == find(x)) for x in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(180)]
    edges += [(1000 + i, 1001 + i) for i in range(40)]  # a long chain
    edges += [(5000, 5000)]  # a self-loop only: not a node of any group
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_investment_groups_match_union_find(spark, sf_dir):
    reg = Registry(spark, sf_dir)
    inv = prepare_rows(reg.raw(OUTBOUND_INVESTMENTS.name), OUTBOUND_INVESTMENTS, reg.master_ids)
    edges = [(r.u, r.v) for r in investment_edges(inv, reg.clean_master).collect()]
    expected = union_find(edges)
    got = investment_groups(inv, reg.clean_master).collect()
    assert {r.chanle_id: r.group_id for r in got} == expected
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert all(r.group_size == sizes[r.group_id] >= 2 for r in got)
    assert len({r.chanle_id for r in got}) == len(got)


def test_a_large_star_and_a_long_chain(spark):
    edges = [(0, i) for i in range(1, 3000)] + [(10_000 + i, 10_001 + i) for i in range(150)] + [(20_001, 20_000), (20_002, 20_000)]
    df = spark.createDataFrame(edges, "u bigint, v bigint").repartition(6)
    assert {r.node: r.component for r in connected_components(df).collect()} == union_find(edges)


def test_exposure_equals_a_breadth_first_search(spark, tmp_path):
    rng = random.Random(11)
    links = {(rng.randrange(60), rng.randrange(60)) for _ in range(70)} | {(100 + i, 101 + i) for i in range(12)} | {(5, 5)}
    debtors = {3, 9, 14, 112}
    nodes = sorted({x for e in links for x in e} | debtors | {500})
    near = {n: (0, n) if n in debtors else None for n in nodes}
    for step in range(1, len(nodes)):
        found = {}
        for u, v in links:
            if near[u] is None and near[v] is not None and near[v][0] == step - 1:
                found[u] = min(found.get(u, near[v][1]), near[v][1])
        near.update({u: (step, d) for u, d in found.items()})
    companies = spark.createDataFrame([(n, f"c{n}") for n in nodes], "chanle_id bigint, company_name string")
    edges = spark.createDataFrame(sorted(links) * 2, "u bigint, v bigint")
    owing = spark.createDataFrame([(d,) for d in debtors], "chanle_id bigint")
    got = debt_exposure(companies, edges, owing, str(tmp_path / "a")).collect()
    assert {r.chanle_id: None if r.steps is None else (r.steps, r.nearest_debtor_id) for r in got} == near
    assert all(r.n_debtor_investees == len({v for u, v in links if u == r.chanle_id and v != u and v in debtors}) for r in got)
    nobody = debt_exposure(companies, edges, owing.limit(0), str(tmp_path / "b"))
    assert nobody.where("steps IS NOT NULL OR n_debtor_investees <> 0").isEmpty() and nobody.count() == len(nodes)


def test_identities_join_shared_ids_and_names(spark):
    master = [(1, "a", "2016-01-01"), (1, "b", "2017-01-01"), (2, "b", "2016-05-05"), (3, "　", "2016-01-01"), (4, "-", None),
              (4, "company_name", "2018-01-01"), (None, "a", "2018-01-01"), (6, "f", None), (6, "e", "20160101")]
    contact = [(2, "c", "2018-01-01"), (5, "c", None), (3, "暂无", None), (7, "a ", None), (1, "b", None)]
    names = {REGISTRY: "gather_time", CONTACT: "company_gather_time"}
    tables = {
        spec: spark.createDataFrame(rows, f"chanle_id bigint, company_name string, {names[spec]} string")
        for spec, rows in ((REGISTRY, master), (CONTACT, contact))}
    assert {tuple(r) for r in company_identities(tables).collect()} == {
        (1, "a", 1, "b"), (1, "b", 1, "b"), (2, "b", 1, "b"), (2, "c", 1, "b"), (5, "c", 1, "b"), (3, None, 3, None),
        (4, None, 4, None), (6, "f", 6, "e"), (6, "e", 6, "e"), (7, "a ", 7, None)}
