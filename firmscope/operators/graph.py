"""Company investment graph: connected groups and per-company link counts.

Connected components use the alternating large-star / small-star rounds of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014): every round is a few joins and aggregations over the edge list, the number
of rounds grows with the logarithm of the graph size rather than its diameter, and no step gathers a
neighbourhood into one row. Each round's edges are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.operators.skew import join_values
from firmscope.specs import ID, NAME


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct ``(u, v)`` with ``u < v``; self-loops dropped."""
    return (
        edges.where(F.col("u") != F.col("v"))
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("_n"))
    moved = join_values(both.where(F.col("v") > F.col("u")), mins, ["u"], "_n", 2 * n_edges)
    return _canonical(moved.select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))  # key by the larger endpoint
    mins = down.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("_n"))
    moved = join_values(down, mins, ["u"], "_n", n_edges).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(moved.unionByName(mins.select("u", F.col("m").alias("v"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node on an edge: ``(node, component)`` with the component's smallest node id.

    ``edges`` has columns ``u`` and ``v``. Rounds repeat until one round leaves the edge set unchanged. The edges of a node
    that holds a large share of them are never gathered: ``join_values`` leaves them where they are.
    """
    current = _canonical(edges).checkpoint(eager=True)
    n, unchanged = current.count(), False
    while not unchanged:
        large = _large_star(current, n).checkpoint(eager=True)
        nxt = _small_star(large, n).checkpoint(eager=True)
        n_next = nxt.count()
        unchanged = n_next == n and nxt.join(current, ["u", "v"], "left_anti").isEmpty()
        current, n = nxt, n_next
    # At convergence every component is a star around its smallest node.
    leaves = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
    roots = current.select(F.col("u").alias("node"), F.col("u").alias("component"))
    return leaves.unionByName(roots.distinct())


def investment_edges(investments: DataFrame, companies: DataFrame) -> DataFrame:
    """Edges from an investing company's id to the company whose name equals the investee name exactly."""
    targets = companies.select(F.col(NAME).alias("investment_company_name"), F.col(ID).alias("_target"))
    links = investments.select(ID, "investment_company_name").where(F.col("investment_company_name").isNotNull())
    return links.distinct().join(targets, "investment_company_name").select(
        F.col(ID).alias("u"), F.col("_target").alias("v")
    )


def investment_groups(investments: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies in connected groups of two or more, with the group's smallest id and its size."""
    comp = connected_components(investment_edges(investments, companies)).checkpoint(eager=True)
    size = F.count(F.lit(1))
    sizes = comp.groupBy("component").agg(size.alias("group_size"), size.alias("_n"))
    out = join_values(comp, sizes, ["component"], "_n", comp.count())
    out = out.join(companies.select(ID, NAME), F.col("node") == F.col(ID))
    return out.select(ID, NAME, F.col("component").alias("group_id"), "group_size")


def debt_exposure(companies: DataFrame, links: DataFrame, debtors: DataFrame, path: str) -> DataFrame:
    """Per company, the length of the shortest path of investments from it to a debtor (0 for a debtor itself, null
    without a path), the smallest id among the debtors at that distance, and how many debtors it invests in directly.

    ``links`` go from investor ``u`` to investee ``v``. The search runs backwards from all debtors at once; each step
    writes the companies that it reaches under ``path`` and drops their links, so every link is followed once.
    """
    links = links.where("u <> v").distinct().checkpoint(eager=True)
    direct = links.join(debtors.select(F.col(ID).alias("v")), "v").groupBy(F.col("u").alias(ID)).agg(
        F.count(F.lit(1)).alias("n_debtor_investees"))
    spark, step = companies.sparkSession, 0
    reached = debtors.select(ID, F.col(ID).alias("nearest_debtor_id"))
    while True:
        reached.write.parquet(f"{path}/steps={step}")
        reached = spark.read.parquet(f"{path}/steps={step}")
        if reached.isEmpty():
            break
        links = links.join(reached.select(F.col(ID).alias("u")), "u", "left_anti").checkpoint(eager=True)
        reached = links.join(reached.withColumnRenamed(ID, "v"), "v").groupBy(F.col("u").alias(ID)).agg(
            F.min("nearest_debtor_id").alias("nearest_debtor_id"))
        step += 1
    steps = spark.read.schema(f"{ID} bigint, nearest_debtor_id bigint, steps int").parquet(path)
    return companies.join(steps, ID, "left").join(direct, ID, "left").select(
        *companies.columns, "steps", "nearest_debtor_id",
        F.coalesce("n_debtor_investees", F.lit(0).cast("bigint")).alias("n_debtor_investees"))


def investee_links(investments: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company: distinct investees, those that are companies, and distinct other companies investing in it."""
    names = companies.select(F.col(NAME).alias("investment_company_name"), F.col(ID).alias("_target"))
    pairs = investments.select(ID, "investment_company_name").where(
        F.col("investment_company_name").isNotNull()).distinct()
    tagged = pairs.join(names, "investment_company_name", "left")
    outgoing = tagged.groupBy(ID).agg(
        F.count(F.lit(1)).alias("n_investees"),
        F.count("_target").alias("n_known_investees"),
    )
    incoming = (
        tagged.where(F.col("_target").isNotNull() & (F.col("_target") != F.col(ID)))
        .select(F.col("_target").alias(ID), F.col(ID).alias("_investor"))
        .distinct()
        .groupBy(ID)
        .agg(F.count(F.lit(1)).alias("n_investors"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        companies.select(ID, NAME)
        .join(outgoing, ID, "left")
        .join(incoming, ID, "left")
        .select(
            ID,
            NAME,
            F.coalesce("n_investees", zero).alias("n_investees"),
            F.coalesce("n_known_investees", zero).alias("n_known_investees"),
            F.coalesce("n_investors", zero).alias("n_investors"),
        )
    )
