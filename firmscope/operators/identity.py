"""Company identities: ids and names that belong together through shared ids and shared names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope import presets
from firmscope.functions import parse_timestamp
from firmscope.operators.clean import drop_header_rows, recency_key
from firmscope.operators.graph import connected_components
from firmscope.specs import ID, NAME, REGISTRY, SourceSpec


def usable_name(name: str = NAME):
    """The name, or null where it is only white space or a placeholder."""
    blank = F.col(name).rlike("^[\\s\\u3000]*$") | F.col(name).isin(list(presets.ALL_NULL_TOKENS))
    return F.when(~blank, F.col(name))


def company_identities(tables: Mapping[SourceSpec, DataFrame]) -> DataFrame:
    """Distinct pairs of id and name with the company's key (its smallest id) and its current name.

    Rows of one id belong together, and so do rows of one usable name, through any chain of such matches. The current
    name is that of the newest master row with a name. Missing names link nothing.
    """
    rows = None
    for spec, raw in tables.items():
        part = drop_header_rows(raw).where(F.col(ID).isNotNull()).select(ID, usable_name().alias(NAME)).distinct()
        rows = part if rows is None else rows.unionByName(part)
    pairs = rows.distinct().checkpoint(eager=True)
    # Each name links its ids to the smallest of them: as many links as pairs, however common the name.
    named = pairs.where(F.col(NAME).isNotNull())
    smallest = named.groupBy(NAME).agg(F.min(ID).alias("v"))
    links = named.join(smallest, NAME).select(F.col(ID).alias("u"), "v").where("u <> v")
    keys = connected_components(links).select(F.col("node").alias(ID), F.col("component").alias("company_key"))
    keyed = pairs.join(keys, ID, "left").withColumn("company_key", F.coalesce("company_key", ID))

    time = REGISTRY.time_column
    master = drop_header_rows(tables[REGISTRY]).where(F.col(ID).isNotNull())
    master = master.withColumns({NAME: usable_name(), time: parse_timestamp(F.col(time))}).where(F.col(NAME).isNotNull())
    order = F.struct(*recency_key(time), ID, NAME)
    newest = master.groupBy(ID).agg(F.min(order).alias("_newest")).join(keys, ID, "left")
    current = newest.groupBy(F.coalesce("company_key", ID).alias("company_key")).agg(F.min("_newest").alias("_newest"))
    current = current.select("company_key", F.col(f"_newest.{NAME}").alias("current_name"))
    return keyed.join(current, "company_key", "left").select(ID, NAME, "company_key", "current_name")
