"""Folding satellites onto the cleaned master: one wide raw row per company.

Attribute satellites are cleaned to one row per id and left-joined by id. Event satellites are reduced per
company name to a row count and the newest row (a single partial aggregation, so a name holding a large share of
the events is pre-reduced on every partition), which then attaches to the company whose id the newest row
carries. Only rows with ids of the cleaned master take part: rows are reduced per name and id before the semi-join with
those ids, so no raw row is shuffled by id alone. That reduction does not depend on the master: ``reduce_satellites`` can be
stored once and folded onto many batches of companies with ``fold_satellites``.

Satellites can also attach by name (``by=NAME``), for registries whose names are more reliable than their ids: then each
company gets the rows that carry its name, whatever id they have.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.operators.clean import (
    dedup_name_then_id,
    newest_per_key,
    normalize_missing,
    prepare_rows,
    recency_key,
    restrict_to_ids,
    tie_order,
)
from firmscope.specs import ATTRIBUTES, EVENTS, ID, NAME, SourceSpec

EARLIER = "_earlier"  # whether a reduced row stands for the rows collected before a cut-off, or for the others


def _apart(rows: DataFrame, spec: SourceSpec, cutoff: str | None) -> tuple[DataFrame, list[str]]:
    """With a ``cutoff``, mark the rows collected before it; the columns by which rows are then reduced."""
    if cutoff is None:
        return rows, [NAME, ID]
    earlier = F.col(spec.time_column) < F.lit(cutoff).cast("timestamp_ntz")
    return rows.withColumn(EARLIER, F.coalesce(earlier, F.lit(False))), [NAME, ID, EARLIER]


def newest_attributes(raw: DataFrame, spec: SourceSpec, cutoff: str | None = None) -> DataFrame:
    """The newest row of an attribute satellite per company name and id (before and since ``cutoff``)."""
    rows, keys = _apart(prepare_rows(raw, spec), spec, cutoff)
    return newest_per_key(rows, keys, spec.time_column, tie_order(spec))


def _current_attributes(newest: DataFrame, spec: SourceSpec, master_ids: DataFrame, by: str) -> DataFrame:
    """From the rows of ``newest_attributes``: one row per id, among those whose id is in ``master_ids``."""
    current = dedup_name_then_id(restrict_to_ids(newest, master_ids), spec)
    return normalize_missing(current).select(by, *spec.own_columns)


def attribute_latest(raw: DataFrame, spec: SourceSpec, master_ids: DataFrame, by: str = ID) -> DataFrame:
    """One row per id of an attribute satellite restricted to ``master_ids``: its own columns keyed by id or name."""
    return _current_attributes(newest_attributes(raw, spec), spec, master_ids, by)


def event_rows(raw: DataFrame, spec: SourceSpec, master_ids: DataFrame | None) -> DataFrame:
    """Distinct event rows (steps 1-4, optionally restricted to ``master_ids``), null tokens made null."""
    return normalize_missing(prepare_rows(raw, spec, master_ids))


def event_totals(raw: DataFrame, spec: SourceSpec, cutoff: str | None = None) -> DataFrame:
    """Per company name and id (before and since ``cutoff``), the number of distinct event rows (``_n``) and the newest of
    them (``_order``)."""
    rows, keys = _apart(event_rows(raw, spec, None), spec, cutoff)
    order = F.struct(*recency_key(spec.time_column), *[F.col(c) for c in tie_order(spec)])
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_order"))


def event_summary(raw: DataFrame, spec: SourceSpec, master_ids: DataFrame, by: str = ID) -> DataFrame:
    """Per company name, the number of distinct event rows and the newest row, keyed by that row's id or by the name.

    Rows of several ids sharing a name pool their count on the id of the newest row. When the newest rows of
    several names carry the same id, that id keeps the newest of them, so ids stay unique.
    """
    return _pooled_events(event_totals(raw, spec), spec, master_ids, by)


def _pooled_events(totals: DataFrame, spec: SourceSpec, master_ids: DataFrame, by: str) -> DataFrame:
    per_name = restrict_to_ids(totals, master_ids).groupBy(NAME).agg(
        F.sum("_n").alias(spec.count_column), F.min("_order").alias("_order")
    )
    if by == NAME:
        return per_name.select(NAME, *[F.col(f"_order.{c}").alias(c) for c in spec.own_columns], spec.count_column)
    per_id = per_name.groupBy(F.col(f"_order.{ID}").alias(ID)).agg(
        F.min(F.struct("_order", spec.count_column)).alias("_w")
    )
    return per_id.select(
        ID,
        *[F.col(f"_w._order.{c}").alias(c) for c in spec.own_columns],
        F.col(f"_w.{spec.count_column}").alias(spec.count_column),
    )


def reduce_satellites(
    satellites: Mapping[str, DataFrame],
    attributes: tuple[SourceSpec, ...] = ATTRIBUTES,
    events: tuple[SourceSpec, ...] = EVENTS,
    cutoff: str | None = None,
) -> dict[str, DataFrame]:
    """Every raw satellite reduced to one row per company name and id, whatever companies it is folded onto later.

    With a ``cutoff`` (``yyyy-MM-dd HH:mm:ss``) the rows collected before it are reduced apart from the others and marked
    ``EARLIER``: these alone fold to the state of that time, all together to the present one.
    """
    return {s.name: newest_attributes(satellites[s.name], s, cutoff) for s in attributes} | {
        s.name: event_totals(satellites[s.name], s, cutoff) for s in events}


def assemble_entities(
    master: DataFrame,
    satellites: Mapping[str, DataFrame],
    attributes: tuple[SourceSpec, ...] = ATTRIBUTES,
    events: tuple[SourceSpec, ...] = EVENTS,
    by: str = ID,
    master_ids: DataFrame | None = None,
) -> DataFrame:
    """Fold the cleaned ``master`` and raw ``satellites`` (by table name) into one row per company."""
    return fold_satellites(master, reduce_satellites(satellites, attributes, events), attributes, events, by, master_ids)


def fold_satellites(
    master: DataFrame,
    reduced: Mapping[str, DataFrame],
    attributes: tuple[SourceSpec, ...] = ATTRIBUTES,
    events: tuple[SourceSpec, ...] = EVENTS,
    by: str = ID,
    master_ids: DataFrame | None = None,
) -> DataFrame:
    """Fold the cleaned ``master`` and the tables of ``reduce_satellites`` into one row per company.

    A company without satellite rows gets null columns and a count of 0; an empty satellite gives that for
    every company. All joins share the key ``by`` (the company's id or its name), so the master is shuffled at most once.
    ``master_ids`` names the ids whose satellite rows count, where ``master`` is only a part of the registry.
    """
    ids = master.select(ID) if master_ids is None else master_ids
    out = master
    for spec in attributes:
        out = out.join(_current_attributes(reduced[spec.name], spec, ids, by), on=by, how="left")
    for spec in events:
        out = out.join(_pooled_events(reduced[spec.name], spec, ids, by), on=by, how="left")
        out = out.withColumn(spec.count_column, F.coalesce(F.col(spec.count_column), F.lit(0).cast("bigint")))
    ordered = list(master.columns)
    for spec in attributes:
        ordered += list(spec.own_columns)
    for spec in events:
        ordered += [*spec.own_columns, spec.count_column]
    return out.select(*ordered)


def event_counts(raw: DataFrame, spec: SourceSpec, master_ids: DataFrame | None) -> DataFrame:
    """Distinct event rows per company name: ``(company_name, n)``."""
    per_key = event_rows(raw, spec, None).groupBy(NAME, ID).agg(F.count(F.lit(1)).alias("n"))
    if master_ids is not None:
        per_key = restrict_to_ids(per_key, master_ids)
    return per_key.groupBy(NAME).agg(F.sum("n").alias("n"))
