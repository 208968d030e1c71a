"""Data-quality and history reports over the registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope import presets
from firmscope.functions import capital_number, is_padded, parse_timestamp, repair_date
from firmscope.operators.clean import drop_header_rows, key_problem, require_keys
from firmscope.specs import ID, NAME, SourceSpec


def _unpivot(df: DataFrame, table: str, columns: list[str], metrics: list[str]) -> DataFrame:
    """One aggregate row with ``<column>__<metric>`` fields, turned into one row per column."""
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{m}").alias(m) for m in metrics])
            for c in columns
        ]
    )
    return df.select(F.lit(table).alias("table_name"), F.inline(rows))


def quality_profile(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Nulls, empty cells, placeholders and padded cells per column of one table, in one scan and one agg."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in spec.columns:
        col = F.col(c)
        text = c != ID
        aggs += [
            F.sum(col.isNull().cast("long")).alias(f"{c}__n_null"),
            (F.sum((col == "").cast("long")) if text else F.lit(0)).alias(f"{c}__n_empty"),
            (F.sum(col.isin(list(presets.REPORTED_PLACEHOLDERS)).cast("long")) if text else F.lit(0)).alias(
                f"{c}__n_placeholder"
            ),
            (F.sum(is_padded(col).cast("long")) if text else F.lit(0)).alias(f"{c}__n_padded"),
        ]
    one = df.agg(*aggs)
    metrics = ["n_null", "n_empty", "n_placeholder", "n_padded"]
    out = _unpivot(one.withColumns({f"{c}__n_rows": F.col("_n") for c in spec.columns}), spec.name,
                   list(spec.columns), ["n_rows", *metrics])
    return out.select(
        "table_name", "column_name", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m)
                                       for m in ["n_rows", *metrics]]
    )


def unparseable_profile(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Per checked column: non-null cells, cells the parsing rule cannot read, and the smallest failing text."""
    rows = require_keys(drop_header_rows(df))
    checks = {spec.time_column: parse_timestamp}
    if "company_registration_time" in spec.columns:
        checks["company_registration_time"] = repair_date
    if "change_time" in spec.columns:
        checks["change_time"] = repair_date
    if "company_regis_capital" in spec.columns:
        checks["company_regis_capital"] = capital_number
    aggs = []
    for c, rule in checks.items():
        failed = F.col(c).isNotNull() & rule(F.col(c)).isNull()
        aggs += [
            F.count(F.col(c)).alias(f"{c}__n_values"),
            F.sum(failed.cast("long")).alias(f"{c}__n_failed"),
            F.min(F.when(failed, F.col(c))).alias(f"{c}__example"),
        ]
    out = _unpivot(rows.agg(*aggs), spec.name, list(checks), ["n_values", "n_failed", "example"])
    return out.select(
        "table_name",
        "column_name",
        F.col("n_values").cast("bigint"),
        F.coalesce(F.col("n_failed"), F.lit(0)).cast("bigint").alias("n_failed"),
        "example",
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Rows that steps 1-2 reject, unchanged, with their ``reason``."""
    return df.withColumn("reason", key_problem()).where(F.col("reason").isNotNull())


def duplicate_names(rows: DataFrame) -> DataFrame:
    """Names carried by at least two distinct ids, with the ids ascending (distinct pairs first, then grouped)."""
    pairs = rows.select(NAME, ID).distinct()
    grouped = pairs.groupBy(NAME).agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list(ID)).alias("ids"))
    return grouped.where(F.col("n_ids") >= 2)


def version_history(rows: DataFrame, time_col: str) -> DataFrame:
    """Per id: distinct versions, distinct names, first and last collection time, and untimed versions."""
    t = F.col(time_col)
    return rows.groupBy(ID).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct(F.col(NAME)).alias("n_names"),
        F.min(t).alias("first_seen"),
        F.max(t).alias("last_seen"),
        F.sum(t.isNull().cast("long")).alias("n_untimed"),
    )
