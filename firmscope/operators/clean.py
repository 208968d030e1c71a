"""Cleaning and deduplication of keyed company tables.

The cleaning steps, in order (``clean_table``):

1. ``drop_header_rows``: drop rows echoing the header (``company_name`` equal to its column name).
2. ``require_keys``: drop rows with a null id, or a name that is null, ``''`` or ``'暂无'``.
3. ``parse_time_column``: parse the collection time; unreadable values become null, rows stay.
4. ``distinct``: drop rows equal in every projected column (parsed time included).
5. ``dedup_name_then_id``: newest row per name, then newest survivor per id.
6. ``impute_time_mode``: fill null times with the most frequent surviving time.
7. ``normalize_missing``: make ``''`` and ``'暂无'`` cells null.

"Newest" is one total order: latest time first with nulls last, then the id, the name and the remaining columns
in table order, ascending with nulls first. Top-1 per key is a ``min`` over a struct of that order: it
aggregates partially before the shuffle, so a key holding a large share of the rows does not land whole on one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope import presets
from firmscope.functions import null_tokens, parse_timestamp
from firmscope.specs import ID, NAME, SourceSpec

EPOCH = "1970-01-01 00:00:00"


def drop_header_rows(df: DataFrame, name_col: str = NAME) -> DataFrame:
    """Drop rows whose name equals the column's own name, wherever they occur; null names stay."""
    return df.filter(~F.col(name_col).eqNullSafe(F.lit(presets.HEADER_ECHO_NAME)))


def key_problem(id_col: str = ID, name_col: str = NAME) -> Column:
    """Reason a row fails steps 1-2 (``header_echo`` or ``null_key``), or null for an accepted row."""
    name = F.col(name_col)
    return F.when(name.eqNullSafe(F.lit(presets.HEADER_ECHO_NAME)), F.lit("header_echo")).when(
        F.col(id_col).isNull() | name.isNull() | name.isin(list(presets.MISSING_TOKENS)), F.lit("null_key")
    )


def require_keys(df: DataFrame, id_col: str = ID, name_col: str = NAME) -> DataFrame:
    """Keep rows with a non-null id and a real name (exact test, no trimming)."""
    name = F.col(name_col)
    return df.filter(F.col(id_col).isNotNull() & name.isNotNull() & ~name.isin(list(presets.MISSING_TOKENS)))


def parse_time_column(df: DataFrame, time_col: str) -> DataFrame:
    """Replace the raw collection-time text with its parsed ``timestamp_ntz`` value."""
    return df.withColumn(time_col, parse_timestamp(F.col(time_col)))


def recency_key(time_col: str) -> list[Column]:
    """Leading sort fields for "newest first, nulls last" as ascending values."""
    t = F.col(time_col)
    return [t.isNull().alias("_t_null"), (-F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), t)).alias("_t_neg")]


def newest_per_key(df: DataFrame, key: str | Sequence[str], time_col: str, tie_cols: Sequence[str]) -> DataFrame:
    """One row per ``key`` (a column or several): latest time (nulls last), ties broken by ``tie_cols`` ascending, nulls first.

    ``tie_cols`` must, together with ``key`` and the time, cover every column, so the order is total. The result
    stays hash-partitioned on ``key``, so a following join or aggregation on it needs no new shuffle.
    """
    columns, keys = df.columns, [key] if isinstance(key, str) else list(key)
    ties = [c for c in tie_cols if c not in keys]
    payload = [c for c in columns if c not in ties and c not in (*keys, time_col)]
    order = F.struct(*recency_key(time_col), *[F.col(c) for c in ties], *[F.col(c) for c in payload],
                     F.col(time_col))
    best = df.groupBy(*keys).agg(F.min(order).alias("_best"))
    return best.select([F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns])


def tie_order(spec: SourceSpec) -> list[str]:
    """Id, then name, then the table's own columns in order."""
    return [ID, NAME, *spec.own_columns]


def latest_per_name(df: DataFrame, spec: SourceSpec) -> DataFrame:
    return newest_per_key(df, NAME, spec.time_column, tie_order(spec))


def dedup_name_then_id(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Newest row per name, then the newest survivor per id: not the same as a composite-key dedup."""
    return newest_per_key(latest_per_name(df, spec), ID, spec.time_column, tie_order(spec))


def time_mode(df: DataFrame, time_col: str) -> Column | None:
    """The most frequent non-null time (earliest on ties) as a literal, or None when every time is null.

    Frequencies are counted distributed; only the single winning value reaches the driver.
    """
    row = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(time_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(time_col).alias("t"))).alias("m"))
        .select(F.date_format("m.t", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"))
        .first()
    )
    if row is None or row["t"] is None:
        return None
    return F.lit(row["t"]).cast("timestamp_ntz")


def impute_time_mode(df: DataFrame, time_col: str) -> DataFrame:
    """Fill null times with ``time_mode``; they stay null if no time exists."""
    mode = time_mode(df, time_col)
    if mode is None:
        return df
    return df.withColumn(time_col, F.coalesce(F.col(time_col), mode))


def normalize_missing(df: DataFrame, tokens: Sequence[str] = presets.MISSING_TOKENS,
                      exclude: Sequence[str] = ()) -> DataFrame:
    """Whole-cell ``tokens`` become null in every string column (except ``exclude``); no trimming."""
    cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in exclude]
    return df.withColumns({c: null_tokens(F.col(c), tokens) for c in cols})


def prepare_rows(df: DataFrame, spec: SourceSpec, restrict_ids: DataFrame | None = None) -> DataFrame:
    """Steps 1-4: header echoes and bad keys dropped, time parsed, distinct, optional restriction to known ids."""
    out = require_keys(drop_header_rows(df.select(*spec.columns)))
    out = parse_time_column(out, spec.time_column).distinct()
    return out if restrict_ids is None else restrict_to_ids(out, restrict_ids)


def restrict_to_ids(df: DataFrame, ids: DataFrame, id_col: str = ID) -> DataFrame:
    """Keep rows whose id occurs in ``ids`` (a semi-join; the planner picks broadcast or shuffle by size)."""
    return df.join(ids.select(id_col), on=id_col, how="left_semi")


def clean_table(
    df: DataFrame,
    spec: SourceSpec,
    dedup: bool = True,
    fill_time: bool = True,
    restrict_ids: DataFrame | None = None,
) -> DataFrame:
    """Steps 1-7 on one keyed table (step 5 only with ``dedup``, step 6 only with ``fill_time``).

    With both ``dedup`` and ``restrict_ids``, rows are first reduced to the newest per name and id, so the rows of an id
    with a large share of the table do not meet in one task of the restricting join.

    When the time is filled, the pre-fill rows are checkpointed to the shared checkpoint folder, so the mode and
    the output share one computation and the lineage is cut.
    """
    if dedup and restrict_ids is not None:
        out = newest_per_key(prepare_rows(df, spec), (NAME, ID), spec.time_column, tie_order(spec))
        out = restrict_to_ids(out, restrict_ids)
    else:
        out = prepare_rows(df, spec, restrict_ids)
    if dedup:
        out = dedup_name_then_id(out, spec)
    if fill_time:
        out = out.checkpoint(eager=True)
        out = impute_time_mode(out, spec.time_column)
    return normalize_missing(out).select(*spec.columns)
