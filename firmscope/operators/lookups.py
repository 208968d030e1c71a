"""Code standards (industry, company type, district) prepared as coded lookups, and the joins that use them.

A prepared lookup holds one row per match key and an integer class numbering its labels 1..n in ascending
code-point order. The lookups are code standards of bounded size, so joins broadcast them, but only after their
size is checked (``checked_broadcast``); above the bound the planner's shuffle join is used instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmscope.functions import area_prefix, district_prefix, normalize_type_text, standard_type_text

# Largest lookup, in rows, that joins broadcast. Standards hold a few thousand rows.
BROADCAST_ROW_LIMIT = 200_000


def checked_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``row_limit`` rows, else ``df`` unchanged for a shuffle join."""
    n = df.limit(row_limit + 1).count()
    return F.broadcast(df) if n <= row_limit else df


def is_bounded(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``row_limit`` rows (reads at most ``row_limit + 1`` of them)."""
    return df.limit(row_limit + 1).count() <= row_limit


def encode_category(df: DataFrame, label_col: str, class_col: str, bounded: bool = False) -> DataFrame:
    """Add ``class_col`` numbering the distinct non-null ``label_col`` values 1..n in ascending order.

    For a table known to be small (``bounded``) the rank is one window over its rows. Otherwise only the distinct
    labels are ranked and joined back, so no step gathers the whole table into one task. Null labels get null.
    """
    label = F.col(label_col)
    if bounded:
        rank = F.dense_rank().over(Window.orderBy(label.asc_nulls_last()))
        return df.withColumn(class_col, F.when(label.isNotNull(), rank).cast("int"))
    labels = df.where(label.isNotNull()).select(label_col).distinct()
    coded = labels.withColumn(class_col, F.dense_rank().over(Window.orderBy(label)).cast("int"))
    return df.join(checked_broadcast(coded), on=label_col, how="left").select(*df.columns, class_col)


def _first_by(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key`` (null is its own key): the row smallest in ``order``."""
    cols = [c for c in df.columns]
    best = df.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*order, *[F.col(c) for c in cols])).alias("_b"))
    return best.select([F.col(f"_b.{c}").alias(c) for c in cols])


def coded_industry_lookup(economic_category: DataFrame) -> DataFrame:
    """One row per category name: smallest code (nulls last), then smallest main category (nulls last)."""
    kept = _first_by(
        economic_category,
        "category_name",
        [
            F.col("category_code").isNull().alias("_c0"),
            F.col("category_code").alias("_c1"),
            F.col("main_category").isNull().alias("_c2"),
            F.col("main_category").alias("_c3"),
        ],
    )
    return encode_category(kept, "main_category", "category_class", is_bounded(economic_category)).select(
        "category_code", "category_name", "main_category", "category_class"
    )


def coded_company_type_lookup(company_type_standard: DataFrame) -> DataFrame:
    """One row per full-width-normalised type name, keeping the smallest main type (nulls last)."""
    normalised = company_type_standard.withColumn("company_type_name", standard_type_text(F.col("company_type_name")))
    kept = _first_by(
        normalised,
        "company_type_name",
        [F.col("company_main_type_name").isNull().alias("_c0"), F.col("company_main_type_name").alias("_c1")],
    )
    return encode_category(kept, "company_main_type_name", "type_class", is_bounded(company_type_standard)).select(
        "company_type_name", "company_main_type_name", "type_class"
    )


def coded_district_lookup(district_codes: DataFrame) -> DataFrame:
    """District standard keyed by four-character prefix of six-character symbols.

    Repeated and all-null rows are dropped, names are numbered over all remaining rows, then each prefix keeps
    its smallest symbol (smaller name on ties, nulls last), which is the prefecture row when one is listed.
    """
    rows = district_codes.distinct().where(F.col("district_symbol").isNotNull() | F.col("district_name").isNotNull())
    coded = encode_category(rows, "district_name", "district_class", is_bounded(district_codes)).withColumn(
        "prefix", district_prefix(F.col("district_symbol"))
    )
    kept = _first_by(
        coded.where(F.col("prefix").isNotNull()),
        "prefix",
        [
            F.col("district_symbol").alias("_c0"),
            F.col("district_name").isNull().alias("_c1"),
            F.col("district_name").alias("_c2"),
        ],
    )
    return kept.select("prefix", "district_symbol", "district_name", "district_class")


def lookup_industry_class(companies: DataFrame, industry_lookup: DataFrame) -> DataFrame:
    """Add ``category_class`` by exact match of ``company_industry`` with a category name."""
    dim = industry_lookup.select(F.col("category_name").alias("_industry"), "category_class")
    return companies.join(
        checked_broadcast(dim), F.col("company_industry") == F.col("_industry"), "left"
    ).drop("_industry")


def valid_area_prefix(code: Column) -> Column:
    """The four-character prefix of an area code, or null for a short code or one with leading white space."""
    p = area_prefix(code)
    return F.when((F.length(p) == 4) & ~code.rlike("^[\\s　]"), p)


def lookup_district_class(companies: DataFrame, district_lookup: DataFrame) -> DataFrame:
    """Add ``district_class`` of the lookup row whose prefix equals the area code's prefix."""
    dim = district_lookup.select(F.col("prefix").alias("_prefix"), "district_class")
    return companies.join(
        checked_broadcast(dim), valid_area_prefix(F.col("company_area_code")) == F.col("_prefix"), "left"
    ).drop("_prefix")


def lookup_type_class(companies: DataFrame, type_lookup: DataFrame) -> DataFrame:
    """Add ``type_class`` by exact match of the normalised company type with a standard type name."""
    dim = type_lookup.select(F.col("company_type_name").alias("_type"), "type_class")
    return companies.join(
        checked_broadcast(dim), normalize_type_text(F.col("company_type")) == F.col("_type"), "left"
    ).drop("_type")


def prefix_district_names(district_codes: DataFrame) -> DataFrame:
    """Per four-digit prefix, the name of the smallest symbol starting with it (smaller name on ties)."""
    rows = district_codes.where(F.col("district_symbol").isNotNull() & F.col("district_name").isNotNull())
    rows = rows.withColumn("prefix", F.substring("district_symbol", 1, 4)).where(F.col("prefix").rlike("^[0-9]{4}$"))
    best = rows.groupBy("prefix").agg(F.min(F.struct("district_symbol", "district_name")).alias("_b"))
    return best.select("prefix", F.col("_b.district_name").alias("district_name"))


def lookup_prefix_district_name(codes: DataFrame, district_codes: DataFrame, code_col: str = "company_area_code"):
    """Add ``area_prefix`` and, for a prefix of exactly four ASCII digits, the matching ``district_name``."""
    dim = prefix_district_names(district_codes).withColumnRenamed("prefix", "_prefix")
    with_prefix = codes.withColumn("area_prefix", area_prefix(F.col(code_col)))
    return with_prefix.join(
        checked_broadcast(dim),
        F.col("area_prefix").rlike("^[0-9]{4}$") & (F.col("area_prefix") == F.col("_prefix")),
        "left",
    ).drop("_prefix")
