"""Named queries over one folder of registry tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write (landed tables, quarantine, models, scores) put their files in a fresh folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope import presets
from firmscope.functions import (
    area_prefix as area_prefix_of,
    band_capital,
    classify_company_type as classify_type,
    code_annual_report as code_annual,
    code_credit_level as code_credit,
    code_customs_grade as code_grade,
    code_customs_status as code_status,
    code_debt_performance as code_perform,
    code_debtor_type as code_debtor,
    code_operating_state as code_state,
    normalize_type_text,
    parse_timestamp,
    repair_date,
)
from firmscope.operators import lookups
from firmscope.operators.clean import (
    clean_table,
    dedup_name_then_id as dedup_cascade,
    drop_header_rows,
    key_problem,
    latest_per_name,
    newest_per_key,
    normalize_missing,
    parse_time_column,
    prepare_rows,
    require_keys,
    restrict_to_ids,
    tie_order,
)
from firmscope.operators.enrich import attribute_latest, event_counts, event_summary
from firmscope.operators.features import exist_days, presence_flags
from firmscope.operators.graph import debt_exposure, investment_edges
from firmscope.operators.graph import investee_links as investee_link_counts
from firmscope.operators.graph import investment_groups as investment_group_rows
from firmscope.operators.history import registry_history
from firmscope.operators.identity import company_identities
from firmscope.operators.labels import parse_labels, rejected_labels
from firmscope.operators.profile import (
    duplicate_names,
    quality_profile,
    rejected_rows,
    unparseable_profile,
    version_history,
)
from firmscope.operators.ranking import in_order, totals_before
from firmscope.plans.jobs import Registry
from firmscope.session import scratch_path
from firmscope.sources.registry import land_sources, read_source
from firmscope.specs import (
    COMPANY_TABLES,
    CONTACT,
    CUSTOMS_CREDIT,
    CUSTOMS_RATING,
    EVENTS,
    EXECUTE_PERSONS,
    ID,
    MASTER_TIME,
    NAME,
    OUTBOUND_INVESTMENTS,
    REGISTRY,
    SATELLITES,
    BUSINESS_CHANGES,
)

MASTER_ROW_CAP = 1_000_000


def _registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(spark, data_dir)


def _master_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registry(spark, data_dir).raw(REGISTRY.name)


def _keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_keys(drop_header_rows(_master_raw(spark, data_dir)))


def _distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_time_column(_keyed_rows(spark, data_dir), MASTER_TIME).distinct()


def _distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


# ---------------------------------------------------------------- scans, counts and raw projections


def master_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw master rows before cleaning (header echoes, copies and bad keys included)."""
    return _master_raw(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))


def limit_master_rows(spark: SparkSession, data_dir: str, cap: int = MASTER_ROW_CAP) -> DataFrame:
    """At most ``cap`` raw master rows (one million by default), unordered.

    Whole files are taken in path order, and only the last one is cut, so the capped rows are still read by many tasks.
    """
    rows = _master_raw(spark, data_dir)
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    sizes = in_order(rows.groupBy(file.alias("file")).agg(F.count(F.lit(1)).alias("n")), [F.col("file")])
    taken = totals_before(sizes, [F.col("file")], {"n_before": F.col("n")}).where(F.col("n_before") < cap)
    last = taken.agg(F.max(F.struct("file", "n_before")).alias("m")).first()["m"]
    if last is None:
        return rows.limit(0)
    return rows.where((file < last["file"]) | ((file == last["file"]) & (row < cap - last["n_before"])))


def ingest_registry_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every source against its declared schema and land it as a table; rows and columns per table."""
    return land_sources(spark, data_dir, scratch_path(spark, "landed"))


# ---------------------------------------------------------------- cleaning steps


def drop_header_echoes(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_header_rows(_master_raw(spark, data_dir))


def require_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed_rows(spark, data_dir)


def parse_gather_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_values(_master_raw(spark, data_dir), MASTER_TIME).withColumn(
        "gather_time_parsed", parse_timestamp(F.col(MASTER_TIME))
    )


def distinct_projected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_rows(spark, data_dir)


def normalize_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_missing(_master_raw(spark, data_dir), presets.ALL_NULL_TOKENS)


def sort_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parse_time_column(_keyed_rows(spark, data_dir), MASTER_TIME)
    # The hash spreads rows of one time, and rows without a time, over several range partitions.
    return rows.orderBy(F.col(MASTER_TIME).desc_nulls_last(), F.xxhash64(ID, NAME))


def latest_record_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_name(_distinct_rows(spark, data_dir), REGISTRY)


def dedup_name_then_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_cascade(_distinct_rows(spark, data_dir), REGISTRY)


def impute_gather_time_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection time used to fill missing times (mode after dedup) and how many rows receive it."""
    counts = dedup_name_then_id(spark, data_dir).groupBy(MASTER_TIME).agg(F.count(F.lit(1)).alias("n"))
    t = F.col(MASTER_TIME)
    best = F.min(F.when(t.isNotNull(), F.struct((-F.col("n")).alias("neg_n"), t.alias("t"))))
    return counts.agg(
        best.getField("t").alias("imputed_time"),
        F.coalesce(F.sum(F.when(t.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_filled"),
    )


def clean_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registry(spark, data_dir).clean_master


def clean_contact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(_registry(spark, data_dir).raw(CONTACT.name), CONTACT)


def clean_customs_rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(_registry(spark, data_dir).raw(CUSTOMS_RATING.name), CUSTOMS_RATING)


def clean_customs_credit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(_registry(spark, data_dir).raw(CUSTOMS_CREDIT.name), CUSTOMS_CREDIT)


def clean_execute_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(_registry(spark, data_dir).raw(EXECUTE_PERSONS.name), EXECUTE_PERSONS, dedup=False)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- value coders (one row per distinct value)


def repair_registration_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    c = "company_registration_time"
    return _distinct_values(_master_raw(spark, data_dir), c).withColumn("registration_time", repair_date(F.col(c)))


def normalize_company_type_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_values(_master_raw(spark, data_dir), "company_type").withColumn(
        "company_type_normalized", normalize_type_text(F.col("company_type"))
    )


def classify_company_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_values(_master_raw(spark, data_dir), "company_type").withColumn(
        "main_type", classify_type(F.col("company_type"))
    )


def area_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_values(_master_raw(spark, data_dir), "company_area_code").withColumn(
        "area_prefix", area_prefix_of(F.col("company_area_code"))
    )


def band_registered_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_values(_master_raw(spark, data_dir), "company_regis_capital").withColumn(
        "company_regis_capital_class", band_capital(F.col("company_regis_capital"))
    )


def code_operating_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_values(_master_raw(spark, data_dir), "company_operat_state").withColumn(
        "state_code", code_state(F.col("company_operat_state"))
    )


def _coded_values(spark, data_dir, table, col, out, coder) -> DataFrame:
    raw = _registry(spark, data_dir).raw(table)
    return _distinct_values(raw, col).withColumn(out, coder(F.col(col)))


def code_debtor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _coded_values(spark, data_dir, EXECUTE_PERSONS.name, "execute_type", "execute_type_code", code_debtor)


def code_debt_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _coded_values(
        spark, data_dir, EXECUTE_PERSONS.name, "execute_perform", "execute_perform_code", code_perform
    )


def code_annual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _coded_values(
        spark, data_dir, CUSTOMS_CREDIT.name, "company_annual_report", "annual_report_code", code_annual
    )


def code_customs_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _coded_values(spark, data_dir, CUSTOMS_CREDIT.name, "company_cancellate_no", "cancellate_code", code_status)


def code_credit_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return _coded_values(spark, data_dir, CUSTOMS_CREDIT.name, "company_credit_level", "credit_level_code", code_credit)


def code_customs_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return _coded_values(spark, data_dir, CUSTOMS_RATING.name, "business_level", "business_level_code", code_grade)


# ---------------------------------------------------------------- lookups


def coded_industry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registry(spark, data_dir).industry_lookup


def coded_company_type_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registry(spark, data_dir).type_lookup


def coded_district_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registry(spark, data_dir).district_lookup


def load_standards(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The coded lookups of the three standards in ``csv_dir``, one row per standard and value to match."""
    industry, types, districts = (
        read_source(spark, csv_dir, name, "csv") for name in ("economic_category", "company_type_standard", "district_codes"))
    parts = [
        ("economic_category", lookups.coded_industry_lookup(industry), "category_name", "main_category", "category_class"),
        ("company_type_standard", lookups.coded_company_type_lookup(types), "company_type_name", "company_main_type_name",
         "type_class"),
        ("district_codes", lookups.coded_district_lookup(districts), "prefix", "district_name", "district_class"),
    ]
    return _union([
        df.select(F.lit(name).alias("standard"), F.col(value).alias("match_value"), F.col(label).alias("label"),
                  F.col(code).alias("class"))
        for name, df, value, label, code in parts
    ])


def lookup_industry_class(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    companies = reg.clean_master.select(ID, NAME, "company_industry")
    return lookups.lookup_industry_class(companies, reg.industry_lookup).select(
        ID, NAME, "company_industry", "category_class"
    )


def lookup_district_class(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    companies = reg.clean_master.select(ID, NAME, "company_area_code")
    return lookups.lookup_district_class(companies, reg.district_lookup).select(
        ID, NAME, area_prefix_of(F.col("company_area_code")).alias("area_prefix"), "district_class"
    )


def lookup_type_class(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    companies = reg.clean_master.select(ID, NAME, "company_type")
    return lookups.lookup_type_class(companies, reg.type_lookup).select(
        ID, NAME, normalize_type_text(F.col("company_type")).alias("company_type_normalized"), "type_class"
    )


def lookup_prefix_district_name(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    codes = _distinct_values(reg.raw(REGISTRY.name), "company_area_code")
    return lookups.lookup_prefix_district_name(codes, reg.raw("district_codes")).select(
        "company_area_code", "area_prefix", "district_name"
    )


# ---------------------------------------------------------------- enrichment, features


def restrict_satellites_to_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per satellite: raw rows whose id is a cleaned master id (kept) and all other rows (dropped)."""
    reg = _registry(spark, data_dir)
    ids = reg.master_ids.withColumn("_known", F.lit(True))
    parts = []
    for spec in SATELLITES:
        per_id = reg.raw(spec.name).groupBy(ID).agg(F.count(F.lit(1)).alias("n"))
        tagged = per_id.join(ids, ID, "left")
        zero = F.lit(0).cast("bigint")
        parts.append(
            tagged.agg(
                F.lit(spec.name).alias("table_name"),
                F.coalesce(F.sum(F.when(F.col("_known"), F.col("n"))), zero).alias("n_kept"),
                F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), zero).alias("n_dropped"),
            )
        )
    return _union(parts)


def event_counts_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    return _union(
        [
            event_counts(reg.raw(s.name), s, reg.master_ids).select(
                F.lit(s.source_label).alias("source"), NAME, "n"
            )
            for s in EVENTS
        ]
    )


def enrich_contact_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    contact = attribute_latest(reg.raw(CONTACT.name), CONTACT, reg.master_ids)
    return reg.clean_master.select(ID, NAME).join(contact, ID, "left")


def enrich_execute_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    summary = event_summary(reg.raw(EXECUTE_PERSONS.name), EXECUTE_PERSONS, reg.master_ids)
    joined = reg.clean_master.select(ID, NAME).join(summary, ID, "left")
    return joined.select(
        ID,
        NAME,
        F.coalesce(F.col("execute_persons_num"), F.lit(0).cast("bigint")).alias("execute_persons_num"),
        code_debtor(F.col("execute_type")).alias("execute_type"),
        code_perform(F.col("execute_perform")).alias("execute_perform"),
    )


def contact_presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence_flags(enrich_contact_latest(spark, data_dir)).select(
        ID, NAME, "is_email", "is_telephone", "is_web_site"
    )


def company_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registry(spark, data_dir).clean_master.select(ID, NAME, exist_days().alias("exist_days"))


def assemble_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registry(spark, data_dir).profiles


def assemble_profiles_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles for registries whose names are more reliable than their ids: satellites attach by exact name."""
    return _registry(spark, data_dir).profiles_by_name


def corrected_preset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table under the corrected rules for capital, operating state and annual report."""
    return _registry(spark, data_dir).features_under("corrected")


def build_registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per period in which a company's name and attributes stayed as they were."""
    return registry_history(_master_raw(spark, data_dir))


def map_company_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id and name of the company tables with the company it belongs to."""
    reg = _registry(spark, data_dir)
    return company_identities({s: reg.raw(s.name) for s in COMPANY_TABLES})


def trace_debt_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few investment steps lead from each company to one with court-enforced debts."""
    reg = _registry(spark, data_dir)
    debts = event_summary(reg.raw(EXECUTE_PERSONS.name), EXECUTE_PERSONS, reg.master_ids)
    links = investment_edges(_investments(reg), reg.clean_master)
    return debt_exposure(reg.clean_master.select(ID, NAME), links, debts.select(ID), scratch_path(spark, "exposure"))


def build_company_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registry(spark, data_dir).features


# ---------------------------------------------------------------- reports


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    return _union([quality_profile(reg.raw(s.name), s) for s in COMPANY_TABLES])


def unparseable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    return _union([unparseable_profile(reg.raw(s.name), s) for s in COMPANY_TABLES])


def duplicate_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_names(_keyed_rows(spark, data_dir))


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_history(_distinct_rows(spark, data_dir), MASTER_TIME)


def _stage_rows(table: str, counts: DataFrame) -> DataFrame:
    """One aggregate row whose columns are stage counts, as ``(table_name, stage, n_rows)`` rows."""
    pairs = [F.struct(F.lit(c).alias("stage"), F.col(c).cast("bigint").alias("n_rows")) for c in counts.columns]
    return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*pairs)))


def _totals(df: DataFrame, **columns: str) -> DataFrame:
    """The sum of each named column over all rows, 0 without rows."""
    return df.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in columns.items()])


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept after each cleaning stage per table, and how many collection times were filled.

    Every count is a lazy aggregation and all of them are unioned, so one action computes the whole audit and
    the scans and shuffles of the tables run side by side.
    """
    reg = _registry(spark, data_dir)
    parts: list[DataFrame] = []
    for spec in COMPANY_TABLES:
        raw = reg.raw(spec.name).select(*spec.columns)
        problem = F.col("_p")
        parts.append(_stage_rows(spec.name, raw.withColumn("_p", key_problem()).agg(
            F.count(F.lit(1)).alias("raw"),
            F.count(F.when(~problem.eqNullSafe("header_echo"), 1)).alias("header_dropped"),
            F.count(F.when(problem.isNull(), 1)).alias("keys_required"),
        )))
        # Equal rows are counted first, and ids matched after, so that no id's raw rows meet in one task.
        rows = parse_time_column(require_keys(drop_header_rows(raw)), spec.time_column)
        counted = rows.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("n"))
        t, one = F.col(spec.time_column), F.lit(1)
        per_id = counted.groupBy(ID).agg(F.sum("n").alias("rows"), F.count(one).alias("distinct"), F.count(t).alias("timed"))
        if spec is not REGISTRY:
            per_id = restrict_to_ids(per_id, reg.master_ids)
            parts.append(_stage_rows(spec.name, _totals(per_id, restricted="rows")))
        parts.append(_stage_rows(spec.name, _totals(per_id, distinct="distinct")))
        if spec in EVENTS:
            n, timed = F.sum("distinct"), F.sum("timed")
            untimed = per_id.agg(F.when(timed > 0, n - timed).otherwise(0).alias("time_imputed"))
        else:
            survivors = counted.drop("n")
            if spec is not REGISTRY:
                survivors = restrict_to_ids(
                    newest_per_key(survivors, (NAME, ID), spec.time_column, tie_order(spec)), reg.master_ids)
            survivors = dedup_cascade(survivors, spec)
            parts.append(_stage_rows(spec.name, survivors.agg(F.count(one).alias("deduplicated"))))
            untimed = survivors.agg(F.when(F.count(t) > 0, F.count_if(t.isNull())).otherwise(0).alias("time_imputed"))
        parts.append(_stage_rows(spec.name, untimed))
    return _union(parts)


def business_changes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    rows = prepare_rows(reg.raw(BUSINESS_CHANGES.name), BUSINESS_CHANGES)
    month = F.trunc(repair_date(F.col("change_time")).cast("date"), "month")
    return rows.withColumn("month", month).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_changes"), F.count_distinct(F.col(NAME)).alias("n_companies")
    )


def feature_summary_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _registry(spark, data_dir).features
    return f.groupBy("category_class").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.avg("exist_days").alias("avg_exist_days"),
        F.avg("company_regis_capital_class").alias("avg_capital_class"),
        F.avg((F.col("execute_persons_num") > 0).cast("double")).alias("share_with_debts"),
        F.avg((F.col("company_operat_state") == 5).cast("double")).alias("share_operating"),
        F.sum("business_change_num").cast("bigint").alias("total_changes"),
    )


def approx_distinct_names_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct names per area prefix (HyperLogLog++, 1% relative standard deviation)."""
    rows = _keyed_rows(spark, data_dir)
    return rows.groupBy(area_prefix_of(F.col("company_area_code")).alias("area_prefix")).agg(
        F.approx_count_distinct(NAME, rsd=0.01).alias("approx_names")
    )


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_exist_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age quantiles of clean companies (rank error at most n/10000)."""
    ages = company_age_days(spark, data_dir)
    values = ages.agg(
        F.percentile_approx("exist_days", list(QUANTILES), 10000).alias("v")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return values.select(
        F.inline(F.arrays_zip(qs.alias("q"), F.coalesce(F.col("v"), F.array(*[F.lit(None).cast("bigint")] * len(QUANTILES))).alias("exist_days")))
    ).select(F.col("q").cast("double"), F.col("exist_days").cast("bigint"))


def _investments(reg: Registry) -> DataFrame:
    """Distinct pairs of investor id and investee name, reduced before the restriction to cleaned companies."""
    rows = require_keys(drop_header_rows(reg.raw(OUTBOUND_INVESTMENTS.name)))
    return restrict_to_ids(rows.select(ID, "investment_company_name").distinct(), reg.master_ids)


def investment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    return investment_group_rows(_investments(reg), reg.clean_master)


def investee_links(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    return investee_link_counts(_investments(reg), reg.clean_master)


# ---------------------------------------------------------------- labels


def parse_score_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_labels(_registry(spark, data_dir).raw("score_labels"))


# ---------------------------------------------------------------- streams over the registry folder


def satellite_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per satellite, how many cleaned companies it covers (a current attribute row, or at least one event).

    A coverage drop in one satellite between runs is the first sign of a broken extract, before any feature or
    score moves.
    """
    reg = _registry(spark, data_dir)
    n = reg.clean_master.count()
    parts = []
    for spec in SATELLITES:
        if spec.kind == "attribute":
            covered = attribute_latest(reg.raw(spec.name), spec, reg.master_ids)
        else:
            covered = restrict_to_ids(require_keys(drop_header_rows(reg.raw(spec.name))).select(ID).distinct(),
                                      reg.master_ids)
        parts.append(covered.agg(F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("n_covered")))
    return _union(parts).select(
        "table_name",
        "n_covered",
        F.lit(n).cast("bigint").alias("n_companies"),
        F.try_divide(F.col("n_covered").cast("double"), F.lit(float(n))).alias("share_covered"),
    )
