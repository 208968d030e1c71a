"""From an assembled company profile to the numeric feature row of the scoring model.

Everything here is projection plus three broadcast lookup joins: no shuffle beyond those of the assembly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope import presets
from firmscope.functions import (
    age_days,
    band_capital,
    code_annual_report,
    code_credit_level,
    code_customs_grade,
    code_customs_status,
    code_debt_performance,
    code_debtor_type,
    code_operating_state,
    repair_date,
)
from firmscope.operators.clean import normalize_missing
from firmscope.operators.lookups import lookup_district_class, lookup_industry_class, lookup_type_class
from firmscope.specs import EVENTS, ID, MASTER_TIME, NAME

# Feature columns in model order.
FEATURES: tuple[str, ...] = (
    "company_operat_state",
    "business_level",
    "company_annual_report",
    "company_cancellate_no",
    "company_credit_level",
    "business_change_num",
    "senior_manager_num",
    "outbound_investment_num",
    "execute_type",
    "execute_perform",
    "execute_persons_num",
    "exist_days",
    "category_class",
    "district_class",
    "company_regis_capital_class",
    "type_class",
    "is_email",
    "is_telephone",
    "is_web_site",
)
COUNT_FEATURES = tuple(s.count_column for s in EVENTS)
CONTACT_FLAGS = (("company_email", "is_email"), ("company_telephone", "is_telephone"),
                 ("company_web_site_url", "is_web_site"))


def presence_flags(df: DataFrame) -> DataFrame:
    """1 when an email, telephone or website is on record after every null token is made null, else 0."""
    return df.withColumns(
        {
            flag: F.when(F.col(c).isNull() | F.col(c).isin(list(presets.ALL_NULL_TOKENS)), 0).otherwise(1).cast("int")
            for c, flag in CONTACT_FLAGS
        }
    )


def exist_days(registration_text: str = "company_registration_time", at: str = MASTER_TIME):
    """Company age in whole days between the repaired registration date and the collection time."""
    return age_days(repair_date(F.col(registration_text)), F.col(at))


def build_features(profiles: DataFrame, industry: DataFrame, types: DataFrame, districts: DataFrame,
                   preset: str = "observed") -> DataFrame:
    """One feature row per profile: coded states and grades, counts, age, lookup classes, band and flags.

    ``preset`` selects the rule tables (``observed`` or ``corrected``, see ``firmscope.presets``).
    """
    rules = presets.preset(preset)
    p = normalize_missing(profiles, presets.PLACEHOLDER_TOKENS, exclude=(NAME,))
    p = lookup_industry_class(p, industry)
    p = lookup_district_class(p, districts)
    p = lookup_type_class(p, types)
    p = presence_flags(p)
    coded = {
        "company_operat_state": code_operating_state(F.col("company_operat_state"), rules["operating_state"]),
        "business_level": code_customs_grade(F.col("business_level")),
        "company_annual_report": code_annual_report(F.col("company_annual_report"), rules["annual_report"]),
        "company_cancellate_no": code_customs_status(F.col("company_cancellate_no")),
        "company_credit_level": code_credit_level(F.col("company_credit_level")),
        "execute_type": code_debtor_type(F.col("execute_type")),
        "execute_perform": code_debt_performance(F.col("execute_perform")),
        "exist_days": exist_days(),
        "company_regis_capital_class": band_capital(F.col("company_regis_capital"), rules["capital_bands"]),
    }
    p = p.withColumns(coded)
    return p.select(ID, NAME, *FEATURES)
