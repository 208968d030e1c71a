"""Column expressions. Each function takes and returns a ``Column`` and stays inside whole-stage codegen."""

from firmscope.functions.coding import (
    band_capital,
    capital_number,
    classify_company_type,
    code_annual_report,
    code_credit_level,
    code_customs_grade,
    code_customs_status,
    code_debt_performance,
    code_debtor_type,
    code_operating_state,
    first_contains,
    first_equals,
)
from firmscope.functions.labels import label_fields, label_reject_reason, label_score
from firmscope.functions.text import (
    area_prefix,
    district_prefix,
    is_padded,
    normalize_type_text,
    null_tokens,
    standard_type_text,
)
from firmscope.functions.times import age_days, parse_timestamp, repair_date

__all__ = [
    "age_days",
    "area_prefix",
    "band_capital",
    "capital_number",
    "classify_company_type",
    "code_annual_report",
    "code_credit_level",
    "code_customs_grade",
    "code_customs_status",
    "code_debt_performance",
    "code_debtor_type",
    "code_operating_state",
    "district_prefix",
    "first_contains",
    "first_equals",
    "is_padded",
    "label_fields",
    "label_reject_reason",
    "label_score",
    "normalize_type_text",
    "null_tokens",
    "parse_timestamp",
    "repair_date",
    "standard_type_text",
]
