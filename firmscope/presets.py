"""Company-specific rule tables: placeholder tokens, status and type vocabularies, capital band edges.

Every coder in ``firmscope.functions.coding`` is generic (first-match contains or equals rules, right-closed
bands); these tables make them code Chinese company registry fields. Rules are ``(patterns, value)`` pairs and
the first rule with a matching pattern wins.

Preset ``observed`` reproduces the established scoring rules, shadowed rules included. Preset ``corrected`` gives
the evident intent where the observed rules are shadowed or loose.
"""

from __future__ import annotations

# Whole-cell texts that mean "missing", applied at cleaning time: empty text and "none yet".
MISSING_TOKENS: tuple[str, ...] = ("", "暂无")
# Whole-cell placeholders nulled after the joins: a dash, a mask and "not disclosed".
PLACEHOLDER_TOKENS: tuple[str, ...] = ("-", "***", "未公开")
# Both lists together, as used by presence flags.
ALL_NULL_TOKENS: tuple[str, ...] = MISSING_TOKENS + PLACEHOLDER_TOKENS
# Non-empty placeholders, counted apart from empty cells by the quality report.
REPORTED_PLACEHOLDERS: tuple[str, ...] = ("暂无",) + PLACEHOLDER_TOKENS

# A company name equal to its own column name marks a header row echoed into the data.
HEADER_ECHO_NAME = "company_name"

# Operating state: contains-rules giving 0-5 (5 operating, 2 revoked not deregistered, 1 revoked,
# 3 deregistered, 4 moved). The first pattern holds a literal '['.
OPERATING_STATE_RULES = (
    (("[正常", "在营", "存续", "开业", "在业"), 5),
    (("吊销，未注",), 2),
    (("吊",), 1),
    (("注",), 3),
    (("迁",), 4),
    (("正",), 5),
)

# Main company type by contains-rules; unmatched text is kept as it is.
COMPANY_TYPE_RULES = (
    (("个体", "其它经济成份联营", "民办非企业单"), "内资非法人企业_非公司私营企业_内资非公司企业分支机构"),
    (("农民专业合作经济组",), "其他类型"),
    (("有限责任公司（自然人", "一人有限责任公司", "有限责任公司（法人独资", "其他有限责任公"), "内资公司_有限责任公司"),
    (("其他股份有限公司（非上市）", "上市股份有限公"), "内资公司_股份有限公司"),
    (("股份有限公司分公司（非上市、国有控股",), "内资分公司_股份有限公司"),
    (("联营（法人）", "集体所有制（股份合作）", "全民（内联）", "机关法"), "内资企业法人"),
    (("外商投资企业分公司", "外商投资企业办事"), "外商投资企业_其他"),
    (("有限责任公司（法人独资）（外商投资企业投资",), "外商投资企业_有限责任公司"),
    (("合资经营（港资",), "港澳台投资企业_其他"),
)

# Debtor type by exact value: person 1, company 2, else 0.
DEBTOR_TYPE_RULES = ((("0", "自然人"), 1), (("1", "企业"), 2))
# Judgment performance: wholly unperformed 2, partly unperformed 1.
DEBT_PERFORMANCE_RULES = ((("全部未履行",), 2), (("部分未履行",), 1))
# Annual report filing: exempt 5, filed 4, filed late 3, not filed 2, overdue 1 (shadowed by 2 when observed).
ANNUAL_REPORT_RULES = (
    (("不需要",), 5),
    (("已报送",), 4),
    (("超期报送",), 3),
    (("未报送",), 2),
    (("超期未报送",), 1),
)
# Customs cancellation flag: normal 2, cancelled 1.
CUSTOMS_STATUS_RULES = ((("正常",), 2), (("注销",), 1))
# Customs credit level: advanced certified 4, general certified 3, general credit 2, dishonest 1.
CREDIT_LEVEL_RULES = (
    (("高级认证企业",), 4),
    (("一般认证企业",), 3),
    (("一般信用企业",), 2),
    (("失信企业",), 1),
)
# Customs grade: digits 0-3 are first mapped to letters A-D, then the first letter present wins.
GRADE_DIGITS, GRADE_LETTERS = "0123", "ABCD"
CUSTOMS_GRADE_RULES = ((("A",), 4), (("B",), 3), (("C",), 2), (("D",), 1))

# Registered capital (unit 10,000) right-closed band edges and their classes; above the last edge is 10.
# The observed rules have no class 8.
CAPITAL_BANDS_OBSERVED = ((10, 1), (50, 2), (100, 3), (500, 4), (1000, 5), (5000, 6), (10000, 7), (50000, 9))
CAPITAL_BANDS_CORRECTED = ((10, 1), (50, 2), (100, 3), (500, 4), (1000, 5), (5000, 6), (10000, 7), (20000, 8), (50000, 9))
CAPITAL_TOP_CLASS = 10

# Company type text: ASCII parentheses become full-width on both sides of the type match; the region word
# order is swapped on the company side only.
ASCII_PARENS, FULLWIDTH_PARENS = "()", "（）"
REGION_WORD_FROM, REGION_WORD_TO = "台港澳", "港澳台"

# Four characters of an area code select its district.
AREA_PREFIX_LENGTH = 4
DISTRICT_SYMBOL_LENGTH = 6


def preset(name: str = "observed") -> dict:
    """Rule tables of one preset, keyed by coder name."""
    if name not in ("observed", "corrected"):
        raise ValueError(f"unknown preset {name!r}")
    rules = {
        "operating_state": OPERATING_STATE_RULES,
        "company_type": COMPANY_TYPE_RULES,
        "annual_report": ANNUAL_REPORT_RULES,
        "capital_bands": CAPITAL_BANDS_OBSERVED,
    }
    if name == "corrected":
        rules["operating_state"] = (
            (("正常", "在营", "存续", "开业", "在业"), 5),
            (("吊销，未注销",), 2),
            (("吊销",), 1),
            (("注销",), 3),
            (("迁出",), 4),
        )
        rules["company_type"] = tuple(sorted(COMPANY_TYPE_RULES, key=lambda r: -max(len(p) for p in r[0])))
        rules["annual_report"] = (
            (("不需要",), 5),
            (("已报送",), 4),
            (("超期报送",), 3),
            (("超期未报送",), 1),
            (("未报送",), 2),
        )
        rules["capital_bands"] = CAPITAL_BANDS_CORRECTED
    return rules
