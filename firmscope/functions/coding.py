"""Ordered first-match rule tables and right-closed bands, plus the registry coders built from them.

A rule table is a sequence of ``(patterns, value)``; the first rule with a matching pattern wins and a null input
gets the default. Every coder compiles to one ``CASE WHEN`` chain, so coding stays JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope import presets
from firmscope.functions.text import WHITESPACE_CLASS, normalize_type_text

Rules = Sequence[tuple[Sequence[str], Any]]

# A number as the capital rule reads it: a signed decimal with an optional exponent, or nan/inf in any case.
NUMBER_SHAPE = "^[+-]?(?:(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?|(?i:nan|inf|infinity))$"


def _chain(conditions: Sequence[tuple[Column, Any]], default: Column | Any) -> Column:
    expr = None
    for cond, value in conditions:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default)


def first_contains(c: Column, rules: Rules, default: Any = 0) -> Column:
    """Value of the first rule with a pattern that ``c`` contains (case-sensitive); else ``default``."""
    return _chain(
        [(reduce(lambda a, b: a | b, [c.contains(p) for p in pats]), F.lit(v)) for pats, v in rules], default
    )


def first_equals(c: Column, rules: Rules, default: Any = 0) -> Column:
    """Value of the first rule listing ``c`` exactly (no trimming); else ``default``."""
    return _chain([(c.isin(list(pats)), F.lit(v)) for pats, v in rules], default)


def capital_number(c: Column) -> Column:
    """Registered capital as a double when the trimmed text is a number (see ``NUMBER_SHAPE``), else null."""
    s = F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.when(s.rlike(NUMBER_SHAPE), s.try_cast("double"))


def band_capital(c: Column, bands: Sequence[tuple[float, int]] = presets.CAPITAL_BANDS_OBSERVED) -> Column:
    """Right-closed capital band: unreadable 0, nan top class, exactly 0 gives 0, then ``x <= edge`` in order."""
    x = capital_number(c)
    conds = [(x.isNull(), F.lit(0)), (F.isnan(x), F.lit(presets.CAPITAL_TOP_CLASS)), (x == 0, F.lit(0))]
    conds += [(x <= F.lit(float(edge)), F.lit(cls)) for edge, cls in bands]
    return _chain(conds, F.lit(presets.CAPITAL_TOP_CLASS)).cast("int")


def code_operating_state(c: Column, rules: Rules = presets.OPERATING_STATE_RULES) -> Column:
    return first_contains(c, rules).cast("int")


def classify_company_type(c: Column, rules: Rules = presets.COMPANY_TYPE_RULES) -> Column:
    """Main type of normalised type text; unmatched text passes through, null stays null."""
    t = normalize_type_text(c)
    return first_contains(t, rules, default=t)


def code_debtor_type(c: Column) -> Column:
    return first_equals(c, presets.DEBTOR_TYPE_RULES).cast("int")


def code_debt_performance(c: Column) -> Column:
    return first_contains(c, presets.DEBT_PERFORMANCE_RULES).cast("int")


def code_annual_report(c: Column, rules: Rules = presets.ANNUAL_REPORT_RULES) -> Column:
    return first_contains(c, rules).cast("int")


def code_customs_status(c: Column) -> Column:
    return first_contains(c, presets.CUSTOMS_STATUS_RULES).cast("int")


def code_credit_level(c: Column) -> Column:
    return first_contains(c, presets.CREDIT_LEVEL_RULES).cast("int")


def code_customs_grade(c: Column) -> Column:
    """Digits 0-3 become letters A-D, then the first letter present wins (case-sensitive)."""
    letters = F.translate(c, presets.GRADE_DIGITS, presets.GRADE_LETTERS)
    return first_contains(letters, presets.CUSTOMS_GRADE_RULES).cast("int")
