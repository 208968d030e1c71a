"""Text normalisation: placeholder tokens, company type text, area-code prefixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope import presets

# White space as found in the registry: ASCII white space and the full-width space.
WHITESPACE_CLASS = "[\\s　]"


def null_tokens(c: Column, tokens: Sequence[str]) -> Column:
    """Null when the whole cell equals one of ``tokens``; otherwise the value unchanged (no trimming)."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def is_padded(c: Column) -> Column:
    """True for a non-empty cell with leading or trailing white space, full-width space included."""
    return (c != F.lit("")) & c.rlike(f"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}$")


def standard_type_text(c: Column) -> Column:
    """Type text as the type standard writes it: ASCII parentheses become full-width."""
    return F.translate(c, presets.ASCII_PARENS, presets.FULLWIDTH_PARENS)


def normalize_type_text(c: Column) -> Column:
    """Company-side type text: full-width parentheses, and the region words in the standard's order."""
    return F.replace(
        standard_type_text(c), F.lit(presets.REGION_WORD_FROM), F.lit(presets.REGION_WORD_TO)
    )


def area_prefix(c: Column) -> Column:
    """First four characters of a company area code, or the whole code if shorter; no trimming."""
    return F.substring(c, 1, presets.AREA_PREFIX_LENGTH)


def district_prefix(symbol: Column) -> Column:
    """Lookup-side prefix: the first four characters of a six-character district symbol, else null."""
    return F.when(
        F.length(symbol) == presets.DISTRICT_SYMBOL_LENGTH, F.substring(symbol, 1, presets.AREA_PREFIX_LENGTH)
    )
