"""Score label lines: ``<company name>_<batch>_<text holding the score>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = "_"
DIGIT_RUN = "([0-9]+)"


def label_fields(line: Column) -> Column:
    """The line split on ``_``, keeping empty fields."""
    return F.split(line, LABEL_SEPARATOR, -1)


def label_reject_reason(line: Column) -> Column:
    """``too_few_fields`` (under three fields), ``no_digits`` (no digit in field three), or null when valid."""
    fields = label_fields(line)
    return (
        F.when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(~F.get(fields, 2).rlike("[0-9]"), F.lit("no_digits"))
    )


def label_score(line: Column) -> Column:
    """The first digit run of the third field, read as a whole number, as a double."""
    return F.regexp_extract(F.get(label_fields(line), 2), DIGIT_RUN, 1).try_cast("double")
