"""Collection-time parsing, founding-date repair and whole-day ages, all as native expressions.

Timestamps carry no time zone (``timestamp_ntz``), so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope.functions.text import WHITESPACE_CLASS

# Accepted shapes of a timestamp text, after trimming white space. y has four digits; M, d, H, m and s one or two:
#   y-M-d, y-M-d H:m, y-M-d H:m:s, y-M-dTH:m:s[.f up to six digits], y/M/d[ H:m[:s]], yyyyMMdd
TIMESTAMP_SHAPE = (
    "^(?:"
    "\\d{4}-\\d{1,2}-\\d{1,2}(?: \\d{1,2}:\\d{1,2}(?::\\d{1,2})?)?"
    "|\\d{4}-\\d{1,2}-\\d{1,2}T\\d{1,2}:\\d{1,2}:\\d{1,2}(?:\\.\\d{1,6})?"
    "|\\d{4}/\\d{1,2}/\\d{1,2}(?: \\d{1,2}:\\d{1,2}(?::\\d{1,2})?)?"
    "|\\d{8}"
    ")$"
)
COMPACT_DATE = "^(\\d{4})(\\d{2})(\\d{2})$"
# A date embedded in free text: four-digit year, then month and day, separated by 年/月 or '-'.
EMBEDDED_DATE = "(\\d{4})[年-](\\d{1,2})[月-](\\d{1,2})"
MICROS_PER_DAY = 86_400_000_000


def _trim_all(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def parse_timestamp(c: Column) -> Column:
    """Parse collection-time text into ``timestamp_ntz``; any other text, or an impossible date, gives null.

    The shape is checked first, then the text is rewritten into Spark's ISO form (``/`` to ``-``, ``T`` to a
    space, ``yyyyMMdd`` split) and cast with ``try_cast``, which rejects dates such as month 13 or February 30.
    """
    s = _trim_all(c)
    iso = F.translate(F.regexp_replace(s, COMPACT_DATE, "$1-$2-$3"), "/T", "- ")
    return F.when(s.rlike(TIMESTAMP_SHAPE), iso.try_cast("timestamp_ntz"))


def repair_date(c: Column) -> Column:
    """Founding date: a parseable timestamp as is, else the first embedded y年M月d / y-M-d date at midnight."""
    y = F.regexp_extract(c, EMBEDDED_DATE, 1)
    embedded = F.when(
        y != "",
        F.concat_ws("-", y, F.regexp_extract(c, EMBEDDED_DATE, 2), F.regexp_extract(c, EMBEDDED_DATE, 3)).try_cast(
            "timestamp_ntz"
        ),
    )
    return F.coalesce(parse_timestamp(c), embedded)


def age_days(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` floored to whole 24-hour days (negative when start is later)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")
