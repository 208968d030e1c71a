"""Score label lines: valid lines become ``(company_name, label)``, invalid ones are listed with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.functions import label_fields, label_reject_reason, label_score


def parse_labels(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(company_name, label)`` for every valid line; a repeated line gives repeated rows."""
    line = F.col(line_col)
    return lines.where(label_reject_reason(line).isNull()).select(
        F.get(label_fields(line), 0).alias("company_name"), label_score(line).alias("label")
    )


def rejected_labels(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line, reason)`` for every invalid line, unchanged."""
    return lines.select(F.col(line_col).alias("line"), label_reject_reason(F.col(line_col)).alias("reason")).where(
        F.col("reason").isNotNull()
    )
