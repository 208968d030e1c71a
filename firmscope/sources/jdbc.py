"""Reading registry tables from a relational database in parallel ranges of the company id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.sources.registry import SourceError
from firmscope.specs import ID, SourceSpec


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest id of ``table``, computed by the database; None for a table without ids."""
    probe = f"(SELECT MIN({ID}) AS lo, MAX({ID}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, probe, properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def scan_jdbc(
    spark: SparkSession,
    url: str,
    spec: SourceSpec,
    properties: dict[str, str],
    table: str | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Read ``spec``'s columns from ``table`` in ``num_partitions`` id ranges, one query per range.

    Rows with a null id are read by the first range (Spark adds ``OR id IS NULL`` to it), so nothing is lost.
    Filters written on the result are pushed into each range query.
    """
    table = table or spec.name
    bounds = id_bounds(spark, url, table, properties)
    if bounds is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(
            url,
            table,
            column=ID,
            lowerBound=lo,
            upperBound=hi + 1,
            numPartitions=max(1, min(num_partitions, hi - lo + 1)),
            properties=properties,
        )
    lower = {c.lower(): c for c in df.columns}
    missing = [c for c in spec.columns if c.lower() not in lower]
    if missing:
        raise SourceError(f"{table}: missing required columns {missing}")
    declared = {f.name: f.dataType for f in spec.schema().fields}
    return df.select([F.col(lower[c.lower()]).cast(declared[c]).alias(c) for c in spec.columns])
