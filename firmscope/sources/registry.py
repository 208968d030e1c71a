"""Reading the registry tables with their declared schemas, and landing them as tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.specs import CATALOG, SourceSpec


# CSV with a header line, quotes doubled inside quoted values, and nothing trimmed. An empty field is null and a quoted
# empty one is ''. Spark tells the two apart on reading only if null has a mark of its own: a private-use character.
CSV_TEXT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_NULL = {"nullValue": "\ue000"}


class SourceError(RuntimeError):
    """A source is unreadable or lacks a required column."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, spec: SourceSpec | str, fmt: str = "parquet") -> DataFrame:
    """Read one source and project it onto its declared schema.

    Only the declared columns are read (extra columns are pruned at the scan), each cast to its declared type.
    CSV sources lie under ``<data_dir>/<name>`` and find their columns by the names in the header, in any order.
    A missing declared column or an unreadable path raises ``SourceError`` naming the table and the file.
    """
    spec = CATALOG[spec] if isinstance(spec, str) else spec
    path = table_path(data_dir, spec.name) if fmt == "parquet" else f"{data_dir.rstrip('/')}/{spec.name}"
    try:
        raw = spark.read.format(fmt).options(**(CSV_TEXT | CSV_NULL if fmt == "csv" else {})).load(path)
    except AnalysisException as exc:
        raise SourceError(f"{spec.name}: cannot read {path}: {exc}") from exc
    missing = [c for c in spec.columns if c not in raw.columns]
    if missing:
        raise SourceError(f"{spec.name}: missing required columns {missing} in {path}")
    declared = {f.name: f.dataType for f in spec.schema().fields}
    return raw.select([F.col(c).cast(declared[c]).alias(c) for c in spec.columns])


def read_table(spark: SparkSession, table: str, spec: SourceSpec | str) -> DataFrame:
    """Read a catalog (metastore) table and project it onto ``spec``'s declared schema."""
    spec = CATALOG[spec] if isinstance(spec, str) else spec
    try:
        raw = spark.read.table(table)
    except AnalysisException as exc:
        raise SourceError(f"{spec.name}: cannot read table {table}: {exc}") from exc
    missing = [c for c in spec.columns if c not in raw.columns]
    if missing:
        raise SourceError(f"{spec.name}: missing required columns {missing}")
    declared = {f.name: f.dataType for f in spec.schema().fields}
    return raw.select([F.col(c).cast(declared[c]).alias(c) for c in spec.columns])


def read_label_text(spark: SparkSession, path: str) -> DataFrame:
    """A UTF-8 label file (or folder of files) as one ``line`` row per text line."""
    return spark.read.option("encoding", "UTF-8").text(path).withColumnRenamed("value", "line")


def read_sources(spark: SparkSession, data_dir: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read several sources (all catalogued ones by default), validating each before any job runs."""
    return {n: read_source(spark, data_dir, n) for n in (names or CATALOG)}


def land_sources(spark: SparkSession, data_dir: str, out_dir: str, names: Iterable[str] | None = None) -> DataFrame:
    """Validate and land every source as a parquet table under ``out_dir``; return rows and columns per table.

    Counts are taken from the landed copies, so the report describes exactly what was written.
    """
    frames = read_sources(spark, data_dir, names)
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    parts = [
        spark.read.parquet(f"{out_dir}/{name}").agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(len(CATALOG[name].columns)).cast("int").alias("n_columns"),
        )
        for name in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
