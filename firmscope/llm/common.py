"""Column expressions and table access shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder, stored as one Parquet file or as a folder of part files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_of(column: str | Column) -> Column:
    """A text column in which null counts as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than ``SPACES``, in order."""
    return F.array_remove(F.split(text, SPACE_RUN), "")


def only_chars(text: Column, chars: str) -> Column:
    """What is left of the text once all characters but ``chars`` are removed: one pass, however many are counted after."""
    kept = "".join(f"\\{c}" if c.isascii() and not c.isalnum() else c for c in chars)
    return F.regexp_replace(text, f"[^{kept}]+", "")


def chars_among(text: Column, chars: str) -> Column:
    """How many characters of the text are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str | Column) -> Column:
    """An id as a join key that is never null, so that rows without an id can be matched by plain equality."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(column.cast("string"), F.lit("\x00no id"))
