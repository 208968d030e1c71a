"""A keyed table that streaming micro-batches merge into, kept as the changed rows of each batch.

A merge writes only the rows it was given, under the next version number, and then records that number with its stream and
batch in a small commit table. Readers take the row of the highest committed version per key. So a merge costs as much as its
batch, however large the table is; reading costs as much as all changes so far, and a table that has seen many can be
started afresh by merging what ``read`` returns into a new one.

A batch that is retried after a failure overwrites its own folder, so retries and restarts neither lose nor double rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version bigint, writer string, batch_id bigint"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key_cols: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key_cols = list(key_cols)

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def _latest_version(self) -> int | None:
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits)
        except AnalysisException:
            return None
        return commits.agg(F.max("version")).first()[0]

    def read(self) -> DataFrame | None:
        """The newest committed row of every key, or None if nothing was ever merged."""
        latest = self._latest_version()
        if latest is None:
            return None
        changes = self.spark.read.parquet(self.path).where(F.col("version") <= latest)
        columns = [c for c in changes.columns if c != "version"]
        newest = changes.groupBy(*self.key_cols).agg(
            F.max_by(F.struct(*[c for c in columns if c not in self.key_cols]), "version").alias("_row"))
        return newest.select(*[F.col(c) if c in self.key_cols else F.col(f"_row.{c}").alias(c) for c in columns])

    def merge(self, updates: DataFrame, batch_id: int, writer: str = "") -> None:
        """Add ``updates``, which has one row per key: each replaces the stored row of its key, if there is one.

        ``writer`` names the stream, by its checkpoint folder: batch ids begin again at 0 in a new one.
        """
        version = self._version_of(writer, batch_id)
        updates.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        commit = self.spark.createDataFrame([(version, writer, batch_id)], COMMIT_SCHEMA)
        commit.write.mode("append").parquet(self._commits)

    def _version_of(self, writer: str, batch_id: int) -> int:
        """The version that a batch wrote before, if it is a retry, else the next one."""
        latest = self._latest_version()
        if latest is None:
            return 0
        same = (F.col("writer") == writer) & (F.col("batch_id") == batch_id)
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits)
        own = commits.where(same).agg(F.max("version")).first()[0]
        return latest + 1 if own is None else int(own)
