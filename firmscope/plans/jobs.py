"""Shared building blocks of the end-to-end jobs over one folder of registry tables.

``Registry`` reads each source once with its declared schema and memoises the expensive intermediate results
(the cleaned master, the coded lookups, the assembled profiles and the feature table) for the jobs that share
them. The cleaned master feeds the mode, seven semi-joins and the final fold, so its deduplicated rows are
checkpointed to the shared checkpoint folder: that cuts the lineage and survives
lost executors.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions import parse_timestamp
from firmscope.operators.clean import clean_table
from firmscope.operators.enrich import EARLIER, fold_satellites, reduce_satellites
from firmscope.operators.features import build_features
from firmscope.operators.lookups import coded_company_type_lookup, coded_district_lookup, coded_industry_lookup
from firmscope.session import checkpoint_root, ensure_conf
from firmscope.sources.registry import read_source
from firmscope.specs import CATALOG, ID, NAME, REGISTRY, SATELLITES


class Registry:
    """The registry tables of ``data_dir`` and the intermediate results derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, reuse_profiles: bool = False, before: str | None = None,
                 satellites_dir: str | None = None):
        """``reuse_profiles`` checkpoints the assembled profiles once, for jobs that read them more than once
        (training and then scoring); one-pass jobs leave them lazy. ``before`` (``yyyy-MM-dd HH:mm:ss``) leaves out company
        rows collected at that time or later, and those without a readable time: the registry as it was then.
        ``satellites_dir`` names a folder with the tables of ``reduce_satellites`` (reduced apart at ``before``, if given), for
        jobs that fold them more than once."""
        self.before = before
        self.satellites_dir = satellites_dir
        self.spark = spark
        self.data_dir = data_dir
        self.reuse_profiles = reuse_profiles
        ensure_conf(spark)
        checkpoint_root(spark)
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Source ``name`` as stored, projected onto its declared schema."""
        if name not in self._raw:
            spec = CATALOG[name]
            rows = read_source(self.spark, self.data_dir, spec)
            if self.before and spec.keyed:
                rows = rows.where(parse_timestamp(F.col(spec.time_column)) < F.lit(self.before).cast("timestamp_ntz"))
            self._raw[name] = rows
        return self._raw[name]

    def validate(self, names=None) -> None:
        """Read every named source's schema (all catalogued sources by default) and fail on a missing column.

        Only file footers are read, so a job can check all its inputs before it starts any work.
        """
        for name in names or CATALOG:
            self.raw(name)

    @cached_property
    def clean_master(self) -> DataFrame:
        """One current row per company, id and name both unique (built on a checkpoint of the deduplicated rows)."""
        return clean_table(self.raw(REGISTRY.name), REGISTRY)

    @cached_property
    def master_ids(self) -> DataFrame:
        return self.clean_master.select(ID)

    @cached_property
    def industry_lookup(self) -> DataFrame:
        return coded_industry_lookup(self.raw("economic_category")).cache()

    @cached_property
    def type_lookup(self) -> DataFrame:
        return coded_company_type_lookup(self.raw("company_type_standard")).cache()

    @cached_property
    def district_lookup(self) -> DataFrame:
        return coded_district_lookup(self.raw("district_codes")).cache()

    @cached_property
    def satellites(self) -> dict[str, DataFrame]:
        """Every satellite, reduced to what its rows of a company name and id amount to."""
        if self.satellites_dir is None:
            return reduce_satellites({s.name: self.raw(s.name) for s in SATELLITES})
        stored = {s.name: self.spark.read.parquet(f"{self.satellites_dir}/{s.name}") for s in SATELLITES}
        return {name: (rows.where(EARLIER) if self.before else rows).drop(EARLIER) for name, rows in stored.items()}

    @cached_property
    def profiles(self) -> DataFrame:
        """The cleaned master with all seven satellites folded on, one row per company."""
        profiles = self._assembled(self.clean_master)
        return profiles.checkpoint(eager=True) if self.reuse_profiles else profiles

    @cached_property
    def features(self) -> DataFrame:
        """The feature row of every cleaned company. Training checkpoints the labelled rows it derives from this."""
        return self._coded(self.profiles)

    def features_of(self, names: DataFrame) -> DataFrame:
        """The feature rows of the companies in ``names``: the others drop out before the satellites are joined."""
        if self.reuse_profiles:
            return self.features.join(names.select(NAME), NAME, "left_semi")
        return self._coded(self._assembled(self.clean_master.join(names.select(NAME), NAME, "left_semi")))

    @property
    def profiles_by_name(self) -> DataFrame:
        """As ``profiles``, with satellite rows matched by company name instead of id."""
        return self._assembled(self.clean_master, NAME)

    def _assembled(self, master: DataFrame, by: str = ID) -> DataFrame:
        return fold_satellites(master.select(*self.clean_master.columns), self.satellites, by=by, master_ids=self.master_ids)

    def features_under(self, preset: str) -> DataFrame:
        """The feature row of every cleaned company, coded by the rule tables of ``preset``."""
        return self._coded(self.profiles, preset)

    def _coded(self, profiles: DataFrame, preset: str = "observed") -> DataFrame:
        return build_features(profiles, self.industry_lookup, self.type_lookup, self.district_lookup, preset)
