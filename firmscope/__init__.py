"""firmscope: Spark-native cleaning, enrichment, feature coding and scoring of company registry data.

The package is organised by what a step does:

- ``functions``: ``Column -> Column`` expressions (time parsing, rule tables, bands, text normalisation).
- ``operators``: ``DataFrame -> DataFrame`` steps (cleaning, dedup, enrichment joins, lookups, features, reports).
- ``model``: training, evaluation, persistence and scoring with MLlib gradient-boosted trees.
- ``sources``: reading the registry tables with declared schemas, JDBC, label text, and the sinks.
- ``plans``: end-to-end jobs and the named queries built from the operators.
- ``streaming``: Structured Streaming variants (incremental scoring, stream dedup, keyed upserts).
"""

from firmscope.specs import CATALOG, SourceSpec

__all__ = ["CATALOG", "SourceSpec"]
