"""From raw documents to training tokens: quality, exact copies, near copies, source mix, piece ids.

Each stage takes the session, the documents its predecessor kept and the folder of the corpus tables. ``run`` writes every
stage's result as Parquet in the session's shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.llm import exact_dedup, mixing
from firmscope.llm.common import read_table, stored
from firmscope.llm.jobs import corpus_quality_model, tokenizer_file
from firmscope.llm.near_dedup import drop_near_duplicates
from firmscope.llm.piece_codec import PieceCodec, encode_texts
from firmscope.session import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    model = corpus_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = model.score(docs, score_col="quality_score_")
    return scored.where(F.col("quality_score_") >= 0.5).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs, exact_dedup.build_index(docs, scratch_path(spark, "text-index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicate texts."""
    return drop_near_duplicates(docs, scratch_path(spark, "near-duplicates"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or sampled so that their sources meet the target weights."""
    path = scratch_path(spark, "source-mix")
    plan = mixing.plan_mix(stored(mixing.document_sizes(docs), f"{path}/sizes"), path)
    return mixing.mixed_documents(docs, plan)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every text, ready for training."""
    encoded = encode_texts(docs, PieceCodec.load(tokenizer_file("piece_bpe_32k.model")))
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs, path = read_table(spark, data_dir, "documents"), scratch_path(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"{path}/{k}")
    return docs
