"""Corpus jobs: each reads whole tables of a folder, applies one operator and reports one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.llm import byte_codec, content_archive, exact_dedup, infill, manifest, mixing, quality_rules, secret_ledger
from firmscope.llm.common import read_table, stored, text_of
from firmscope.llm.main_text import extract_main_text, fit_block_field, labelled_pages
from firmscope.llm.near_dedup import near_duplicate_classes
from firmscope.llm.piece_codec import PieceCodec, piece_digests
from firmscope.llm.quality_model import QualityModel, fit_quality_model, held_out
from firmscope.llm.token_counts import TokenCounter, count_tokens
from firmscope.session import scratch_path


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the copy of its text that stays, and how many copies there are."""
    docs = read_table(spark, data_dir, "documents")
    index = exact_dedup.build_index(docs, scratch_path(spark, "text-index"))
    return exact_dedup.duplicate_groups(docs, index).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how many of its words a mix of the sources takes, repeats counted."""
    docs = read_table(spark, data_dir, "documents")
    path = scratch_path(spark, "source-mix")
    sizes = stored(mixing.document_sizes(docs), f"{path}/sizes")
    plan = mixing.plan_mix(sizes, path)
    return mixing.copies_per_document(sizes, plan).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how many secrets of each kind it holds, and where."""
    docs = read_table(spark, data_dir, "documents")
    found = secret_ledger.secrets_by_version(docs, scratch_path(spark, "secret-ledger"), "doc_id")
    base = ("assign", "access", "hex")

    def kind(name: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[kind(name) for name in base],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: text counts, the base rules, and the verdict under cutoffs certified on the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = stored(quality_rules.with_text_counts(docs).drop("text"), scratch_path(spark, "text-counts"))
    good = quality_rules.good_documents(read_table(spark, data_dir, "labels"))
    cutoffs = quality_rules.certified_cutoffs(counts.join(good, "doc_id"))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.base_failed().alias("base_failed"), quality_rules.kept(cutoffs).alias("kept"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, write the archive as WARC files, and report each record of these with its payload's size and digest."""
    pages = read_table(spark, data_dir, "pages")
    path = scratch_path(spark, "page-archive")
    content_archive.write_archive(
        pages.select(F.col("page_id").alias("id"), "url", F.encode("html", "UTF-8").alias("payload")), path)
    content_archive.export_warc(content_archive.read_archive(spark, path), f"{path}/warc")
    # Payloads are measured where they are stored, so that only sizes and digests travel to the revisits.
    records = content_archive.read_warc(spark, f"{path}/warc").select(
        F.col("id").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to", "digest")
    records = stored(records, f"{path}/measured")
    return content_archive.from_responses(records, ["payload_bytes", "payload_digest"]).drop("digest")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The quality model of a corpus, learnt from the labelled documents outside the held-out third."""
    good = quality_rules.good_documents(labels).where(~held_out("doc_id"))
    rows = docs.select("doc_id", "text").join(good, "doc_id")
    return fit_quality_model(rows.select(F.col("doc_id").alias("id"), "text", "good"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the probability that its text is good, and whether the model was kept from learning it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = corpus_quality_model(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its number of pieces, and digests of their ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_digests(docs, PieceCodec.load(tokenizer_file("piece_bpe_32k.model"))).drop("text")


def token_lengths(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """For every document: its bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", text_of("text").alias("text"))
    counted = count_tokens(docs, TokenCounter.load(tokenizer_file("byte_bpe_50k.json")))
    return counted.select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))


def byte_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its number of tokens, and digests of their ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    codec = byte_codec.ByteCodec.load(tokenizer_file("byte_bpe_50k.json"))
    return byte_codec.token_digests(docs, codec).drop("text")


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how it is rearranged for learning to fill in the middle, and that it can be restored."""
    texts = infill.infill_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = infill.original_text(F.col("output"), F.col("form"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def tamper_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its place in the corpus manifest, and whether it still verifies after a third of them had their
    capital letters made small.
    """
    docs = read_table(spark, data_dir, "documents")
    capitals, small = "".join(map(chr, range(65, 91))), "".join(map(chr, range(97, 123)))
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = manifest.digest(*before, F.col("text"))
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                     manifest.digest(*before, F.translate("text", capitals, small))).otherwise(leaf)
    leaves = docs.select(leaf.alias("node"), F.struct("doc_id", "lang", altered.alias("altered")).alias("item"))
    rows, root = manifest.build_manifest(leaves, scratch_path(spark, "manifest"), "lang", ["doc_id"])
    root = F.lit(root).cast("string")
    out = rows.select(
        "item.doc_id", F.col("node").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(manifest.proof_text(F.col("proof")), 256).alias("proof_sha256"),
        manifest.folded(F.col("item.altered"), F.col("proof")).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its class of near-duplicate texts, and whether it represents the class."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, scratch_path(spark, "near-duplicates")).select(
        "doc_id", "class_id", "class_size", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page: its main text, without menus, notices, adverts, comments and the like."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, fit_block_field(list(labelled_pages())))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
