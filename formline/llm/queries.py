"""Each operator applied to its whole table: functions of a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm import bpe, decontamination, html_text, jaccard_join, mixing, paragraphs, pii, quality, sharding, warc
from formline.llm.storage import new_folder

RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file(folder: str | None = None) -> bytes:
    """The ranks of the multilingual vocabulary, from the folder that TOKENIZER_DIR names unless one is given."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16, with nearly equal bytes, and its place in the shard as ``slot``."""
    placed = sharding.shard_documents(table(spark, data_dir, "documents"), new_folder(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_spans(table(spark, data_dir, "documents"))
    counts = [pii.count_kind(F.col("spans" if kind == "secret" else "base"), kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(F.col("base")), 256).alias("base_sha256"),
                        pii.span_list(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read back what each record says."""
    folder = new_folder(spark, "archive")
    warc.write_archive(table(spark, data_dir, "pages"), folder)
    return warc.archived_pages(spark, folder)


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs and passages that repeat across documents, and which copy stays."""
    return paragraphs.repeated_text(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return bpe.token_digests(table(spark, data_dir, "documents"), rank_file())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.join_similar(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it is kept."""
    return quality.judge(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 1, 2, 3 and so on in turn."""
    plan = mixing.mix_plan(table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
