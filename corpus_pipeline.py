"""From raw documents to token ids, in stages that each write a table.

Documents of poor quality go, one of each group of near copies stays, documents
with benchmark passages go, personal data is masked, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm import bpe, decontamination, jaccard_join, pii, quality
from formline.llm.queries import rank_file, table
from formline.llm.storage import stored


def identified(docs: DataFrame) -> DataFrame:
    """The documents with an id in every row; ``given_id`` holds the one they came with.

    A missing id is made from the row's content and lies above all usual ids.
    """
    made = F.xxhash64("text", "lang", "source").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return docs.withColumns({"given_id": F.col("doc_id"), "doc_id": F.coalesce("doc_id", made)})


def as_given(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that the documents had before ``identified``."""
    return docs.select(*[F.col("given_id").alias(c) if c == "doc_id" else F.col(c) for c in columns])


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row for each id and text; only rows that are repeated are shuffled with their text."""
    content = F.xxhash64("text")
    repeated = stored(docs.groupBy(F.col("doc_id").alias("again_id"), content.alias("content")).count().where("count > 1"), "repeated")
    again = (F.col("doc_id") == F.col("again_id")) & (content == F.col("content"))
    return docs.join(repeated, again, "left_anti").union(docs.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rows = identified(docs)
    kept = quality.judge(rows).where("kept").select(F.col("doc_id").alias("kept_id"))
    return as_given(rows.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi"), docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by five-word runs at a similarity of 0.8, and one row of repeated ones."""
    rows = identified(docs)
    groups = jaccard_join.join_similar(rows, words=5, percent=80)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id"))
    return as_given(without_repeats(rows).join(others, F.col("doc_id") == F.col("copy_id"), "left_anti"), docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a window of benchmark words."""
    rows = identified(docs)
    leaks = decontamination.find_leaks(rows, table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak_id"))
    return as_given(rows.join(leaks, F.col("doc_id") == F.col("leak_id"), "left_anti"), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    masked = pii.redact(identified(docs)).withColumn("n_chars", F.length("text").cast("bigint"))
    return as_given(masked, docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, one row for each piece of a text."""
    return bpe.encode_texts(docs, rank_file())


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's table is stored in the shared folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
