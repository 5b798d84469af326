"""From raw documents to training tokens: filter, de-duplicate, decontaminate, mask, encode.

Each stage takes (spark, docs, root), works on every document its predecessor
kept, and returns the columns of ``documents``; the last returns the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm import bpe, decontamination, jobs, ngram_join, pii, quality
from retailscope.sources.tables import read_table
from retailscope.storage import run_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the fixed limits or the trees reject."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, root, "labels")))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each family of near copies."""
    return ngram_join.keep_one_copy(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data and credentials; ``n_chars`` follows the new text."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_documents(docs, jobs.vocabulary_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_copies", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("personal_data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = run_table(stage(spark, docs, root), name)
    return docs
