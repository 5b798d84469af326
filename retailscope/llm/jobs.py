"""Reports of the corpus operators over the tables of one folder.

Every job takes (spark, root) and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm import bpe, collocations, decontamination, ngram_join, ngram_scores, pii, quality, repeated_phrases, suffix_dedup, url_filter, warc
from retailscope.sources.tables import read_table


def vocabulary_path() -> str:
    """The word-based vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = read_table(spark, root, "documents")
    return quality.quality_report(docs, quality.fit_quality(docs, read_table(spark, root, "labels")))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat benchmark items, with a digest of the items' ids."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The family of near copies that every document belongs to."""
    return ngram_join.near_duplicates(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document: counts by kind, and all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = pii.find_personal_data(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(pii.BASE_KINDS))
    return found.select("doc_id", *map(count, pii.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    return bpe.token_digests(read_table(spark, root, "documents"), vocabulary_path())


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, index the captures, and report every record as read back by looking up its URL."""
    pages = read_table(spark, root, "pages")
    index = warc.build_index(warc.write_archives(pages, date="2014-12-31T00:00:00Z"))
    records = warc.read_records(warc.find_captures(index, pages))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


#: Decisions about sites that the trees learn from and never overrule.
SITE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be crawled, by site rule or by the trees."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), SITE_RULES)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return suffix_dedup.repeated_passages(read_table(spark, root, "documents"))


def text_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat an earlier one, with a digest of the words that stay."""
    found = repeated_phrases.remove_repeated_phrases(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases whose words belong together, for every language of the documents."""
    return collocations.collocations(read_table(spark, root, "documents"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = ngram_scores.score_documents(read_table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
