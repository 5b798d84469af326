"""Publishing jobs: raw and curated document collections, the curated CSV folder,
and the whole campaign batch run.

Each writer replaces the previous copy, so reruns leave one copy.  Replacement
is idempotent but not atomic: a reader during the write may see no copy.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..sources import sinks
from ..sources.tables import read_table
from ..storage import run_table, shared_path
from .customers import curate_customers, latest_snapshot, type_customers
from .marketing import register_marketing_view

# Timestamps keep microseconds in JSON documents.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def default_targets(spark: SparkSession, root: str) -> dict[str, str]:
    """Where the copies of one source folder are published, under the shared folder."""
    source = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return {
        "raw_collection": shared_path(spark, "collections", source, "customers_raw"),
        "curated_collection": shared_path(spark, "collections", source, "customers_curated"),
        "curated_csv": shared_path(spark, "exports", source, "customers_curated_csv"),
    }


def publish_raw(extracts: DataFrame, target: str, fmt: str = "json", options=None) -> DataFrame:
    """Replace the raw collection with every extract row, unchanged; return it read back."""
    opts = {**_JSON_OPTIONS, **(options or {})}
    sinks.write_documents(extracts, target, fmt, opts)
    return sinks.read_documents(extracts.sparkSession, target, extracts.schema, fmt, opts)


def publish_curated_documents(
    curated: DataFrame, target: str, raw_target: str | None = None, fmt: str = "json", options=None
) -> DataFrame:
    """Replace the curated collection (dates as ISO text); return it read back."""
    if raw_target is not None:
        sinks.check_distinct_targets(raw_target, target)
    docs = sinks.dates_to_text(curated)
    opts = {**_JSON_OPTIONS, **(options or {})}
    sinks.write_documents(docs, target, fmt, opts)
    return sinks.read_documents(curated.sparkSession, target, docs.schema, fmt, opts)


def publish_curated_csv(curated: DataFrame, target: str) -> DataFrame:
    """Replace the headed CSV folder (dates as ISO text); return it read back."""
    rows = sinks.dates_to_text(curated)
    sinks.write_csv(rows, target)
    return sinks.read_csv(curated.sparkSession, target, rows.schema)


def raw_snapshot_publish(spark: SparkSession, root: str) -> DataFrame:
    return publish_raw(read_table(spark, root, "customer_extracts"), default_targets(spark, root)["raw_collection"])


def _curated(spark: SparkSession, root: str) -> DataFrame:
    return curate_customers(type_customers(latest_snapshot(read_table(spark, root, "customer_extracts"))))


def curated_csv_publish(spark: SparkSession, root: str) -> DataFrame:
    return publish_curated_csv(_curated(spark, root), default_targets(spark, root)["curated_csv"])


def curated_documents_publish(spark: SparkSession, root: str) -> DataFrame:
    t = default_targets(spark, root)
    return publish_curated_documents(_curated(spark, root), t["curated_collection"], t["raw_collection"])


def run_campaign_batch(spark: SparkSession, extracts: DataFrame, targets: dict[str, str]) -> DataFrame:
    """The whole batch: raw collection, curated table, curated CSV and collection,
    and the SQL view ``marketing``; returns the curated rows.

    The curated table is written once and every later output reads that copy,
    so the extract is parsed, de-duplicated and cleaned a single time.
    """
    sinks.check_distinct_targets(targets["raw_collection"], targets["curated_collection"])
    publish_raw(extracts, targets["raw_collection"])
    curated = run_table(curate_customers(type_customers(latest_snapshot(extracts))), "curated_customers")
    publish_curated_csv(curated, targets["curated_csv"])
    publish_curated_documents(curated, targets["curated_collection"], targets["raw_collection"])
    register_marketing_view(curated)
    return curated


def campaign_batch_run(spark: SparkSession, root: str) -> DataFrame:
    return run_campaign_batch(spark, read_table(spark, root, "customer_extracts"), default_targets(spark, root))
