"""Incremental de-duplication of delivered baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .common import landing_path, landing_stream, run_available, stream_home


def dedup_purchases(
    spark: SparkSession, folder: str, pattern: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream baskets from a landing folder and keep one row per purchase_id.

    Structured Streaming's keyed de-duplication state remembers every basket id
    without a time limit, so a copy re-delivered however late is dropped and a
    late basket is never discarded.  The Parquet file sink and the checkpoint
    together make the output exactly-once across restarts.  On a cluster, set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
    the id state lives on local disk instead of the executor heap.
    """
    home = stream_home(spark, "purchase_dedup", folder, pattern, "dedup-state")
    schema = spark.read.parquet(landing_path(spark, folder, pattern)).schema
    table = f"{home}/baskets"
    stream = landing_stream(spark, folder, pattern, schema, max_files_per_batch).dropDuplicates(["purchase_id"])
    run_available(stream.writeStream.format("parquet").option("path", table).outputMode("append"), f"{home}/checkpoint")
    return spark.read.schema(schema).parquet(table)


def purchase_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    return dedup_purchases(spark, root, "purchases.parquet")
