"""Incremental load of extract deliveries into the customer master.

Each delivery is upserted by ID into the stored master: a row replaces the
master row of its ID only when its (extracted_at, batch_id, source_file) is
greater, so late files never overwrite newer versions.  The master is kept in
ID-hash buckets and a delivery rewrites only the buckets it touches.  The
stream checkpoint records committed deliveries; because the upsert keeps the
greatest version, reprocessing a delivery after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import LOAD_COLUMNS, SOURCE_COLUMNS
from ..plans.customers import VERSION_ORDER
from ..storage import SwitchedTables
from .common import landing_path, landing_stream, merge_latest, run_available, stream_home

MASTER_BUCKETS = 64


def load_deliveries(
    spark: SparkSession, folder: str, pattern: str, max_files_per_batch: int | None = None,
    buckets: int = MASTER_BUCKETS,
) -> DataFrame:
    """Upsert every available delivery into the master; return the master."""
    home = stream_home(spark, "customer_master", folder, pattern, f"buckets={buckets}")
    schema = spark.read.parquet(landing_path(spark, folder, pattern)).schema
    columns = SOURCE_COLUMNS + LOAD_COLUMNS

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("ID").isNotNull()).select(*columns)
        state = SwitchedTables(batch.sparkSession, home)
        merge_latest(rows, state, "master", "ID", VERSION_ORDER, F.pmod(F.xxhash64("ID"), F.lit(buckets)))

    stream = landing_stream(spark, folder, pattern, schema, max_files_per_batch)
    run_available(stream.writeStream.foreachBatch(upsert), f"{home}/checkpoint")
    master = SwitchedTables(spark, home).read("master")
    if master is None:
        return spark.createDataFrame([], schema).select(*columns)
    return master.select(*columns)


def incremental_extract_load(spark: SparkSession, root: str) -> DataFrame:
    return load_deliveries(spark, root, "customer_extracts.parquet")
