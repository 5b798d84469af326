"""Incremental daily contact and acceptance counts per campaign, applying
corrections: each contact counts once, in its latest delivered state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_day
from ..plans.campaigns import CONTACT_COLUMNS
from ..storage import SwitchedTables
from .common import landing_path, landing_stream, merge_latest, run_available, stream_home

CONTACT_BUCKETS = 64


def response_counts(
    spark: SparkSession, folder: str, pattern: str, max_files_per_batch: int | None = None,
    buckets: int = CONTACT_BUCKETS,
) -> DataFrame:
    """Contacts and acceptances per (campaign, UTC day of contact).

    The latest state of every contact is kept in contact-hash buckets; a
    delivery rewrites the buckets it touches and their partial counts, and the
    result sums the partial counts of all buckets.  A correction moves a contact
    between counts because its bucket is recounted from its latest state.
    """
    home = stream_home(spark, "campaign_response", folder, pattern, f"buckets={buckets}")
    schema = spark.read.parquet(landing_path(spark, folder, pattern)).schema
    bucket = F.pmod(F.xxhash64("contact_id"), F.lit(buckets))

    def merge(batch: DataFrame, batch_id: int) -> None:
        state = SwitchedTables(batch.sparkSession, home)

        def recount(latest: DataFrame, touched: list[str]) -> None:
            partial = latest.groupBy("part", "campaign_id", utc_day("contacted_at").alias("day")).agg(
                F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("accepted") == 1).alias("accepted")
            )
            state.write("counts", partial, touched)

        merge_latest(batch.select(*CONTACT_COLUMNS), state, "contacts", "contact_id", ["ingested_at"], bucket, recount)

    stream = landing_stream(spark, folder, pattern, schema, max_files_per_batch)
    run_available(stream.writeStream.foreachBatch(merge), f"{home}/checkpoint")
    counts = SwitchedTables(spark, home).read("counts")
    if counts is None:
        return spark.createDataFrame([], "campaign_id int, day date, contacts bigint, accepted bigint")
    return counts.groupBy("campaign_id", "day").agg(
        F.sum("contacts").cast("long").alias("contacts"), F.sum("accepted").cast("long").alias("accepted")
    )


def campaign_response_stream(spark: SparkSession, root: str) -> DataFrame:
    return response_counts(spark, root, "campaign_contacts.parquet")
