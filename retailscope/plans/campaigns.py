"""Campaign contact jobs: corrections, acceptance flags, performance, flag checks
and response-time quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import hours_between, normalised_label
from ..functions.constants import CAMPAIGN_CODES
from ..operators.versions import latest_per_key
from ..sources.tables import read_table
from .customers import curated_frame, snapshot_frame

CONTACT_COLUMNS = [
    "contact_id", "ID", "campaign_id", "channel", "contacted_at", "responded_at", "accepted", "ingested_at",
]
# Rank accuracy of approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def latest_contacts(contacts: DataFrame) -> DataFrame:
    """Latest delivered state of every contact (greatest ``ingested_at``)."""
    return latest_per_key(contacts.select(*CONTACT_COLUMNS), "contact_id", ["ingested_at"])


def campaign_contact_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_contacts(read_table(spark, root, "campaign_contacts"))


def acceptance_flags(latest: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per (ID, campaign code): contacts and whether any was accepted."""
    codes = campaigns.select("campaign_id", "campaign_code")
    return (
        latest.where(F.col("ID").isNotNull())
        .join(codes, "campaign_id")
        .groupBy("ID", "campaign_code")
        .agg(
            F.count(F.lit(1)).alias("contacts"),
            F.max(F.when(F.col("accepted") == 1, 1).otherwise(0)).alias("contact_flag"),
        )
    )


def campaign_acceptance_flags(spark: SparkSession, root: str) -> DataFrame:
    return acceptance_flags(
        campaign_contact_latest(spark, root), read_table(spark, root, "campaigns")
    )


def performance(latest: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: reach, acceptances, rate, cost, revenue and net result."""
    counts = latest.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_distinct("ID").alias("customers"),
        F.count_if(F.col("accepted") == 1).alias("accepted"),
    )
    dims = campaigns.select("campaign_id", "campaign_code", "cost_per_contact", "revenue_per_accept")
    joined = counts.join(dims, "campaign_id", "full")
    contacts = F.coalesce(F.col("contacts"), F.lit(0).cast("long"))
    accepted = F.coalesce(F.col("accepted"), F.lit(0).cast("long"))
    cost = contacts * F.col("cost_per_contact")
    revenue = accepted * F.col("revenue_per_accept")
    return joined.select(
        "campaign_id",
        "campaign_code",
        contacts.alias("contacts"),
        F.coalesce(F.col("customers"), F.lit(0).cast("long")).alias("customers"),
        accepted.alias("accepted"),
        F.try_divide(accepted.cast("double"), contacts).alias("acceptance_rate"),
        cost.alias("cost"),
        revenue.alias("revenue"),
        (revenue - cost).alias("net"),
    )


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    return performance(campaign_contact_latest(spark, root), read_table(spark, root, "campaigns"))


def flag_mismatches(snapshot: DataFrame, flags: DataFrame) -> DataFrame:
    """(ID, campaign code) pairs where the extract flag and the contact system
    disagree: extract 1 but no accepted contact, or extract 0 and an accepted one.

    Both sides have one row per ID when they join; the flags become rows after it."""
    by_code = {code: F.max(F.when(F.col("campaign_code") == code, F.col("contact_flag"))) for code in CAMPAIGN_CODES}
    contacted = flags.groupBy("ID").agg(*[flag.alias(f"contact_{code}") for code, flag in by_code.items()])
    pairs = F.array(*[
        F.struct(
            F.lit(code).alias("campaign_code"),
            F.col(code).cast("int").alias("extract_flag"),
            F.col(f"contact_{code}").alias("contact_flag"),
        )
        for code in CAMPAIGN_CODES
    ])
    joined = snapshot.select("ID", *CAMPAIGN_CODES).join(contacted, "ID", "left").select("ID", F.inline(pairs))
    contact = F.col("contact_flag")
    mismatch = ((F.col("extract_flag") == 1) & (contact.isNull() | (contact != 1))) | (
        (F.col("extract_flag") == 0) & (contact == 1)
    )
    return joined.where(mismatch).select("ID", "campaign_code", "extract_flag", F.col("contact_flag").cast("int"))


def flag_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return flag_mismatches(snapshot_frame(spark, root), campaign_acceptance_flags(spark, root))


def response_time_quantiles(latest: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile hours from contact to response per campaign and
    channel, from mergeable quantile sketches (partial aggregation per task)."""
    responded = latest.where(F.col("responded_at").isNotNull()).select(
        "campaign_id",
        normalised_label("channel").alias("channel"),
        hours_between("responded_at", "contacted_at").alias("hours"),
    )
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return responded.groupBy("campaign_id", "channel").agg(
        F.count(F.lit(1)).alias("responses"), q.alias("_q")
    ).select(
        "campaign_id", "channel", "responses",
        F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
    )


def approx_response_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return response_time_quantiles(campaign_contact_latest(spark, root))


def roi_by_segment(latest: DataFrame, campaigns: DataFrame, curated: DataFrame) -> DataFrame:
    """Per (marital status, education): contacts, acceptances, cost, revenue and
    net result of all campaigns, over contacts of curated customers."""
    dims = campaigns.select("campaign_id", "cost_per_contact", "revenue_per_accept")
    segments = curated.select("ID", "EstadoCivil", "Educacao")
    contacts = latest.where(F.col("ID").isNotNull()).join(dims, "campaign_id").join(segments, "ID")
    accepted = F.col("accepted") == 1
    grouped = contacts.groupBy("EstadoCivil", "Educacao").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(accepted).alias("accepted"),
        F.sum("cost_per_contact").alias("cost"),
        F.sum(F.when(accepted, F.col("revenue_per_accept")).otherwise(0.0)).alias("revenue"),
    )
    return grouped.withColumn("net", F.col("revenue") - F.col("cost"))


def campaign_roi_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return roi_by_segment(
        campaign_contact_latest(spark, root), read_table(spark, root, "campaigns"), curated_frame(spark, root)
    )
