"""Campaign offers: what was known of a customer when one was sent, and what it changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY, utc_day
from ..operators.timeline import totals_before
from ..sources.tables import read_table
from ..storage import run_table
from .activity import basket_amount, unique_purchases, unique_visits
from .campaigns import campaign_contact_latest
from .customers import typed_frame

RECENT_VIEW_DAYS = 30
LIFT_DAYS = 90


def _micros(*times: str) -> Column:
    """The latest of some timestamps, in microseconds."""
    found = [F.unix_micros(t) for t in times]
    return F.greatest(*found) if len(found) > 1 else found[0]


def response_features(contacts: DataFrame, purchases: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per contact of a known customer: their history before it, and whether they accepted.

    A row counts once it has both happened and arrived, so what arrives at or after
    the contact changes nothing.  Every fact is stated as an amount that is added at
    one moment and, if it stops being true, taken away at another: a view leaves after
    30 days, a contact's state when its correction arrives.  All figures are then
    running totals of one timeline per customer.
    """
    baskets = unique_purchases(purchases).select(
        "ID", _micros("purchased_at", "ingested_at").alias("at"),
        F.lit(1).alias("baskets"), basket_amount().alias("spend"), F.col("purchased_at").alias("last_purchase"),
    )
    seen, gone = _micros("visited_at", "ingested_at"), F.greatest(
        F.unix_micros("visited_at") + RECENT_VIEW_DAYS * MICROS_PER_DAY, F.unix_micros("ingested_at")
    )
    changes = F.inline(F.array(
        F.struct(seen.alias("at"), F.lit(1).alias("views")), F.struct(gone.alias("at"), F.lit(-1).alias("views"))
    ))
    views = unique_visits(visits).select("ID", changes)

    # Each contact has a handful of states.
    of_contact = Window.partitionBy("contact_id").orderBy("ingested_at")
    states = contacts.where("contact_id IS NOT NULL").dropDuplicates(["contact_id", "ingested_at"]).select(
        "contact_id", "ID", "campaign_id", "contacted_at", "accepted", "ingested_at",
        F.lead("ingested_at").over(of_contact).alias("replaced_at"),
    )
    states = run_table(states, "contact_states")
    accepted = F.when(F.col("accepted") == 1, 1).otherwise(0)
    starts = F.struct(_micros("contacted_at", "ingested_at").alias("at"), F.lit(1).alias("earlier_contacts"), accepted.alias("earlier_accepts"))
    ends = F.struct(_micros("contacted_at", "replaced_at").alias("at"), F.lit(-1).alias("earlier_contacts"), (-accepted).alias("earlier_accepts"))
    corrected = F.col("replaced_at").isNotNull()
    reached = states.select("ID", F.inline(F.when(corrected, F.array(starts, ends)).otherwise(F.array(starts))))

    # A contact's own earlier state is no other contact.
    latest = states.where("replaced_at IS NULL AND ID IS NOT NULL").drop("replaced_at", "ingested_at")
    final = latest.select("contact_id", "ID", F.col("contacted_at").alias("until"))
    own = states.join(final, ["contact_id", "ID"]).where(
        "contacted_at < until AND ingested_at < until AND (replaced_at IS NULL OR replaced_at >= until)"
    ).select("contact_id", F.lit(1).alias("own_contacts"), accepted.alias("own_accepts"))

    facts = baskets.unionByName(views, allowMissingColumns=True).unionByName(reached, allowMissingColumns=True)
    facts = run_table(facts.where("ID IS NOT NULL"), "customer_facts")
    totals = ["baskets", "spend", "views", "earlier_contacts", "earlier_accepts"]
    known = totals_before(latest.withColumn("at", F.unix_micros("contacted_at")), facts, "ID", "at", totals, ["last_purchase"])
    none = F.lit(0)
    return known.join(own, "contact_id", "left").select(
        "contact_id", "ID", "campaign_id", "contacted_at", "baskets", "spend",
        F.datediff(utc_day("contacted_at"), utc_day("last_purchase")).alias("recency"), "views",
        (F.col("earlier_contacts") - F.coalesce("own_contacts", none)).alias("earlier_contacts"),
        (F.col("earlier_accepts") - F.coalesce("own_accepts", none)).alias("earlier_accepts"), "accepted",
    )


def contact_response_features(spark: SparkSession, root: str) -> DataFrame:
    """Write the training table for campaign response and return it."""
    tables = (read_table(spark, root, t) for t in ("campaign_contacts", "purchases", "site_visits"))
    return run_table(response_features(*tables), "contact_response_features")


def _changes(spend: DataFrame, periods: DataFrame, days: int) -> DataFrame:
    """Spend rows in the periods around launches they fall into, negative before the launch.

    Both sides meet by stretches of ``days`` days, so a row is compared with the
    campaigns of its time only.
    """
    stretch = F.floor(F.col("day") / days)
    around = periods.withColumn("stretch", F.explode(F.sequence(F.floor((F.col("launch") - days) / days), F.floor((F.col("launch") + days - 1) / days))))
    keys = ["stretch", *(c for c in spend.columns if c in periods.columns)]
    met = spend.withColumn("stretch", stretch).join(around, keys)
    met = met.where((F.col("day") >= F.col("launch") - days) & (F.col("day") < F.col("launch") + days))
    return met.withColumn("change", F.when(F.col("day") >= F.col("launch"), F.col("spend")).otherwise(-F.col("spend")))


def sales_lift(campaigns: DataFrame, contacts: DataFrame, customers: DataFrame, purchases: DataFrame, days: int = LIFT_DAYS) -> DataFrame:
    """Per campaign: how spend changed at its launch among customers it contacted and among the others.

    A customer counts if registered more than ``days`` days before the launch; their
    change is the spend of the ``days`` days from the launch less that of the days
    before.  The others' figures are those of all customers less those of the
    contacted, so campaigns and customers are never paired with each other.
    """
    launches = campaigns.select("campaign_id", F.unix_date("launched_on").cast("long").alias("launch"))
    customers = customers.where("Data_cadastro IS NOT NULL").select("ID", F.unix_date("Data_cadastro").cast("long").alias("since"))
    spend = unique_purchases(purchases).where("ID IS NOT NULL").groupBy(
        "ID", F.unix_date(utc_day("purchased_at")).cast("long").alias("day")
    ).agg(F.sum(basket_amount()).alias("spend"))
    spend = run_table(spend.join(customers, "ID"), "daily_spend")
    eligible = F.col("since") < F.col("launch") - days

    joined = customers.groupBy("since").agg(F.count(F.lit(1)).alias("customers")).select(
        F.lit(0).alias("everyone"), (F.col("since") * MICROS_PER_DAY).alias("at"), "customers"
    )
    points = launches.select("*", F.lit(0).alias("everyone"), ((F.col("launch") - days) * MICROS_PER_DAY).alias("at"))
    counted = totals_before(points, joined, "everyone", "at", ["customers"]).select("campaign_id", "customers")
    by_day = spend.groupBy("day", "since").agg(F.sum("spend").alias("spend"))
    overall = _changes(by_day, launches, days).where(eligible).groupBy("campaign_id").agg(F.sum("change").alias("change"))

    reached = contacts.where("ID IS NOT NULL").select("campaign_id", "ID").distinct().join(launches, "campaign_id")
    reached = reached.join(customers, "ID").where(eligible).drop("since")
    contacted = reached.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("contacted"))
    contacted_change = _changes(spend, reached, days).groupBy("campaign_id").agg(F.sum("change").alias("reached_change"))

    found = counted
    for part in (overall, contacted, contacted_change):
        found = found.join(part, "campaign_id", "left")
    found = found.fillna(0, ["change", "contacted", "reached_change"]).select(
        "campaign_id", "contacted", (F.col("customers") - F.col("contacted")).alias("compared"),
        F.try_divide("reached_change", "contacted").alias("contacted_change"),
        F.try_divide(F.col("change") - F.col("reached_change"), F.col("customers") - F.col("contacted")).alias("compared_change"),
    ).withColumn("lift", F.col("contacted_change") - F.col("compared_change"))
    return found.withColumn("extra_spend", F.col("lift") * F.col("contacted"))


def campaign_sales_lift(spark: SparkSession, root: str) -> DataFrame:
    return sales_lift(
        read_table(spark, root, "campaigns"), campaign_contact_latest(spark, root), typed_frame(spark, root),
        read_table(spark, root, "purchases"),
    )
