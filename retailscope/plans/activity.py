"""Purchase and site-visit jobs: de-duplicated baskets and views, per-customer
rollups, daily totals, sessions, conversion and the activity profile.

Re-delivered copies share their key (``purchase_id``, ``visit_id``) and are
identical, so each job first drops copies by key.  Per-customer figures are
partial-aggregated, so the very active account costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY, normalised_label, utc_day, utc_month
from ..operators.sessions import assign_sessions
from ..sources.tables import read_table
from ..storage import run_table
from .campaigns import campaign_acceptance_flags, campaign_contact_latest
from .customers import curated_frame

DEFAULT_ROLLUP_AS_OF = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_VISITS_AS_OF = dt.datetime(2014, 7, 1, tzinfo=dt.timezone.utc)
VISIT_WINDOW_DAYS = 30
ATTRIBUTION_DAYS = 30
TOP_PAGES_PER_MONTH = 20
DEFAULT_FORECAST_AS_OF = dt.datetime(2014, 10, 1, tzinfo=dt.timezone.utc)
FORECAST_DAYS = 90

AMOUNT_COLUMNS = {
    "amt_wines": "MntWines",
    "amt_fruits": "MntFruits",
    "amt_meat": "MntMeatProducts",
    "amt_fish": "MntFishProducts",
    "amt_sweets": "MntSweetProducts",
    "amt_gold": "MntGoldProds",
}
CHANNEL_COUNTS = {"web": "NumWebPurchases", "catalog": "NumCatalogPurchases", "store": "NumStorePurchases"}


def unique_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.dropDuplicates(["purchase_id"])


def unique_visits(visits: DataFrame) -> DataFrame:
    return visits.dropDuplicates(["visit_id"])


def _utc_literal(ts: dt.datetime):
    return F.timestamp_micros(F.lit(int(ts.timestamp() * 1_000_000)))


# ------------------------------------------------------------------ purchases


def purchase_rollup(purchases: DataFrame, as_of: dt.datetime = DEFAULT_ROLLUP_AS_OF) -> DataFrame:
    """Per customer: the extract's purchase figures rebuilt from baskets before ``as_of``."""
    baskets = unique_purchases(purchases).where(
        F.col("ID").isNotNull() & (F.col("purchased_at") < _utc_literal(as_of))
    )
    channel = normalised_label("channel")
    aggs = [F.count(F.lit(1)).alias("baskets")]
    aggs += [F.count_if(channel == label).alias(name) for label, name in CHANNEL_COUNTS.items()]
    aggs += [F.count_if(F.col("deal")).alias("NumDealsPurchases")]
    aggs += [F.coalesce(F.sum(F.col(src).cast("long")), F.lit(0).cast("long")).alias(name)
             for src, name in AMOUNT_COLUMNS.items()]
    aggs += [F.max(utc_day("purchased_at")).alias("_last_day")]
    rolled = baskets.groupBy("ID").agg(*aggs)
    as_of_day = F.lit(as_of.astimezone(dt.timezone.utc).date())
    return rolled.withColumn("Recency", F.datediff(as_of_day, F.col("_last_day"))).drop("_last_day")


def customer_purchase_rollup(spark: SparkSession, root: str) -> DataFrame:
    return purchase_rollup(read_table(spark, root, "purchases"))


def churn_risk(purchases: DataFrame, as_of: dt.datetime = DEFAULT_ROLLUP_AS_OF, factor: float = 2.0) -> DataFrame:
    """Customers whose last basket is overdue against their own cadence.

    The mean gap between baskets is (last - first) / (baskets - 1), from plain
    per-customer aggregates, so heavy buyers need no per-customer window.  A
    customer with at least two baskets before ``as_of`` is at risk when the days
    since the last basket exceed ``factor`` times that mean gap.
    """
    baskets = unique_purchases(purchases).where(
        F.col("ID").isNotNull() & (F.col("purchased_at") < _utc_literal(as_of))
    )
    per = baskets.groupBy("ID").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
    ).where(F.col("baskets") >= 2)
    span_days = (F.unix_micros("last_purchase") - F.unix_micros("first_purchase")) / F.lit(float(86_400_000_000))
    since_days = (F.unix_micros(_utc_literal(as_of)) - F.unix_micros("last_purchase")) / F.lit(float(86_400_000_000))
    return per.select(
        "ID", "baskets", "first_purchase", "last_purchase",
        (span_days / (F.col("baskets") - 1)).alias("mean_gap_days"),
        since_days.alias("days_since_last"),
    ).withColumn("at_risk", F.col("days_since_last") > F.lit(factor) * F.col("mean_gap_days"))


def customer_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """The customers at risk: their last basket is overdue."""
    return churn_risk(read_table(spark, root, "purchases")).where("at_risk").drop("at_risk")


def basket_amount() -> Column:
    """Spend of one basket over all categories; returns count as negative, NULLs as nothing."""
    return reduce(add, [F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")) for c in AMOUNT_COLUMNS])


def _expected_spend(history: str, days: int, rate: float, value: float, weight: float) -> Column:
    """Baskets per day times mean basket, drawn to the average customer's as if by one and by ``weight`` more baskets."""
    observed = F.col(f"{history}.known_days") + F.lit(1 / rate)
    per_basket = (F.col(f"{history}.spend") + F.lit(value * weight)) / (F.col(f"{history}.baskets") + F.lit(weight))
    return F.greatest(days * (F.col(f"{history}.baskets") + 1) / observed * per_basket, F.lit(0.0))


def _value_weight(sums) -> float:
    """Baskets that the average basket counts for: variance within customers over variance between them."""
    n, customers = sums.baskets, sums.customers
    if n == customers or customers == 1:
        return 1e6
    within = (sums.squares - sums.means) / (n - customers)
    between = (sums.means - sums.spend**2 / n) / (customers - 1) - within
    return min(within * (n - sums.sizes / n) / (customers - 1) / between, 1e6) if between > 0 else 1e6


def spend_forecast(purchases: DataFrame, as_of: dt.datetime = DEFAULT_FORECAST_AS_OF, days: int = FORECAST_DAYS) -> DataFrame:
    """(ID, forecast_spend): what each customer will probably spend in the ``days`` from ``as_of``.

    A customer's own pace and mean basket give a first estimate.  The mean basket counts for
    little where baskets of one customer differ as much as those of different customers,
    which the spread of all baskets tells.  How much of the estimate comes true
    depends on how overdue the next basket is: customers who have paused for long against their
    pace may have left.  That share is measured on the period just before ``as_of``, with
    estimates made from the baskets before it, and also carries over trend and season.  One
    aggregation collects both histories, and nothing from ``as_of`` on is read.
    """
    end = _utc_literal(as_of)
    start = _utc_literal(as_of - dt.timedelta(days=days))
    baskets = purchases.where((F.col("purchased_at") < end) & F.col("ID").isNotNull()).dropDuplicates(["purchase_id"])
    baskets = baskets.select("ID", F.col("purchased_at").alias("at"), basket_amount().alias("amount"))

    def history(until: Column) -> Column:
        at, amount = (F.when(F.col("at") < until, F.col(c)) for c in ("at", "amount"))
        since = [(F.unix_micros(until) - F.unix_micros(f(at))) / float(MICROS_PER_DAY) for f in (F.min, F.max)]
        return F.struct(F.count(amount).alias("baskets"), F.sum(amount).alias("spend"), since[0].alias("known_days"), since[1].alias("idle_days"))

    spent = F.coalesce(F.sum(F.when(F.col("at") >= start, F.col("amount"))), F.lit(0))
    squares = F.sum(F.col("amount").cast("double") * F.col("amount"))
    people = baskets.groupBy("ID").agg(history(start).alias("past"), history(end).alias("present"), spent.alias("spent"), squares.alias("squares"))
    people = run_table(people, "purchase_histories")
    average = people.agg(
        *[F.sum(f"present.{c}").alias(c) for c in ("baskets", "spend", "known_days")],
        F.sum("squares").alias("squares"), F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("present.spend") * F.col("present.spend") / F.col("present.baskets")).alias("means"),
        F.sum(F.col("present.baskets").cast("double") * F.col("present.baskets")).alias("sizes"),
    ).first()
    if not average.baskets:
        return people.select("ID", F.lit(0.0).alias("forecast_spend"))
    rate, value = average.baskets / max(average.known_days, 1.0), max(average.spend / average.baskets, 0.0)
    weight = _value_weight(average)

    def overdue(history: str) -> Column:
        """Pauses of the customer's usual length since the last basket, in doubling steps up to 16."""
        pauses = F.col(f"{history}.idle_days") * (F.col(f"{history}.baskets") + 1) / (F.col(f"{history}.known_days") + F.lit(1 / rate))
        return F.least(F.ceil(F.log2(pauses + 1)), F.lit(5))

    tried = people.where("past.baskets > 0").select(overdue("past").alias("overdue"), "spent", _expected_spend("past", days, rate, value, weight).alias("expected"))
    # One average customer who spends as expected keeps shares over few customers steady.
    usual = days * rate * value + 1
    shares = tried.groupBy("overdue").agg(((F.greatest(F.sum("spent"), F.lit(0)) + usual) / (F.sum("expected") + usual)).alias("share"))
    now = people.select("ID", overdue("present").alias("overdue"), _expected_spend("present", days, rate, value, weight).alias("expected"))
    return now.join(shares, "overdue", "left").select("ID", (F.col("expected") * F.coalesce("share", F.lit(1.0))).alias("forecast_spend"))


def customer_spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return spend_forecast(read_table(spark, root, "purchases"))


def retention_cohorts(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: buyers, share of the cohort, spend.

    Baskets shrink to one row per customer and month before anything is compared,
    so a heavy buyer costs as many rows as there are months.  Baskets without an
    ID or a time are left out.
    """
    baskets = unique_purchases(purchases).where("ID IS NOT NULL AND purchased_at IS NOT NULL")
    months = baskets.groupBy("ID", utc_month("purchased_at").alias("month")).agg(F.sum(basket_amount()).alias("spend"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (
        months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("ID")))
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("spend"))
    )
    # Everyone in a cohort buys in its first month.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", everyone).select(
        "cohort_month", "months_since", "customers", "cohort_customers",
        (F.col("customers") / F.col("cohort_customers")).alias("retention"), "spend",
    )


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return retention_cohorts(read_table(spark, root, "purchases"))


def purchase_attribution(
    purchases: DataFrame, contacts: DataFrame, visits: DataFrame, campaigns: DataFrame, days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Baskets, customers and spend per campaign that last reached the customer before a basket.

    A touch is a contact or a visit that names a known campaign.  It counts up to
    ``days`` days, inclusive; of touches at one time the greatest campaign wins.
    Every campaign has a row, and the row without campaign holds all other baskets.

    Events are ordered within a customer's day.  The last touch of earlier days
    comes from a table of one row per customer and day, so a very active account
    spreads over many tasks.
    """
    known = campaigns.select("campaign_id").where("campaign_id IS NOT NULL").distinct()
    touches = contacts.select("ID", F.col("contacted_at").alias("at"), "campaign_id").unionByName(
        visits.select("ID", F.col("visited_at").alias("at"), "campaign_id")
    ).where("ID IS NOT NULL AND at IS NOT NULL").join(known, "campaign_id", "left_semi")
    baskets = unique_purchases(purchases).where("ID IS NOT NULL")
    events = touches.select("ID", "at", F.struct("at", "campaign_id").alias("touch"), F.lit(None).cast("long").alias("spend"))
    events = events.unionByName(
        baskets.select("ID", F.col("purchased_at").alias("at"), F.lit(None).cast(events.schema["touch"].dataType).alias("touch"), basket_amount().alias("spend"))
    ).withColumn("day", utc_day("at"))

    earlier = Window.partitionBy("ID").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("ID", "day").agg(F.max("touch").alias("touch")).withColumn(
        "touch", F.last("touch", ignorenulls=True).over(earlier)
    ).where("touch IS NOT NULL")
    carried = carried.select("ID", "touch.at", "touch", F.lit(None).cast("long").alias("spend"), "day")

    so_far = Window.partitionBy("ID", "day").orderBy("at", F.col("spend").isNotNull(), "touch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    credited = events.unionByName(carried).withColumn("touch", F.last("touch", ignorenulls=True).over(so_far))
    recent = F.unix_micros("at") - F.unix_micros("touch.at") <= days * MICROS_PER_DAY
    credited = credited.where("spend IS NOT NULL").withColumn("campaign_id", F.when(recent, F.col("touch.campaign_id")))
    per_customer = credited.groupBy("campaign_id", "ID").agg(F.count(F.lit(1)).alias("baskets"), F.sum("spend").alias("spend"))
    found = per_customer.select("campaign_id", "baskets", F.lit(1).alias("customers"), "spend")
    # Rows of zeros give every campaign, and the baskets of none, a row of their own.
    nobody = known.unionByName(known.agg(F.max(F.lit(None).cast("int")).alias("campaign_id")))
    zeros = nobody.selectExpr("campaign_id", "0L AS baskets", "0 AS customers", "0L AS spend")
    return found.unionByName(zeros).groupBy("campaign_id").agg(
        *[F.sum(c).alias(c) for c in ("baskets", "customers", "spend")]
    )


def campaign_purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    return purchase_attribution(
        read_table(spark, root, "purchases"), campaign_contact_latest(spark, root),
        read_table(spark, root, "site_visits"), read_table(spark, root, "campaigns"),
    )


def daily_totals(purchases: DataFrame) -> DataFrame:
    """Per UTC day and normalised channel: baskets, customers and category spend."""
    baskets = unique_purchases(purchases)
    spend = {
        "amt_wines": "spend_wines", "amt_fruits": "spend_fruits", "amt_meat": "spend_meat",
        "amt_fish": "spend_fish", "amt_sweets": "spend_sweets", "amt_gold": "spend_gold",
    }
    return baskets.groupBy(utc_day("purchased_at").alias("day"), normalised_label("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("baskets"),
        F.count_distinct("ID").alias("customers"),
        *[F.coalesce(F.sum(F.col(src).cast("long")), F.lit(0).cast("long")).alias(name) for src, name in spend.items()],
    )


def daily_purchase_totals(spark: SparkSession, root: str) -> DataFrame:
    return daily_totals(read_table(spark, root, "purchases"))


# --------------------------------------------------------------------- visits


def sessions_from_views(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of unique logged-in views (ID, visit_id, visited_at, page,
    campaign_id) split by more than ``gap_minutes`` of inactivity."""
    tagged = assign_sessions(views, "ID", "visited_at", "visit_id", gap_minutes)
    return tagged.groupBy("ID", "session_start").agg(
        F.max("visited_at").alias("session_end"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("page").alias("pages"),
        F.min("campaign_id").alias("campaign_id"),
    )


def sessions(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of logged-in page views split by more than ``gap_minutes`` idle."""
    views = unique_visits(visits).where(F.col("ID").isNotNull()).select(
        "ID", "visit_id", "visited_at", "page", "campaign_id"
    )
    return sessions_from_views(views, gap_minutes)


def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessionise logged-in views, write the sessions table and return it."""
    return run_table(sessions(read_table(spark, root, "site_visits")), "visit_sessions")


def recent_visits(session_table: DataFrame, as_of: dt.datetime = DEFAULT_VISITS_AS_OF,
                  days: int = VISIT_WINDOW_DAYS) -> DataFrame:
    """Per customer: sessions starting in the ``days`` before ``as_of`` and their views."""
    start = as_of - dt.timedelta(days=days)
    recent = session_table.where(
        (F.col("session_start") >= _utc_literal(start)) & (F.col("session_start") < _utc_literal(as_of))
    )
    return recent.groupBy("ID").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("views").cast("long").alias("page_views")
    )


def recent_visits_from_views(visits: DataFrame, as_of: dt.datetime = DEFAULT_VISITS_AS_OF,
                             days: int = VISIT_WINDOW_DAYS, gap_minutes: int = 30) -> DataFrame:
    """``recent_visits`` computed from raw views, reading only the views that can
    matter.

    Whether a view starts a session depends only on the view before it, so views
    more than one gap before the window cannot change any session that starts in
    the window; they are filtered out at the scan.
    """
    earliest = as_of - dt.timedelta(days=days) - dt.timedelta(minutes=gap_minutes)
    relevant = visits.where(F.col("visited_at") >= _utc_literal(earliest))
    return recent_visits(sessions(relevant, gap_minutes), as_of, days)


def monthly_web_visits(spark: SparkSession, root: str) -> DataFrame:
    return recent_visits_from_views(read_table(spark, root, "site_visits"))


def conversion(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per customer and month: page views, web baskets and their ratio.

    Views and baskets are tagged and unioned, then grouped once by (ID, month),
    instead of aggregating each side and joining.
    """
    v = unique_visits(visits).where(F.col("ID").isNotNull()).select(
        "ID", utc_month("visited_at").alias("month"), F.lit(1).alias("_view"), F.lit(0).alias("_web")
    )
    p = unique_purchases(purchases).where(
        F.col("ID").isNotNull() & (normalised_label("channel") == "web")
    ).select("ID", utc_month("purchased_at").alias("month"), F.lit(0).alias("_view"), F.lit(1).alias("_web"))
    grouped = v.unionByName(p).groupBy("ID", "month").agg(
        F.sum("_view").cast("long").alias("views"), F.sum("_web").cast("long").alias("web_purchases")
    )
    return grouped.withColumn("conversion", F.try_divide(F.col("web_purchases").cast("double"), F.col("views")))


def visit_to_purchase_conversion(spark: SparkSession, root: str) -> DataFrame:
    return conversion(read_table(spark, root, "site_visits"), read_table(spark, root, "purchases"))


def distinct_visitors_daily(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact distinct views and a HyperLogLog estimate of distinct
    logged-in customers (relative standard deviation ``rsd``).

    Copies are dropped by visit_id first, so views is a plain count and the
    HyperLogLog sketch is kept once per day and task; combining it with a
    distinct count in one aggregation would keep a sketch per (day, visit_id).
    """
    return unique_visits(visits).groupBy(utc_day("visited_at").alias("day")).agg(
        F.count(F.lit(1)).alias("views"),
        F.approx_count_distinct("ID", rsd).alias("customers_approx"),
    )


def approx_distinct_visitors_daily(spark: SparkSession, root: str) -> DataFrame:
    return distinct_visitors_daily(read_table(spark, root, "site_visits"))


def top_pages(visits: DataFrame, k: int = TOP_PAGES_PER_MONTH) -> DataFrame:
    """The ``k`` most viewed paths (page up to '?') per UTC month with view counts.

    Counts are exact partial-aggregated counts per (month, path), so they meet
    any approximation bound; only the top ``k`` per month are kept, with the
    window limit applied before the final shuffle.
    """
    path = F.substring_index(F.col("page"), "?", 1)
    counts = unique_visits(visits).groupBy(utc_month("visited_at").alias("month"), path.alias("path")).agg(
        F.count(F.lit(1)).alias("views_approx")
    )
    w = Window.partitionBy("month").orderBy(F.col("views_approx").desc(), F.col("path"))
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .drop("_rank")
        .orderBy("month", F.col("views_approx").desc())
    )


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    return top_pages(read_table(spark, root, "site_visits"))


# ----------------------------------------------------------- activity profile


def activity_profile(curated: DataFrame, rollup: DataFrame, recent: DataFrame, flags: DataFrame) -> DataFrame:
    """One row per curated customer with basket, visit and contact activity.

    The four inputs are projected to a common shape, unioned and grouped once by
    ID, so the profile costs one shuffle however many sources feed it.
    """
    def shaped(df, customer=None, spend=None, resp=None, baskets=None, bspend=None, visits=None, accepts=None):
        nul_l = F.lit(None).cast("long")
        return df.select(
            "ID",
            (customer if customer is not None else F.lit(False)).alias("_customer"),
            (spend if spend is not None else nul_l).alias("GastoTotal"),
            (resp if resp is not None else F.lit(None).cast("int")).alias("Resposta"),
            (baskets if baskets is not None else nul_l).alias("baskets"),
            (bspend if bspend is not None else nul_l).alias("basket_spend"),
            (visits if visits is not None else nul_l).alias("visits_30d"),
            (accepts if accepts is not None else nul_l).alias("contact_accepts"),
        )

    spend_total = sum(F.col(c) for c in AMOUNT_COLUMNS.values())
    parts = [
        shaped(curated, customer=F.lit(True), spend=F.col("GastoTotal"), resp=F.col("Resposta")),
        shaped(rollup, baskets=F.col("baskets"), bspend=spend_total),
        shaped(recent, visits=F.col("visits")),
        shaped(flags.where(F.col("contact_flag") == 1), accepts=F.lit(1).cast("long")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    zero = F.lit(0).cast("long")
    return (
        union.groupBy("ID")
        .agg(
            F.max("_customer").alias("_customer"),
            F.max("GastoTotal").alias("GastoTotal"),
            F.max("Resposta").alias("Resposta"),
            F.coalesce(F.sum("baskets"), zero).alias("baskets"),
            F.coalesce(F.sum("basket_spend"), zero).alias("basket_spend"),
            F.coalesce(F.sum("visits_30d"), zero).alias("visits_30d"),
            F.coalesce(F.sum("contact_accepts"), zero).alias("contact_accepts"),
        )
        .where("_customer")
        .drop("_customer")
    )


def customer_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return activity_profile(
        curated_frame(spark, root),
        customer_purchase_rollup(spark, root),
        monthly_web_visits(spark, root),
        campaign_acceptance_flags(spark, root),
    )
