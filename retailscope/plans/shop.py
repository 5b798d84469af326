"""Web-shop jobs over the click stream: sessions, the purchase funnel, products viewed together.

Clicks are ordered per visitor by (``clicked_at``, ``click_id``), a position that also
compares clicks of one session.  What happened in which order is therefore read
from smallest and greatest positions, plain partial aggregates, and no task has
to walk through a long session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import normalised_label, utc_month
from ..operators.ranking import top_k_per_group
from ..operators.sessions import assign_sessions
from ..operators.timeline import nearest_known
from ..sources.tables import read_table
from ..storage import run_table

SESSION = ["visitor_id", "session_start"]
RELATED_ITEMS = 10
#: Items of a session that one task pairs with the session's other items.
PAIRED_ITEMS = 200


def click_sessions(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per click with its session's start, its position (``at``) and its plain step name.

    Re-delivered copies count once.  A pause of exactly ``gap_minutes`` stays in the session.
    """
    tagged = assign_sessions(clicks.dropDuplicates(["click_id"]), "visitor_id", "clicked_at", "click_id", gap_minutes)
    return tagged.withColumns({"at": F.struct("clicked_at", "click_id"), "step": normalised_label("step")})


def _at(step: str) -> Column:
    return F.when(F.col("step") == step, F.col("at"))


def funnel(clicks: DataFrame, purchases: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per UTC month: sessions, and those that reach a product, then the basket, then a web purchase.

    Each stage must come after the one before; what lies between doesn't matter.  An
    order counts when its basket is a known web purchase.
    """
    tagged = click_sessions(clicks, gap_minutes).select(*SESSION, "at", "step", "purchase_id")
    tagged = run_table(tagged, "click_sessions")
    web = purchases.where(normalised_label("channel") == "web").select("purchase_id")
    # The first product decides which baskets count, the first such basket which orders do.
    first = tagged.groupBy(*SESSION).agg(F.min(_at("product")).alias("product"))
    baskets = tagged.where("step = 'basket'").join(first.where("product IS NOT NULL"), SESSION).where("at > product")
    orders = tagged.where("step = 'order' AND purchase_id IS NOT NULL").join(web, "purchase_id", "left_semi")
    nothing = F.lit(None).cast(tagged.schema["at"].dataType)
    stages = first.select(*SESSION, "product", nothing.alias("basket"), nothing.alias("order"))
    stages = stages.unionByName(baskets.select(*SESSION, nothing.alias("product"), F.col("at").alias("basket"), nothing.alias("order")))
    stages = stages.unionByName(orders.select(*SESSION, nothing.alias("product"), nothing.alias("basket"), F.col("at").alias("order")))
    reached = stages.groupBy(*SESSION).agg(F.min("product").alias("product"), F.min("basket").alias("basket"), F.max("order").alias("order"))
    return reached.groupBy(utc_month("session_start").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("product").alias("product_sessions"),
        F.count("basket").alias("basket_sessions"),
        F.count_if(F.col("order") > F.col("basket")).alias("purchase_sessions"),
    )


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel(read_table(spark, root, "shop_clicks"), read_table(spark, root, "purchases"))


def viewed_together(clicks: DataFrame, k: int = RELATED_ITEMS, gap_minutes: int = 30) -> DataFrame:
    """For every item the ``k`` items that most sessions viewed with it, and their share of its sessions.

    A session's items are dealt into lots of about ``PAIRED_ITEMS``, and each lot is paired
    with the whole session by a task of its own, so a very long session is shared out.
    Pairs are counted where they arise before they are shuffled.
    """
    viewed = click_sessions(clicks, gap_minutes).where("step = 'product' AND item IS NOT NULL").select(*SESSION, "item").distinct()
    sizes = F.count(F.lit(1)).over(Window.partitionBy(*SESSION))
    viewed = run_table(viewed.withColumn("lots", F.ceil(sizes / PAIRED_ITEMS)), "viewed_items")
    lots = viewed.select(*SESSION, F.col("item").alias("other"), F.pmod(F.xxhash64("item"), "lots").alias("lot"))
    whole = viewed.select(*SESSION, "item", F.explode(F.expr("sequence(0L, lots - 1)")).alias("lot"))
    pairs = whole.join(lots, [*SESSION, "lot"]).where("item < other").groupBy("item", "other").agg(F.count(F.lit(1)).alias("sessions"))
    both = pairs.select("item", F.col("other").alias("related_item"), "sessions").union(pairs.select("other", "item", "sessions"))
    best = top_k_per_group(both, "item", [F.desc("sessions"), F.asc("related_item")], k, "rank")
    totals = viewed.groupBy("item").agg(F.count(F.lit(1)).alias("total"))
    return best.join(totals, "item").select("item", "related_item", "rank", "sessions", (F.col("sessions") / F.col("total")).alias("share"))


def product_also_viewed(spark: SparkSession, root: str) -> DataFrame:
    return viewed_together(read_table(spark, root, "shop_clicks"))


def product_interest(clicks: DataFrame) -> DataFrame:
    """Products that each customer viewed, with views from before logging in.

    A click without a customer belongs to the one who logs in next on the same browser,
    or else to the last one who was logged in there.
    """
    owned = nearest_known(clicks.dropDuplicates(["click_id"]), "visitor_id", ["clicked_at", "click_id"], "ID", "owner")
    viewed = owned.where((normalised_label("step") == "product") & F.col("item").isNotNull() & F.col("owner").isNotNull())
    return viewed.groupBy(F.col("owner").alias("ID"), "item").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("ID").isNull()).alias("anonymous_views"),
        F.max("clicked_at").alias("last_viewed_at"),
    )


def customer_product_interest(spark: SparkSession, root: str) -> DataFrame:
    return product_interest(read_table(spark, root, "shop_clicks"))


def abandoned_baskets(tagged: DataFrame) -> DataFrame:
    """Sessions of ``click_sessions`` whose last basket page no order follows.

    Adds ``session_end``, the time of the session's last click.  ``ID`` is the smallest customer
    known in the session, ``items`` the number of different products viewed.
    """
    found = tagged.groupBy(*SESSION).agg(
        F.max(_at("basket")).alias("basket"), F.max(_at("order")).alias("order"), F.max("clicked_at").alias("session_end"),
        F.min("ID").alias("ID"), F.count_distinct(F.when(F.col("step") == "product", F.col("item"))).alias("items"),
    )
    left = found.where((F.col("basket").isNotNull()) & (F.col("order").isNull() | (F.col("order") < F.col("basket"))))
    return left.select("visitor_id", F.col("basket.clicked_at").alias("basket_at"), "ID", "items", "session_end")
