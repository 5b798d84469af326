"""Connected components of a link table, by alternating star contractions.

Every link is kept as (node, smaller node).  A round first hangs the larger
neighbours of each node on the smallest node it knows, then hangs all smaller
neighbours there too.  Trees collapse into stars in a number of rounds that grows
with the logarithm of the longest chain, not with its length.  Both steps are a
partially aggregated ``min`` per node and a join that adaptive execution can
split, so a node with very many links costs one partial row per task.  Each
round is checkpointed to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("node").agg(F.min("near").alias("root"))


def star_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every linked node; ``component`` is the smallest node it reaches.

    ``links`` holds pairs of one kind of node; nulls and self-links are ignored.
    """
    a, b = F.col(left), F.col(right)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct().checkpoint()
    known = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == known:
            return stars.select("node", F.col("near").alias("component")).union(
                stars.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            )
        known = state
        both = stars.union(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        hung = (
            both.where("near > node")
            .join(_smallest(both), "node")
            .select(F.col("near").alias("node"), F.least("node", "root").alias("near"))
            .distinct()
        )
        roots = _smallest(hung)
        stars = (
            hung.join(roots, "node")
            .where("near > root")
            .select(F.col("near").alias("node"), F.col("root").alias("near"))
            .union(roots.select("node", F.col("root").alias("near")))
            .distinct()
            .checkpoint()
        )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(right, component) for a two-sided link table such as (identity, customer ID).

    Right nodes that share a left node belong together; ``component`` is the
    smallest ``right`` value that each one reaches.  A left node links its right
    nodes through the smallest of them, so no pairs within a group are formed.
    """
    links = links.select(left, right).distinct()
    hubs = links.groupBy(left).agg(F.min(right).alias("_hub"))
    found = star_components(links.join(hubs, left), right, "_hub")
    nodes = links.select(right).distinct()
    return nodes.join(found.withColumnRenamed("node", right), right, "left").withColumn(
        "component", F.coalesce("component", F.col(right))
    )
