"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.workspace import Workspace


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """``node`` and ``root``, the least node that links lead to, for every linked node.

    ``links`` has two columns of comparable values. Each round points every node's
    larger neighbours, then its smaller ones, to the least of them; it ends when a
    round changes nothing. A node with many links is aggregated before the shuffle
    and its join can be split. ``space`` keeps the links between rounds.
    """
    left, right = links.columns
    stars = links.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    ).where("node <> root")
    stars = space.keep(stars.distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.col("least").alias("root")
        )
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root")
        )
        stars = space.keep(smaller.where("node <> root").distinct())
