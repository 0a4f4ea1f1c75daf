"""Groups of addresses that links join, however long the chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.runtime import materialize


def alias_groups(links: DataFrame) -> DataFrame:
    """``url`` and ``alias_group`` (the smallest url that it is joined with, or
    itself) for every end of ``links`` (src, dst), whichever way they point.

    Every url points to a smaller one of its group. In each round a url and what
    it points to are offered the urls that its neighbours' pointers point to, and
    take the smallest; pointers are followed twice, so the rounds grow with the
    logarithm of the longest chain. Links with a NULL end are ignored."""
    links = links.where("src IS NOT NULL AND dst IS NOT NULL")
    links = materialize(links.select("src", "dst").unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "alias-links")
    groups = materialize(links.groupBy(F.col("src").alias("url")).agg(
        F.least(F.min("dst"), F.first("src")).alias("alias_group")), "alias-groups")
    while True:
        further = groups.select(F.col("url").alias("alias_group"), F.col("alias_group").alias("further"))
        known = groups.join(further, "alias_group").select("url", "alias_group", "further")
        offered = (links.join(known.select(F.col("url").alias("dst"), "further"), "dst")
                   .groupBy(F.col("src").alias("url")).agg(F.min("further").alias("offered")))
        both = known.join(offered, "url").withColumn("best", F.least("further", "offered"))
        smaller = materialize(
            both.select(F.explode(F.array(F.struct("url", "best"), F.struct(F.col("alias_group").alias("url"), "best")))
                        .alias("r")).select("r.*").groupBy("url").agg(F.min("best").alias("alias_group")),
            "alias-groups")
        old = groups.withColumnRenamed("alias_group", "old")
        if smaller.join(old, "url").where("alias_group != old").isEmpty():
            return groups
        groups = smaller
