"""Groups of linked ids, found over links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurespark.plans.publish import published
from procurespark.session import run_folder


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group) for every id in ``links`` (columns a and b): the group is the smallest id that links lead to.

    In each pass every id takes the smallest group among its own and its neighbours', and then the group that this
    id itself has, so the length of the paths that remain at least halves in chains. Neighbours are reduced to their
    minimum, never gathered. Each pass is written to the shared working folder, so plans stay short and a
    lost executor repeats one pass at most. Links with a null end or to the id itself are ignored.
    """
    spark = links.sparkSession
    stored = lambda df, name: published(df, run_folder(spark, name))
    both = stored(links.where("a <> b").select("a", "b").unionByName(links.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                  "links")
    groups = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("group")), "groups")
    while True:
        near = both.join(groups.select(F.col("id").alias("b"), "group"), "b").groupBy(F.col("a").alias("id")).agg(F.min("group").alias("near"))
        lower = groups.join(near, "id").select("id", F.col("group").alias("before"), F.least("group", "near").alias("via"))
        # A group is named by an id, which may have found a smaller group by now.
        jump = groups.select(F.col("id").alias("via"), F.col("group").alias("further"))
        moved = stored(lower.join(jump, "via").select("id", "before", F.least("via", "further").alias("group")), "groups")
        groups = moved.select("id", "group")
        if moved.where("`group` <> before").isEmpty():
            return groups
