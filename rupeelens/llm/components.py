"""Connected components of a table of links, without gathering them anywhere."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); a component is its smallest node.

    In every round a node takes the smallest component among its neighbours
    and then that node's own component, which doubles the distance a name has
    come. The rounds end when nothing changes; each is checkpointed.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("next")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("next")))
    named = both.groupBy("node").agg(F.least("node", F.min("next")).alias("component")).checkpoint()
    changed = 1
    while changed:
        of_next = named.select(F.col("node").alias("next"), F.col("component").alias("_next"))
        near = both.join(of_next, "next").groupBy("node").agg(F.min("_next").alias("_near"))
        taken = named.join(near, "node").select("node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new"))
        jump = named.select(F.col("node").alias("_new"), F.col("component").alias("_root"))
        round_ = taken.join(jump, "_new").select("node", F.col("_root").alias("component"), (F.col("_root") != F.col("_old")).alias("changed")).checkpoint()
        changed = round_.where("changed").count()
        named = round_.drop("changed")
    return named
