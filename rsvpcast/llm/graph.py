"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpcast.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long).

    ``component`` is the smallest node that can be reached. Each step gives a
    node the smallest label among itself, its neighbours and the node that its
    label names, so chains shorten by a factor per step. Steps end when no
    label changes.
    """
    both = edges.filter("a <> b").select("a", "b")
    both = saved(both.union(both.select("b", "a")).distinct(), "edges")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        target = labels.select(F.col("node").alias("named"), F.col("component").alias("further"))
        far = labels.join(target, F.col("component") == F.col("named")).select("node", F.col("further").alias("component"))
        before = F.lit(None).cast("long")
        offers = labels.select("node", "component", F.col("component").alias("before"))
        offers = offers.union(near.withColumn("before", before)).union(far.withColumn("before", before))
        labels = saved(offers.groupBy("node").agg(F.min("component").alias("component"), F.max("before").alias("before")), "labels")
        if labels.filter("component <> before").isEmpty():
            return labels.select("node", "component")
