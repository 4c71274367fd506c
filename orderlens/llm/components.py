"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import write_shared


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node in ``edges`` (columns ``a`` and ``b``, long).

    Returns ``node`` and ``component``, the smallest node that is linked to it over any number of edges.
    Each round gives a node the smallest label among its neighbours and then that label's own label, so
    long chains shorten by about half each time. Rounds are written to the shared checkpoint folder.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct()
    both = write_shared(both, "component-edges")
    near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    labels = write_shared(near.select("node", F.least("node", "b").alias("component")), "components")
    while True:
        offered = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        lowest = labels.union(offered).groupBy("node").agg(F.min("component").alias("component"))
        up = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        jumped = lowest.join(up, "component").select("node", F.least("component", "above").alias("component"))
        new = write_shared(jumped, "components")
        changed = new.join(labels.withColumnRenamed("component", "old"), "node").filter("component <> old")
        if changed.isEmpty():
            return new
        labels = new
