"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, long).

    ``component`` is the smallest node reachable. Each round a node takes the smallest label among
    its neighbours and then that label's own label, so long chains shorten quickly; rounds are
    written to the shared folder.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a")
                .agg(F.min("component").alias("_near")))
        hop = labels.select(F.col("node").alias("_via"), F.col("component").alias("_hop"))
        nearest = F.least("component", "_near")
        moved = (labels.join(near, labels["node"] == near["a"])
                 .select("node", F.col("component").alias("_old"), nearest.alias("component")))
        new = stored(moved.join(hop, moved["component"] == hop["_via"], "left").select(
            "node", "_old", F.least("component", F.coalesce("_hop", "component")).alias("component")), "labels")
        labels = new.select("node", "component")
        if new.where("component != _old").limit(1).count() == 0:
            return labels
