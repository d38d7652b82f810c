"""Connected components of a graph held in two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    Each turn every node takes the smallest component among itself and its neighbours and
    then that component's own, so chains shorten by half and the number of turns grows with
    the log of the longest path.  Self-links and repeated links are harmless."""
    both = settle(links.unionByName(links.selectExpr("b a", "a b")).distinct(), "links")
    nodes = settle(both.groupBy("a").agg(F.min("b").alias("b")).selectExpr("a node", "least(a, b) component"), "components")
    while True:
        near = (both.join(nodes, both.b == nodes.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = nodes.join(near, nodes.node == near.a).select("node", F.least("component", "near").alias("new"), F.col("component").alias("old"))
        roots = nodes.selectExpr("node root", "component root_component")
        turned = settle(lower.join(roots, lower.new == roots.root, "left")
                        .select("node", F.least("new", F.coalesce("root_component", "new")).alias("component"), "old"), "components")
        nodes = turned.select("node", "component")
        if turned.where("component != old").isEmpty():
            return nodes
