"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.session import materialise


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (a long, b long), as its smallest node.

    Returns node and component. Links may repeat and run either way; links with a
    null end are ignored, and a link from a node to itself only names the node.

    Each round joins every node to the neighbour that comes first in a random
    order, and goes on with the links between the nodes so joined. That leaves a
    fraction of the nodes each time, however long the chains. Nodes with very many
    links cost one partial aggregate and a join that adaptive execution can split.
    """
    links = links.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    least, most = F.least("a", "b"), F.greatest("a", "b")
    rest = materialise(links.select(least.alias("a"), most.alias("b")).filter("a < b").distinct())
    steps: list[DataFrame] = []
    while not rest.isEmpty():
        order = F.struct(F.xxhash64(F.lit(len(steps)), "other").alias("order"), F.col("other").alias("node"))
        ends = rest.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            rest.select("b", "a")
        )
        own = F.struct(F.xxhash64(F.lit(len(steps)), "node").alias("order"), F.col("node"))
        step = materialise(
            ends.groupBy("node")
            .agg(F.min(order).alias("first"))
            .select("node", F.least(own, "first")["node"].alias("parent"))
        )
        steps.append(step)
        joined = rest.join(step.toDF("a", "pa"), "a").join(step.toDF("b", "pb"), "b")
        least, most = F.least("pa", "pb"), F.greatest("pa", "pb")
        rest = materialise(joined.select(least.alias("a"), most.alias("b")).filter("a < b").distinct())

    # Follow the steps from each node to the one that stands for its component.
    found = nodes.withColumn("at", F.col("node"))
    for step in steps:
        found = found.join(step.toDF("at", "parent"), "at", "left").select(
            "node", F.coalesce("parent", "at").alias("at")
        )
    found = materialise(found)
    smallest = found.groupBy("at").agg(F.min("node").alias("component"))
    return found.join(smallest, "at").select("node", "component")
