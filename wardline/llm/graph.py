"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import checkpoint_dir


def find_roots(parents: DataFrame, count: str = "steps") -> DataFrame:
    """Replace each node's parent by the root that parents lead to, with the number of steps there.

    ``parents`` has node and parent; a root is its own parent, and there are no
    circles.  The way left halves in every pass, and only nodes still on their way
    take part in the next.
    """
    parents = parents.select("node", "parent", F.when(F.col("node") == F.col("parent"), 0).otherwise(1).cast("long").alias(count))
    done, left = None, parents
    while True:
        known = left if done is None else done.union(left)
        above = known.select(F.col("node").alias("parent"), F.col("parent").alias("root"), F.col(count).alias("further"))
        step = left.join(above, "parent").select("node", "parent", "root", (F.col(count) + F.col("further")).alias(count)).checkpoint()
        arrived = step.filter("root = parent").select("node", F.col("root").alias("parent"), count)
        done = arrived if done is None else done.union(arrived)
        left = step.filter("root != parent").select("node", F.col("root").alias("parent"), count)
        if left.isEmpty():
            return done


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns a and b) can reach: node, component.

    Every node takes the smallest of itself and its neighbours as its parent, and
    all nodes under one root merge into it.  Links between merged nodes vanish, so
    the graph shrinks in every pass until no link is left.  Passes only group and
    join, so neither a node with very many links nor a huge component gathers in
    one task.  Nodes without links to others are absent.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").filter("a != b").distinct().checkpoint()
    found = None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "near")
        parents = find_roots(both.groupBy("node").agg(F.least("node", F.min("near")).alias("parent"))).select("node", "parent")
        if found is None:
            found = parents.toDF("node", "component")
        else:
            merged = parents.toDF("component", "parent")
            found = found.join(merged, "component", "left").select("node", F.coalesce("parent", "component").alias("component")).checkpoint()
        links = links.join(parents.toDF("a", "x"), "a").join(parents.toDF("b", "y"), "b").filter("x != y")
        links = links.select(F.col("x").alias("a"), F.col("y").alias("b")).distinct().checkpoint()
        if links.isEmpty():
            return found
