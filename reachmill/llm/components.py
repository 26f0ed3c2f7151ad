"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from reachmill.operators.scaling import lookup
from reachmill.scratch import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `peer`) edges, map each non-root `node` to `root`, the smallest node in its component.

    Edges are directed toward their smaller endpoint. Each iteration reattaches all of a node's edges to the parent
    of its smallest neighbor, merging stars and halving paths in one step, until every component is a single star.
    Iterations are checkpointed, and joins are salted to handle the skew at the center of a large star.
    """
    directed = edges.select(
        greatest("node", "peer").alias("node"), least("node", "peer").alias("root")
    )
    edges = checkpoint(directed.filter(col("node") != col("root")).distinct())
    while True:
        parents = checkpoint(edges.groupBy("node").agg(F.min("root").alias("parent")))
        grandparents = parents.select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        ancestors = lookup(parents, grandparents, "parent", "left", salt_by=["node"])
        new_root = coalesce("grandparent", "parent")
        updated_edges = lookup(edges, ancestors, "node", salt_by=["root"]).select(
            when(col("root") == col("parent"), col("node"))
            .otherwise(col("root"))
            .alias("node"),
            new_root.alias("root"),
            (col("root") != new_root).alias("changed"),
        )
        edges = checkpoint(
            updated_edges.groupBy("node", "root").agg(F.max("changed").alias("changed"))
        )
        if not edges.agg(F.max("changed")).first()[0]:
            return edges.drop("changed")
