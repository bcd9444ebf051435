"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from tradebook.llm.scratch import Scratch
from tradebook.operators.skew import salted_join


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Update ``edges`` (``node``, and a smaller ``parent``) until each parent is its component's minimum node.

    The minimum node has no row of its own. Each iteration hooks a node's other parents onto its minimum
    parent and then applies pointer jumping. This halves path lengths, so the iteration count is logarithmic.
    """
    edges = changed_edges = scratch.table(edges.select("node", "parent").distinct())
    while not changed_edges.isEmpty():
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        is_non_min_parent = col("parent") != col("lowest")
        hooked_edges = edges.join(min_parents, "node").select(
            when(is_non_min_parent, col("parent")).otherwise(col("node")).alias("node"),
            col("lowest").alias("parent"),
            is_non_min_parent.alias("moved"),
        )
        edges = scratch.table(
            salted_join(
                hooked_edges,
                min_parents.toDF("parent", "grandparent"),
                ["parent"],
                ["node"],
                "left",
            )
            .groupBy("node", coalesce("grandparent", "parent").alias("parent"))
            .agg(bool_or(col("moved") | col("grandparent").isNotNull()).alias("moved"))
        )
        changed_edges = edges.filter("moved")
    return edges.select("node", "parent")
