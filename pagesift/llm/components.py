"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from pagesift.operators.joins import lookup_join
from pagesift.workspace import checkpoint, release_checkpoints

_EDGE_BYTES = 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its connected component.

    ``edges`` has two integer columns. Each iteration attaches every node to its smallest neighbour, applies
    pointer jumping, and redirects the remaining edges to their endpoints' parents (Liu and Tarjan, 2019).
    The edge count never grows, and a path of length n converges in O(log n) iterations.
    """
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    edges = checkpoint(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        )
    )
    estimated_bytes = _EDGE_BYTES * edges.count()
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        edges_with_parents = lookup_join(
            edges, parents, "node", "inner", estimated_bytes
        )
        edges_with_parents = lookup_join(
            edges_with_parents,
            parents.toDF("root", "above"),
            "root",
            "left",
            estimated_bytes,
        )
        updated_edges = edges_with_parents.selectExpr(
            "if(root = parent, node, parent) AS one",
            "coalesce(above, root) AS other",
            "root != parent OR above IS NOT NULL AS moved",
        ).filter("one != other")
        grouped_edges = updated_edges.groupBy(
            greatest("one", "other").alias("node"), least("one", "other").alias("root")
        )
        previous_edges = edges
        edges = checkpoint(grouped_edges.agg(F.max("moved").alias("moved")))
        release_checkpoints(previous_edges)
        if not edges.filter("moved").count():
            return edges.drop("moved")
