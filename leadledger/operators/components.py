"""Find connected components using small-star steps and pointer jumping.

Every edge points from a larger node to a smaller one, and a node's parent is its minimum neighbour.
Each iteration reconnects a node's other smaller neighbours to its parent, as in Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), then redirects every edge to its target's
parent. Path lengths halve with each iteration, and the edge count never grows.

High-degree nodes do not cause task skew: parents are computed by aggregation and materialized
before being joined back, so that Spark can split the skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least, lit

from leadledger.operators.checkpoints import materialize_columns


def find_component_roots(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` in an edge list to its ``root``, the component's minimum node."""
    edges = materialize_columns(
        df.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
            lit(True).alias("moved"),
        ).filter("node <> root")
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize_columns(_contract_edges(edges))
    return edges.drop("moved")


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = materialize_columns(
        edges.groupBy("node").agg(F.min("root").alias("parent"))
    )
    return (
        edges.join(parents, "node")
        .join(parents.toDF("parent", "grandparent"), "parent", "left")
        .selectExpr(
            "if(root = parent, node, root) AS node",
            "coalesce(grandparent, parent) AS root",
            "root <> parent OR grandparent IS NOT NULL AS moved",
        )
        .groupBy("node", "root")
        .agg(bool_or("moved").alias("moved"))
    )
