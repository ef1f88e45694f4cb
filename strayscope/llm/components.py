"""Connected components using only joins and aggregations. Edges and labels are never collected to the driver."""

from pyspark.sql import DataFrame

from strayscope.functions.expressions import aggregate
from strayscope.operators.lookup import salted_join
from strayscope.settings import GROUP_ROWS
from strayscope.sources.workspace import materialize, scratch_tables


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each non-root ``node`` with its ``root``, the smallest node in its component.

    A node's parent is the minimum of its smaller neighbours. Each iteration redirects the parent edge
    to the grandparent, and every other edge to the parents of its endpoints (Liu and Tarjan, 2019).
    The edge count never grows, and even a long chain becomes a star in a logarithmic number of iterations.
    Every iteration is checkpointed to shared storage, so losing an executor only reruns a few tasks.
    """
    with scratch_tables(edges_df.sparkSession) as checkpoint:
        while True:
            oriented_df = edges_df.selectExpr(
                "greatest(a, b) AS high", "least(a, b) AS low"
            )
            edges_df = checkpoint(oriented_df.where("high != low").distinct())
            endpoints_df = edges_df.selectExpr(
                "inline(array((high AS node, low AS lower), (low AS node, NULL AS lower)))"
            )
            nodes_df = checkpoint(
                aggregate(
                    endpoints_df,
                    ["node"],
                    {"parent": "min(lower)", "degree": "count(*)"},
                )
            )
            n_unconverged, max_degree = nodes_df.selectExpr(
                "count_if(parent IS NOT NULL AND degree > 1)", "max(degree)"
            ).first()
            if not n_unconverged:
                return materialize(edges_df.toDF("node", "root"))
            edges_df = _contract_edges(
                edges_df,
                nodes_df,
                has_hot_node=max_degree > GROUP_ROWS.of(edges_df.sparkSession),
            )


def _contract_edges(
    edges_df: DataFrame, nodes_df: DataFrame, has_hot_node: bool
) -> DataFrame:
    for endpoint in ("high", "low"):
        parents_df = nodes_df.where("parent IS NOT NULL").selectExpr(
            f"node AS {endpoint}", f"parent AS {endpoint}_parent"
        )
        edges_df = (
            salted_join(edges_df, parents_df, [endpoint], "left")
            if has_hot_node
            else edges_df.join(parents_df, endpoint, "left")
        )
    return edges_df.selectExpr(
        "IF(low = high_parent, high, high_parent) AS a",
        "coalesce(low_parent, low) AS b",
    )
