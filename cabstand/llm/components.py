"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.hot_keys import lookup_join
from cabstand.llm.runtime import checkpoint_rows


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each node to its component's smallest node, `root`.

    Roots have no output row. Each iteration points a node at the smallest neighbour of its edges'
    endpoints, roughly halving every path. A forest of stars passes the first convergence check.
    """
    max_node = F.greatest("node", "other")
    min_node = F.least("node", "other")
    edges_df = graph_df.filter(max_node > min_node).select(
        max_node.alias("node"), min_node.alias("other")
    )
    while True:
        # One shuffle deduplicates edges and finds each node's smallest neighbour (null `other`).
        grouped = edges_df.groupingSets([["node", "other"], ["node"]], "node", "other")
        aggregated_df = checkpoint_rows(grouped.agg(F.min("other").alias("root")))
        parents_df = aggregated_df.filter("other IS NULL").select("node", "root")
        distinct_edges_df = aggregated_df.filter("other IS NOT NULL").select(
            "node", "other"
        )
        with_parent_df = lookup_join(distinct_edges_df, parents_df, "node", "other")
        joined_df = lookup_join(
            with_parent_df, parents_df.toDF("other", "beyond"), "other", "node", "left"
        )
        node_parent = F.col("root")
        other_parent = F.coalesce("beyond", "other")
        if joined_df.filter(node_parent != other_parent).isEmpty():
            return parents_df
        hooked_node = F.explode(
            F.array("node", F.greatest(node_parent, other_parent))
        ).alias("node")
        edges_df = joined_df.select(
            hooked_node, F.least(node_parent, other_parent).alias("other")
        ).filter("node <> other")
