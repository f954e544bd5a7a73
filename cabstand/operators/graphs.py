"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to the shared scratch directory, which truncates lineage and limits
recomputation after executor loss to one iteration. Every algorithm runs until its result is exact
or has converged within the given tolerance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.operators.frames import get_shuffle_partitions
from cabstand.operators.joins import broadcast_if_small
from cabstand.sources.filesystem import materialize

STEPS_PER_PASS = 10
# Up to this many nodes, path doubling is cheap and saves most of the iterations.
DOUBLING_NODES = 400


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct `source` and `target` values as `node`."""
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, normalized to sum to 1.

    With probability `damping`, the random walk follows an edge in proportion to its `weight`.
    Otherwise, and always from a dangling node, it teleports to a random node. Iteration stops once
    the relative L1 change in scores is within `tolerance`.
    """
    transition_prob = (
        damping * F.col("weight") / F.sum("weight").over(Window.partitionBy("source"))
    )
    edge_probs = edges.select("source", "target", transition_prob.alias("chance"))
    nodes = (
        edges.selectExpr(
            f"stack(2, source, 1 - {damping}D, target, 1D) AS (source, jumps)"
        )
        .groupBy("source")
        .agg(F.min("jumps").alias("jumps"))
    )
    # A zero-probability self-loop keeps each node in every step's result and carries its teleport
    # probability (`jumps`), so a step needs only one join and one aggregation.
    self_loops = nodes.withColumns({"target": F.col("source"), "chance": F.lit(0.0)})
    transitions = broadcast_if_small(
        materialize(edge_probs.unionByName(self_loops, allowMissingColumns=True))
    )
    state = nodes.withColumns({"score": F.lit(1.0), "previous": F.lit(0.0)})
    while True:
        agg_exprs = ("sum(score)", "avg(score * jumps)", "sum(abs(score - previous))")
        total, teleport_score, delta = state.selectExpr(*agg_exprs).first()
        if total is None or delta <= tolerance * total:
            return state.select("source", F.col("score") / F.lit(total)).toDF(
                "node", "score"
            )
        state = state.withColumn("previous", F.col("score"))
        for _ in range(STEPS_PER_PASS):
            state = (
                state.drop("jumps")
                .join(transitions, "source")
                .groupBy(F.col("target").alias("source"))
                .agg(
                    (F.expr("sum(score * chance)") + teleport_score).alias("score"),
                    F.expr("max(jumps) AS jumps"),
                    F.expr(
                        "max(previous) FILTER (WHERE jumps IS NOT NULL) AS previous"
                    ),
                )
            )
        state = materialize(state)


def pointer_components(pointers: DataFrame) -> DataFrame:
    """Find the connected `component` of each `node`, given exactly one `target` per node.

    All paths in a component lead to the same cycle, whose minimum node is the component ID. Pointer
    jumping doubles the distance each iteration, so a chain of length n takes about log2(n) of them.
    """
    state = materialize(
        pointers.select("node", "target", F.col("node").alias("lowest"))
    )
    num_targets = None
    while True:
        successors = state.selectExpr(
            "node AS target", "target AS further", "lowest AS component"
        )
        joined_df = state.drop("component").join(
            broadcast_if_small(successors), "target"
        )
        state = materialize(
            joined_df.selectExpr(
                "node",
                "further AS target",
                "least(lowest, component) AS lowest",
                "component < lowest AS lowered",
                "component",
            )
        )
        prev_num_targets = num_targets
        num_targets, num_updated = state.agg(
            F.count_distinct("target"), F.count_if("lowered")
        ).first()
        # The set of targets stops shrinking once every target is on a cycle.
        if num_targets == prev_num_targets and not num_updated:
            return state.select("node", "component")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum `cost`, and the fewest `hops` at that cost, for all connected node pairs.

    Edges must have a positive integer `cost`. Each iteration extends only the paths improved by the
    previous one, so the work decreases as the result converges.
    """
    # Encode path length as cost * scale + hops, so one integer orders by cost and then by hops.
    scale = get_nodes(edges).count() + 1
    length = (F.col("cost") * scale + 1).alias("length")
    improved = F.lit(True).alias("improved")
    paths = edges.filter("source <> target").select(
        "source", "target", length, improved
    )
    while not paths.filter("improved").isEmpty():
        # In large graphs, extend paths only by single edges with no known shorter alternative.
        segments = (
            paths if scale <= DOUBLING_NODES else paths.filter(f"length % {scale} = 1")
        )
        next_segments = broadcast_if_small(
            segments.drop("improved").toDF("target", "next", "step")
        )
        candidate_paths = (
            paths.filter("improved")
            .repartition(get_shuffle_partitions(paths), "source")
            .join(next_segments, "target")
            .filter("source <> next")
            .selectExpr("source", "next AS target", "length + step AS length")
        )
        known_paths = paths.selectExpr("source", "target", "length", "length AS known")
        paths = materialize(
            known_paths.unionByName(candidate_paths, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                F.min("length").alias("length"),
                (~F.min("length").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
    cost = f"length DIV {scale} AS cost"
    hops = f"CAST(length % {scale} AS INT) AS hops"
    return paths.selectExpr("source", "target", cost, hops)
