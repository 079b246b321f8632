"""Connected components and PageRank over edge tables.

High-degree nodes are sharded across tasks to avoid skew. Both algorithms periodically write their state to the
shared checkpoint directory, so losing an executor only recomputes the steps since the last checkpoint. Each
checkpoint is released once the next is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wishlens.scaling.scratch import materialize, materialize_with_totals, release
from wishlens.scaling.skew import (
    SHARD_ROWS,
    assign_shards,
    hot_keys_from_counts,
    join_sharded,
    with_shard_count,
)

# Number of PageRank steps between checkpoints.
STEPS_PER_PASS = 8

# Self-loop probability of the teleport node. It does not change the result, but prevents scores from
# oscillating between the teleport node and dangling nodes.
_TELEPORT_DELAY = 0.4


def connected_components(
    edges: DataFrame, max_passes: int = 100, edges_per_shard: int = SHARD_ROWS
) -> DataFrame:
    """Return (node, component) for the (node, other) edges. A component's ID is its smallest node.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond", which need a logarithmic number of passes even for a long chain.
    """
    links = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).filter("node != other")
    previous_checkpoints: tuple[DataFrame, ...] = ()
    for _ in range(max_passes):
        links = materialize(links.distinct())
        release(*previous_checkpoints)
        bidirectional = links.unionByName(links.toDF("other", "node"))
        # Converged once every component is a star: no node has both a smaller neighbour and degree > 1.
        hubs, totals = materialize_with_totals(
            bidirectional.groupBy("node").agg(
                F.expr("least(node, min(other)) AS hub"), F.count("*").alias("degree")
            ),
            unsettled=F.expr("count_if(hub < node AND degree > 1)"),
            ends=F.sum("degree"),
        )
        if not totals["unsettled"]:
            return hubs.selectExpr("node", "hub AS component")
        previous_checkpoints = (links, hubs)
        links = _run_star_steps(
            links,
            hubs,
            hot_keys_from_counts(
                hubs.select("node", "degree"), totals["ends"], edges_per_shard
            ),
        )
    raise RuntimeError(f"Connected components did not settle in {max_passes} passes")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_passes: int = 100,
    edges_per_shard: int = SHARD_ROWS,
) -> DataFrame:
    """Return (node, score) for every node in the (origin, target, weight) edges. Scores sum to 1.

    Teleport and dangling-node mass is distributed uniformly across all nodes. It is routed through a virtual
    null node, so each step is a plain join and sum with no total to collect on the driver. Iteration stops when
    the L1 change in scores over a pass is below ``tolerance``.
    """
    matrix = materialize(_build_transitions(edges, damping, edges_per_shard))
    scores = matrix.filter("origin IS NULL").selectExpr(
        "target AS node", "target_shards AS shards", "chance AS score"
    )
    for _ in range(max_passes):
        previous_checkpoint = scores
        previous_scores = scores.selectExpr(
            "node", "shards", "0D AS score", "score AS before"
        )
        for _ in range(STEPS_PER_PASS):
            scores = _propagate_scores(scores, matrix)
        scores, totals = materialize_with_totals(
            scores.unionByName(previous_scores, allowMissingColumns=True)
            .groupBy("node", "shards")
            .agg(F.sum("score").alias("score"), F.sum("before").alias("before")),
            change=F.expr("zeroifnull(sum(abs(score - before)))"),
            on_nodes=F.expr("sum(IF(node IS NULL, 0, score))"),
        )
        release(previous_checkpoint)
        if totals["change"] < tolerance:
            normalized_score = F.try_divide("score", F.lit(totals["on_nodes"] or 0.0))
            return scores.filter("node IS NOT NULL").select(
                "node", normalized_score.alias("score")
            )
    raise RuntimeError(
        f"PageRank did not converge in {max_passes * STEPS_PER_PASS} steps"
    )


def _run_star_steps(
    links: DataFrame, hubs: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Apply one large-star and one small-star step and return the resulting edges."""
    large_star = join_sharded(
        links, hubs.selectExpr("node AS other", "hub"), "other", hot_keys
    )
    min_hubs = large_star.groupBy("node").agg(F.min("hub").alias("least_hub"))
    small_star = join_sharded(large_star, min_hubs, "node", hot_keys)
    return small_star.selectExpr(
        "IF(hub = least_hub, node, hub) AS node", "least_hub AS other"
    )


def _build_transitions(
    edges: DataFrame, damping: float, edges_per_shard: int
) -> DataFrame:
    """Build the sparse transition probability matrix, including edges to and from the teleport node.

    Each transition is assigned to one shard of its origin and carries its target's shard count.
    """
    nodes, totals = materialize_with_totals(
        edges.selectExpr("stack(2, origin, weight, target, NULL) AS (origin, weight)")
        .groupBy("origin")
        .agg(F.sum("weight").alias("outflow"), F.count("weight").alias("degree")),
        count=F.count("*"),
        edges=F.zeroifnull(F.sum("degree")),
    )
    teleport_node = edges.sparkSession.range(0, 1, 1, 1).select(
        F.lit(None).alias("node")
    )
    degrees = nodes.select("origin", "degree").union(
        teleport_node.select("node", F.lit(totals["count"]))
    )
    hot_keys = hot_keys_from_counts(
        degrees, totals["edges"] + totals["count"], edges_per_shard
    )

    links = join_sharded(edges, nodes, "origin", hot_keys).select(
        "origin", "target", F.expr("weight / outflow") * damping
    )
    to_teleport = nodes.select(
        "origin", F.lit(None), F.when(F.isnull("outflow"), 1.0).otherwise(1 - damping)
    )
    from_teleport = nodes.select(
        F.lit(None), "origin", F.lit((1 - _TELEPORT_DELAY) / max(totals["count"], 1))
    )
    self_loop = teleport_node.select("node", "node", F.lit(_TELEPORT_DELAY))
    matrix = (
        links.union(to_teleport)
        .union(from_teleport)
        .union(self_loop)
        .toDF("origin", "target", "chance")
    )
    sharded = assign_shards(matrix, "origin", hot_keys).selectExpr(
        "origin", "shard AS origin_shard", "target", "chance"
    )
    return with_shard_count(sharded, "target", hot_keys, "target_shards")


def _propagate_scores(scores: DataFrame, transition_matrix: DataFrame) -> DataFrame:
    return (
        scores.selectExpr("node", "score", "explode(sequence(0, shards - 1)) AS shard")
        .join(transition_matrix, F.expr("node <=> origin AND shard = origin_shard"))
        .groupBy(F.expr("target AS node"), F.expr("target_shards AS shards"))
        .agg(F.expr("sum(score * chance) AS score"))
    )
