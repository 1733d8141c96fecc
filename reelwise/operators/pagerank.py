"""Item PageRank and the item-to-item transition graph built from consecutive plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from reelwise.functions.parsing import evaluate_once
from reelwise.functions.times import parse_time
from reelwise.operators.groups import prepare_for_skew_join, pair_consecutive_values
from reelwise.operators.plays import UNKNOWN_USER
from reelwise.sources.scratch import materialize

ITERATIONS = 10
DAMPING = 0.85
BASE_RANK = 0.15

# Maximum number of item ranks (16 bytes each) to broadcast. Larger graphs use a shuffle join.
MAX_BROADCAST_RANKS = 2_000_000
# Iterations between lineage truncations. Iterations within an interval reuse any edge shuffle.
_CHECKPOINT_INTERVAL = 5


def page_rank(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    broadcast_threshold: int = MAX_BROADCAST_RANKS,
) -> DataFrame:
    """Compute unnormalized PageRank over ``source``/``target`` edges, counting duplicate edges.

    Only items that received a contribution in the last iteration are ranked. The rank of dangling
    nodes (items without outgoing edges) is not redistributed.
    """
    weighted_edges = materialize(
        edges.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    endpoints = weighted_edges.select("source", "weight").union(
        weighted_edges.select("target", lit(0))
    )
    out_degrees = materialize(
        endpoints.groupBy("source").agg(F.sum("weight").alias("degree"))
    )
    can_broadcast = out_degrees.count() <= broadcast_threshold

    def join_on_source(edge_df: DataFrame, node_df: DataFrame) -> DataFrame:
        """Use a broadcast or shuffle hash join, so edges need no sort and skewed keys can be split."""
        build_side = (
            broadcast(node_df)
            if can_broadcast
            else prepare_for_skew_join(node_df).hint("shuffle_hash")
        )
        return edge_df.join(build_side, "source")

    transition_prob = (col("weight") / col("degree")).alias("share")
    transitions = materialize(
        join_on_source(weighted_edges, out_degrees).select(
            "source", "target", transition_prob
        )
    )

    ranks = out_degrees.filter(col("degree") > 0).select(
        "source", lit(1.0).alias("page_rank")
    )
    next_rank = BASE_RANK + DAMPING * F.sum(col("page_rank") * col("share"))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
        updated_ranks = (
            join_on_source(transitions, ranks).groupBy("target").agg(next_rank)
        )
        ranks = updated_ranks.toDF("source", "page_rank")
    return ranks.toDF("item_id", "page_rank")


def build_transition_edges(actions: DataFrame) -> DataFrame:
    """Build an edge for each pair of consecutive plays of different items by an identified user.

    Duplicate plays sort next to each other and produce no edge, so no deduplication is needed.
    """
    plays = (
        actions.filter((col("sn") != UNKNOWN_USER) & col("item_id").isNotNull())
        .select(
            "sn",
            "item_id",
            evaluate_once(parse_time(col("action_time"))).alias("acted_at"),
        )
        .filter(col("acted_at").isNotNull())
    )
    transitions = pair_consecutive_values(
        plays, "sn", ["acted_at", "item_id"], "item_id"
    )
    return transitions.filter(col("earlier") != col("later")).toDF("source", "target")
