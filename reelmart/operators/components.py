"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each node is
merged into its neighbour with the smallest hash, and the process repeats on the contracted graph.
Each iteration removes a roughly constant fraction of the nodes, so even a long chain converges
quickly. Only aggregations and joins are used, so no task has to hold all of a node's neighbours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelmart.operators.rows import explode_records, make_struct
from reelmart.sources.folders import delete_materialized, materialize

# The first iterations rank by id instead of hash. This collapses a star centred on its smallest
# node in one iteration, where hashing would only halve it, but does little for a chain of
# ascending ids.
PASSES_BY_ID = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node with an edge (`a`, `b`) to another node.

    A component's id is one of its nodes, not necessarily the smallest.
    """
    leader_mappings = []
    current_edges = materialize(_simplify_edges(edges))
    while not current_edges.isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(current_edges, len(leader_mappings)))
        )
        previous_edges = current_edges
        current_edges = materialize(
            _simplify_edges(_contract_edges(current_edges, leader_mappings[-1]))
        )
        delete_materialized(previous_edges)

    components = current_edges.toDF("node", "component")
    for leaders in reversed(leader_mappings):
        components = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's `leader`: the lowest-ranked among itself and its neighbours."""

    def rank(node: str) -> Column:
        by_id = iteration < PASSES_BY_ID
        return col(node) if by_id else xxhash64(lit(iteration), node)

    leader = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode_records(
            *[make_struct(node=col(endpoint), leader=leader) for endpoint in "ab"]
        )
    )
    return candidates.groupBy("node").agg(
        min_by("leader", rank("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .select(col("leader_a").alias("a"), col("leader_b").alias("b"))
    )
