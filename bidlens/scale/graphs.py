"""Connected components and k-cores of undirected graphs, given as (`a`, `b`) edge lists.

Each iteration runs a few joins and stages its result; only counts are returned to the driver.
"""

from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from bidlens.functions.columns import alias_columns
from bidlens.scale import peeling
from bidlens.scale.joins import skew_join
from bidlens.scale.resident import CachedPartitionedTable
from bidlens.scale.staging import release_staged, stage_table, stage_with_metrics

cloudpickle.register_pickle_by_value(peeling)

# If k-core peeling needs more iterations than this, removals are cascading along a chain.
EXPECTED_ITERATIONS = 8


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return (node, degree) for every node with an edge. Edges must be distinct."""
    endpoints = edges.selectExpr("explode(array(a, b)) AS node")
    return endpoints.groupBy("node").agg(*alias_columns(degree="count(*)"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, members) per node with an edge; `component` is the minimum node ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the
    node with the lowest hash among itself and its neighbours, with a new seed in every iteration.
    The graph shrinks by a constant factor per iteration, so even a long chain converges quickly.
    """
    leader_mappings = []
    edges = stage_table(edges.select("a", "b"))
    for seed in count():
        rank_exprs = [
            f"named_struct('hash', xxhash64({seed}, {side}), 'node', {side})"
            for side in "ab"
        ]
        leaders = stage_table(
            edges.selectExpr(
                "explode(array(a, b)) AS node",
                f"least({', '.join(rank_exprs)}) AS best",
            )
            .groupBy("node")
            .agg(*alias_columns(leader="min(best).node"))
        )
        leader_mappings.append(leaders)
        previous_edges = edges
        for side in "ab":
            side_leaders = leaders.selectExpr(f"node AS {side}", f"leader AS to_{side}")
            edges = skew_join(edges, side_leaders, [side])
        edges, metrics = stage_with_metrics(
            edges.filter("to_a <> to_b")
            .selectExpr("least(to_a, to_b) AS a", "greatest(to_a, to_b) AS b")
            .distinct(),
            links="count(*)",
        )
        release_staged(previous_edges)
        if not metrics["links"]:
            break

    labels = leader_mappings[-1]
    for mapping in reversed(leader_mappings[:-1]):
        final_leaders = labels.selectExpr("node AS leader", "leader AS final")
        labels = skew_join(mapping, final_leaders, ["leader"], "left").selectExpr(
            "node", "coalesce(final, leader) AS leader"
        )
    labels = stage_table(labels)
    release_staged(edges, *leader_mappings)
    components = labels.groupBy("leader").agg(
        *alias_columns(component="min(node)", members="count(*)")
    )
    return skew_join(labels, components, ["leader"]).drop("leader")


def find_k_core_edges(
    edges: DataFrame, min_degree: int, max_task_edges: int = 1_000_000
) -> DataFrame:
    """Return the edges of the largest subgraph in which every node has degree >= `min_degree`.

    The edges are not reshuffled between iterations. Each iteration updates only the neighbours of
    newly removed nodes, and writes only nodes that have lost an edge. A long chain of removals
    would need one iteration per node, so once at most `max_task_edges` edges remain, a single task
    finishes the peeling.
    """
    degrees = stage_table(compute_degrees(edges))
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (source, node)")
    adjacency, totals = stage_with_metrics(
        skew_join(directed_edges, degrees, ["node"]), ends="count(*)"
    )
    node_state = degrees.filter(f"degree < {min_degree}").selectExpr(
        "*", "0L AS lost", "false AS told"
    )
    is_removed = f"degree - lost < {min_degree}"
    with CachedPartitionedTable(adjacency, "source") as cached_adjacency:
        for iteration in count(1):
            frontier = node_state.filter(f"{is_removed} AND NOT told").selectExpr(
                "node AS source", "told"
            )
            decrements = cached_adjacency.with_values(frontier).filter("NOT told")
            previous_state = node_state
            node_state, metrics = stage_with_metrics(
                node_state.selectExpr("node", "degree", "lost", f"{is_removed} AS told")
                .union(decrements.selectExpr("node", "degree", "1L", "false"))
                .groupBy("node", "degree")
                .agg(*alias_columns(lost="sum(lost)", told="bool_or(told)")),
                frontier=f"count_if({is_removed} AND NOT told)",
                ends_gone="sum(if(told, degree, lost))",
            )
            release_staged(previous_state)
            if not metrics["frontier"]:
                break
            if (
                iteration >= EXPECTED_ITERATIONS
                and totals["ends"] - metrics["ends_gone"] <= 2 * max_task_edges
            ):
                break
    release_staged(degrees, adjacency)
    for side in "ab":
        removed_nodes = node_state.filter(is_removed).selectExpr(f"node AS {side}")
        edges = skew_join(edges, removed_nodes, [side], "left_anti")
    edges = edges.select("a", "b")
    if metrics["frontier"]:
        return edges.repartition(1).mapInArrow(
            partial(peeling.peel, min_degree), edges.schema
        )
    return edges
