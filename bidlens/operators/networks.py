"""Graph analysis of vendors that bid against each other: bidding rings, k-core and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.operators.current import drop_null_rows
from bidlens.scale.graphs import (
    connected_components,
    find_k_core_edges,
    compute_degrees,
)
from bidlens.scale.joins import skew_join
from bidlens.scale.resident import CachedPartitionedTable
from bidlens.scale.staging import release_staged, stage_table, stage_with_metrics

_EDGE_ALIASES = ("vendor_a AS a", "vendor_b AS b")


def find_bidding_rings(
    pairs: DataFrame, results: DataFrame, min_members: int = 3
) -> DataFrame:
    """Find connected components of vendors that frequently bid together.

    Edges are the pairs from `find_cobidding_pairs` whose bids have a Jaccard similarity >= 1/3.
    """
    similar_pairs = pairs.filter("3 * shared_bids >= bids_a + bids_b - shared_bids")
    edges = stage_table(similar_pairs.selectExpr(*_EDGE_ALIASES))
    win_counts = (
        drop_null_rows(results, "winner")
        .groupBy(*alias_columns(node="winner"))
        .agg(*alias_columns(wins="count(*)"))
    )
    members = stage_table(
        connected_components(edges)
        .filter(f"members >= {min_members}")
        .join(compute_degrees(edges), "node")
        .join(win_counts, "node", "left")
        .fillna(0, ["wins"])
    )
    ring_stats = members.groupBy("component").agg(
        *alias_columns(links="sum(degree) DIV 2", ring_wins="sum(wins)")
    )
    return skew_join(members, ring_stats, ["component"]).selectExpr(
        "node AS vendor", "component AS ring", "members", "links", "wins", "ring_wins"
    )


def find_cobidding_core(pairs: DataFrame, min_partners: int = 3) -> DataFrame:
    """Find the vendors in the k-core of the `find_cobidding_pairs` graph (k = `min_partners`)."""
    edges = stage_table(pairs.selectExpr(*_EDGE_ALIASES))
    core_degrees = compute_degrees(find_k_core_edges(edges, min_partners)).toDF(
        "vendor", "core_partners"
    )
    return (
        compute_degrees(edges).toDF("vendor", "partners").join(core_degrees, "vendor")
    )


def compute_dominance_rank(
    offers: DataFrame, results: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute weighted PageRank over edges from each vendor to the winners it lost to.

    Dangling nodes (vendors that never lost) distribute their score uniformly. Scores sum to 1,
    so the uniform mass is 1 minus the total propagated along edges, which is collected as a
    metric while staging each iteration.
    """
    losses = stage_table(
        skew_join(offers, results.select("bid_id", "winner"), ["bid_id"])
        .filter("vendor <> winner")
        .groupBy("vendor", "winner")
        .count()
    )
    vendors, vendor_metrics = stage_with_metrics(
        losses.selectExpr(
            "stack(2, vendor, count, 0, winner, 0L, 1) AS (vendor, lost, beat)"
        )
        .groupBy("vendor")
        .agg(*alias_columns(losses="sum(lost)", rivals_beaten="sum(beat)"))
        .withColumn("id", F.monotonically_increasing_id()),
        vendors="count(*)",
    )
    winners = vendors.selectExpr("vendor AS winner", "id AS winner_id")
    weighted_edges = stage_table(
        skew_join(
            skew_join(losses, vendors, ["vendor"]), winners, ["winner"]
        ).selectExpr("id", "winner_id", f"{damping}D * count / losses AS share")
    )

    num_vendors = max(vendor_metrics["vendors"], 1)
    score_expr = f"{1 / num_vendors!r}D"
    contributions = vendors.selectExpr("id", "0D AS received").filter("false")
    with CachedPartitionedTable(weighted_edges, "id") as cached_edges:
        for _ in range(iterations):
            previous_contributions = contributions
            contributions, iteration_metrics = stage_with_metrics(
                cached_edges.with_values(contributions)
                .groupBy(*alias_columns(id="winner_id"))
                .agg(*alias_columns(received=f"sum(share * ({score_expr}))")),
                total="coalesce(sum(received), 0)",
            )
            release_staged(previous_contributions)
            score_expr = f"{(1 - iteration_metrics['total']) / num_vendors!r}D + coalesce(received, 0)"
    return vendors.join(contributions, "id", "left").selectExpr(
        "vendor", f"{score_expr} AS score", "losses", "rivals_beaten"
    )
