"""Detect local markets: communities of vendors that bid against each other.

The vendor-bid graph stays bipartite, so vendor pairs are never materialized. Bipartite modularity
(Barber 2007) is optimized by alternating label propagation between the two sides and, between
iterations, merging each market into the neighbour with the highest modularity gain (Liu and
Murata 2010). Modularity subtracts the edges expected by chance, so a high-degree vendor does not
collapse the graph into one market.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.operators.concentration import herfindahl_sql
from bidlens.scale.joins import get_first_per_key, skew_join
from bidlens.scale.resident import PART_ROWS, CachedPartitionedTable
from bidlens.scale.staging import (
    stage_with_surrogate_key,
    release_staged,
    stage_table,
    stage_and_release_intermediates,
    stage_with_metrics,
)


def detect_vendor_markets(
    offers: DataFrame, min_improvement: float = 0.02
) -> DataFrame:
    """Return each vendor's `market`, its share of the market's offers, and the market's HHI.

    A market is labelled with its minimum vendor name. A vendor with no competitors forms a
    singleton market.
    """
    offers = stage_table(
        offers.select("vendor", *alias_columns(bid_hash="xxhash64(bid_id)"))
    )
    # Integer surrogate keys are more compact than names or hashes. Assigning them in hash order
    # makes tie-breaking independent of partitioning.
    offer_counts = offers.groupBy("vendor").agg(*alias_columns(offers="count(*)"))
    vendors = stage_with_surrogate_key(
        offer_counts.withColumn("hash", F.xxhash64("vendor")).orderBy("hash"), "id"
    )
    bid_degrees = offers.groupBy("bid_hash").agg(*alias_columns(bid_degree="count(*)"))
    bids = stage_with_surrogate_key(bid_degrees.filter("bid_degree > 1"), "bid")
    hashed_offers = offers.select("bid_hash", *alias_columns(hash="xxhash64(vendor)"))
    contested_offers = stage_table(
        skew_join(hashed_offers, bids, ["bid_hash"]).drop("bid_hash")
    )
    vendor_degrees = contested_offers.groupBy("hash").agg(
        *alias_columns(id_degree="count(*)")
    )
    vendor_nodes = stage_table(
        vendor_degrees.join(vendors.select("hash", "id"), "hash")
    )
    edges, metrics = stage_with_metrics(
        skew_join(contested_offers, vendor_nodes, ["hash"]).drop("hash"),
        size="count(*)",
    )
    release_staged(offers, bids, contested_offers)
    initial_labels = vendor_nodes.selectExpr(
        "id", "id_degree AS degree", "id AS market"
    )
    with (
        CachedPartitionedTable(edges.drop("id_degree"), "id") as by_vendor,
        CachedPartitionedTable(edges.drop("bid_degree"), "bid") as by_bid,
    ):
        graph = _VendorBidGraph(
            {"id": by_vendor, "bid": by_bid}, max(metrics["size"], 1)
        )
        return _add_market_metrics(
            vendors, graph.improve(initial_labels, min_improvement)
        )


class _VendorBidGraph:
    """Bipartite graph of vendors (`id`) and contested bids (`bid`), with `size` edges.

    The edge tables carry the endpoint degrees. A label table lists the nodes of one side with
    their `degree` and `market`.
    """

    def __init__(self, edges_by_side: dict[str, CachedPartitionedTable], size: int):
        self._entries_by, self._size = edges_by_side, size

    def improve(self, labels: DataFrame, min_improvement: float) -> DataFrame:
        """Iterate until modularity converges and return the best vendor labels."""
        best_labels = labels
        best_modularity = float("-inf")
        while True:
            bid_labels, _ = self.choose("bid", following=labels)
            vendor_labels, modularity = self.choose("id", following=bid_labels)
            if modularity < best_modularity + min_improvement:
                return vendor_labels if modularity > best_modularity else best_labels
            release_staged(best_labels, labels)
            best_labels = vendor_labels
            best_modularity = modularity
            labels = stage_and_release_intermediates(
                partial(self.merge, vendor_labels, bid_labels)
            )
            release_staged(bid_labels)

    def choose(self, side: str, following: DataFrame) -> tuple[DataFrame, float]:
        """Assign each node on `side` to its highest-gain market; return labels and modularity."""
        other_side = "id" if side == "bid" else "bid"
        volumes = following.groupBy("market").agg(*alias_columns(volume="sum(degree)"))
        neighbour_labels = skew_join(
            following.select(other_side, "market"), volumes, ["market"]
        )
        # Score each node's candidates in one task, salting high-degree nodes across several.
        candidates = (
            self._entries_by[other_side]
            .with_values(neighbour_labels)
            .selectExpr(side, f"{side}_degree AS degree", "market", "volume")
            .withColumn(
                "part", F.expr(f"pmod(xxhash64(market), ceil(degree / {PART_ROWS}))")
            )
            .repartition(side, "part")
            .groupBy(side, "part", "degree", "market", "volume")
            .count()
            .selectExpr(
                side,
                "degree",
                "market",
                f"count - degree * (volume / {self._size}) AS gain",
            )
        )
        labels, metrics = stage_with_metrics(
            get_first_per_key(candidates, [side], [F.desc("gain"), "market"]),
            gain="sum(gain)",
        )
        return labels, (metrics["gain"] or 0) / self._size

    def merge(self, vendor_labels: DataFrame, bid_labels: DataFrame) -> DataFrame:
        """Reassign each market's vendors to the neighbour with the highest modularity gain."""
        volumes = stage_table(
            vendor_labels.selectExpr("market", "degree AS sold", "0 AS bought")
            .union(bid_labels.selectExpr("market", "0", "degree"))
            .groupBy("market")
            .agg(*alias_columns(sold="double(sum(sold))", bought="double(sum(bought))"))
        )
        labelled_edges = self._entries_by["id"].with_values(
            vendor_labels.selectExpr("id", "market AS a")
        )
        cross_edge_counts = (
            skew_join(
                labelled_edges, bid_labels.selectExpr("bid", "market AS b"), ["bid"]
            )
            .filter("a <> b")
            .groupBy(*alias_columns(market="least(a, b)", target="greatest(a, b)"))
            .count()
        )
        target_volumes = volumes.toDF("target", "target_sold", "target_bought")
        expected_edges_sql = (
            f"(sold * target_bought + bought * target_sold) / {self._size}"
        )
        candidates = skew_join(
            skew_join(cross_edge_counts, volumes, ["market"]),
            target_volumes,
            ["target"],
        )
        gains = candidates.selectExpr(
            "market", "target", f"count - {expected_edges_sql} AS gain"
        )
        symmetric_gains = gains.filter("gain > 0").selectExpr(
            "stack(2, market, target, target, market) AS (market, target)", "gain"
        )
        merge_targets = stage_table(
            get_first_per_key(symmetric_gains, ["market"], [F.desc("gain"), "target"])
        )
        # Two markets that target each other would only swap labels, so give both the lower one.
        next_targets = merge_targets.selectExpr("market AS target", "target AS answer")
        label_mapping = skew_join(merge_targets, next_targets, ["target"]).selectExpr(
            "market", "if(answer = market, least(market, target), target) AS moved"
        )
        return skew_join(vendor_labels, label_mapping, ["market"], "left").selectExpr(
            "id", "degree", "coalesce(moved, market) AS market"
        )


def _add_market_metrics(vendors: DataFrame, vendor_labels: DataFrame) -> DataFrame:
    labelled_vendors = vendors.join(
        vendor_labels.select("id", "market"), "id", "left"
    ).selectExpr("vendor", "offers", "coalesce(market, id) AS market_no")
    markets = labelled_vendors.groupBy("market_no").agg(
        *alias_columns(
            market="min(vendor)",
            market_vendors="count(*)",
            market_offers="sum(offers)",
            market_hhi=herfindahl_sql("offers"),
        )
    )
    return skew_join(labelled_vendors, markets, ["market_no"]).selectExpr(
        "vendor",
        "market",
        "offers",
        "100D * offers / market_offers AS share_pct",
        "market_vendors",
        "market_hhi",
    )
