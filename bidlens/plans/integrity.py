"""Audit queries: vendor entity resolution, co-bidding patterns and repeat tenders."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import collusion, networks, repeat_tenders, vendor_identity
from bidlens.plans.scrapes import (
    current_awards,
    current_listings,
    current_offers,
    current_results,
)
from bidlens.scale.staging import stage_table


def merge_legal_forms(spark: SparkSession, tables: str) -> DataFrame:
    """Count wins per firm, merging names that differ only in legal form or prefix."""
    return vendor_identity.merge_legal_forms(current_results(spark, tables))


def vendor_identity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve vendor names to firms across legal forms, prefixes and typos."""
    offers = current_offers(spark, tables)
    return vendor_identity.cluster_vendor_identities(
        offers, current_results(spark, tables)
    )


def same_firm_bids(spark: SparkSession, tables: str) -> DataFrame:
    """Find bids where one firm submits multiple offers under different spellings of its name."""
    offers = stage_table(current_offers(spark, tables).select("bid_id", "vendor"))
    clusters = vendor_identity.cluster_vendor_identities(
        offers, current_results(spark, tables)
    )
    return vendor_identity.find_same_firm_bids(offers, clusters)


def cobidding_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find vendor pairs that repeatedly bid on the same tenders."""
    return collusion.find_cobidding_pairs(current_offers(spark, tables))


def identical_price_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of competing vendors that repeatedly quote identical prices."""
    return collusion.find_identical_price_pairs(current_offers(spark, tables))


def frequent_bidder_trios(spark: SparkSession, tables: str) -> DataFrame:
    """Find vendor trios that often bid together, including on tenders with additional bidders."""
    return collusion.find_frequent_bidder_trios(current_offers(spark, tables))


def cover_bidders(spark: SparkSession, tables: str) -> DataFrame:
    """Find vendors that never win but repeatedly quote a higher price than the same winner."""
    return collusion.find_cover_bidders(
        current_offers(spark, tables), current_results(spark, tables)
    )


def bid_rotation(spark: SparkSession, tables: str) -> DataFrame:
    """Detect fixed groups of vendors that take turns winning one buyer's tenders."""
    return collusion.detect_bid_rotation(
        current_awards(spark, tables), current_offers(spark, tables)
    )


def bidding_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Group vendors that mostly bid on the same tenders into suspected bidding rings."""
    return networks.find_bidding_rings(
        cobidding_pairs(spark, tables), current_results(spark, tables)
    )


def cobidding_core(
    spark: SparkSession, tables: str, min_partners: int = 3
) -> DataFrame:
    """Find the vendors in the k-core of the co-bidding graph, where k is `min_partners`."""
    return networks.find_cobidding_core(cobidding_pairs(spark, tables), min_partners)


def vendor_dominance_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Score vendors by the competitors they beat, giving more weight to wins over strong ones."""
    return networks.compute_dominance_rank(
        current_offers(spark, tables), current_results(spark, tables)
    )


def split_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Find bursts of tenders with the same buyer and item, which may indicate a split purchase."""
    return repeat_tenders.find_split_purchases(current_listings(spark, tables))


def retendered_bids(spark: SparkSession, tables: str) -> DataFrame:
    """Find tenders that a buyer reissued under a nearly identical title."""
    return repeat_tenders.retendered_bids(current_listings(spark, tables))
