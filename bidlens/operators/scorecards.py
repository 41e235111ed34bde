"""Buyer and vendor scorecards, and vendor cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.functions.competition import MULTI_BIDDER_THRESHOLD, competition_band
from bidlens.operators.current import ANY_RED_FLAG, RED_FLAGS, drop_null_rows
from bidlens.scale.joins import skew_join
from bidlens.scale.order_statistics import compute_grouped_median
from bidlens.scale.staging import stage_table


def build_buyer_scorecard(facts: DataFrame) -> DataFrame:
    """Summarize `build_bid_facts` output by buyer: competition rate and band, red flags, median gap and spend."""
    bids = stage_table(
        drop_null_rows(facts, "buyer").select(
            "buyer", "bidders", "gap_pct", "winner_price", *RED_FLAGS
        )
    )
    flag_aggs = {f"{flag}_bids": f"count_if({flag})" for flag in RED_FLAGS}
    return (
        bids.groupBy("buyer")
        .agg(
            *alias_columns(
                bids="count(*)",
                multi_bidder_pct=f"100D * count_if(bidders > {MULTI_BIDDER_THRESHOLD}) / count(*)",
                spend="coalesce(sum(winner_price), 0)",
                flagged_spend=f"coalesce(sum(winner_price) FILTER (WHERE {ANY_RED_FLAG}), 0)",
                **flag_aggs,
            )
        )
        .join(compute_grouped_median(bids, ["buyer"], "gap_pct"), "buyer", "left")
        .withColumn("band", competition_band(F.col("multi_bidder_pct")))
        .selectExpr(
            "buyer",
            "bids",
            "multi_bidder_pct",
            "band",
            *flag_aggs,
            "median AS median_gap_pct",
            "spend",
            "flagged_spend",
        )
    )


def build_vendor_scorecard(offers: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize participation, disqualifications, relative pricing and wins per vendor or winner."""
    offers = stage_table(offers.select("bid_id", "vendor", "price", "disqualified"))
    awards = drop_null_rows(results, "winner")
    bid_stats = (
        offers.groupBy("bid_id")
        .agg(*alias_columns(bidders="count(*)", lowest="min(price)"))
        .join(awards.select("bid_id", "winner"), "bid_id", "left")
    )
    bidder_stats = (
        skew_join(offers, bid_stats, ["bid_id"])
        .groupBy("vendor")
        .agg(
            *alias_columns(
                bids="count(*)",
                disqualified_bids="count_if(disqualified)",
                lowest_bids="count_if(price = lowest)",
                sole_wins="count_if(vendor = winner AND bidders = 1)",
                win_rate_pct="100D * count_if(vendor = winner) / count(*)",
                mean_price_ratio="avg(price / lowest)",
            )
        )
    )
    winner_stats = awards.groupBy(*alias_columns(vendor="winner")).agg(
        *alias_columns(wins="count(*)", won_value="sum(winner_price)")
    )
    total_columns = [
        "bids",
        "disqualified_bids",
        "lowest_bids",
        "wins",
        "sole_wins",
        "won_value",
    ]
    return (
        bidder_stats.join(winner_stats, "vendor", "full")
        .fillna(0, total_columns)
        .select("vendor", *total_columns, "win_rate_pct", "mean_price_ratio")
    )


def build_vendor_cohorts(offers: DataFrame, listings: DataFrame) -> DataFrame:
    """Group vendors into cohorts by the quarter of their first offer and compute quarterly retention.

    Both windows have one row per calendar quarter in each partition.
    """
    bid_quarters = drop_null_rows(listings, "end_day").select(
        "bid_id", *alias_columns(quarter="trunc(end_day, 'quarter')")
    )
    cohort_age = alias_columns(
        quarters_since="int(months_between(quarter, cohort) / 3)"
    )
    cohort_size = F.max("active_vendors").over(Window.partitionBy("cohort"))
    return (
        skew_join(offers, bid_quarters, ["bid_id"])
        .groupBy("vendor", "quarter")
        .count()
        .withColumn("cohort", F.min("quarter").over(Window.partitionBy("vendor")))
        .groupBy("cohort", *cohort_age)
        .agg(*alias_columns(active_vendors="count(*)", offers="sum(count)"))
        .withColumn("retained_pct", 100.0 * F.col("active_vendors") / cohort_size)
    )
