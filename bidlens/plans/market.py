"""Queries on competition and prices: concentration, scorecards, dashboards and price checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import (
    award_prices,
    concentration,
    dashboards,
    scorecards,
    sketches,
)
from bidlens.plans.scrapes import (
    current_awards,
    current_facts,
    current_listings,
    current_offers,
    current_results,
)


def category_top_winners(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five repeat winners in each category."""
    return concentration.rank_category_winners(current_awards(spark, tables))


def category_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Compute vendor concentration of awards and spend in each category."""
    return concentration.compute_category_concentration(current_awards(spark, tables))


def buyer_vendor_dependence(spark: SparkSession, tables: str) -> DataFrame:
    """Find buyers that give a large share of their awards to one vendor."""
    return concentration.find_buyer_vendor_dependence(current_awards(spark, tables))


def win_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find vendors with many consecutive wins for the same buyer and category."""
    return concentration.find_win_streaks(current_awards(spark, tables))


def buyer_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize competition, price gaps, red flags and spend per buyer."""
    return scorecards.build_buyer_scorecard(current_facts(spark, tables))


def vendor_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize participation, disqualifications, relative pricing and wins per vendor."""
    offers = current_offers(spark, tables)
    return scorecards.build_vendor_scorecard(offers, current_results(spark, tables))


def vendor_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the size and retention of each quarterly cohort of new vendors."""
    offers = current_offers(spark, tables)
    return scorecards.build_vendor_cohorts(offers, current_listings(spark, tables))


def competition_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate competition, flags and spend by ministry, category and quarter, with all subtotals."""
    return dashboards.build_competition_rollup(current_facts(spark, tables))


def competition_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each category's single-bidder rate and price gap by month, over a trailing quarter."""
    return dashboards.compute_competition_trend(current_facts(spark, tables))


def bidding_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize competition and prices by the length of the bidding window."""
    return dashboards.summarize_bidding_windows(current_facts(spark, tables))


def gap_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count the bids that would get the large-gap flag at thresholds from 10 to 100 percent."""
    return dashboards.gap_threshold_sweep(current_offers(spark, tables))


def search_flagged_bids(
    spark: SparkSession,
    tables: str,
    words: Sequence[str] = ("steel", "pump", "computer"),
    limit: int = 100,
) -> DataFrame:
    """Return the flagged bids that best match the search terms."""
    return dashboards.search_flagged_bids(current_facts(spark, tables), words, limit)


def winner_not_lowest_review(spark: SparkSession, tables: str) -> DataFrame:
    """Find awards priced above the lowest offer and check whether disqualification explains them."""
    offers = current_offers(spark, tables)
    return award_prices.review_winner_not_lowest(offers, current_results(spark, tables))


def unit_price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find awards whose unit price is an outlier for their category."""
    return award_prices.find_unit_price_outliers(current_awards(spark, tables))


def previous_award_price(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each award's unit price with the previous price any buyer paid for the same item."""
    return award_prices.compare_previous_award_price(current_awards(spark, tables))


def competition_price_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how price relative to the buyer's estimate varies with bidder count, per category."""
    return award_prices.estimate_competition_price_effect(current_facts(spark, tables))


def approx_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of offer prices, winning prices and price gaps per category."""
    listings = current_listings(spark, tables)
    results = current_results(spark, tables)
    return sketches.estimate_price_quantiles(
        listings, results, current_offers(spark, tables)
    )
