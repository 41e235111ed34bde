"""Approximate aggregations using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import ColumnOrName, alias_columns, evaluate_once
from bidlens.functions.dates import utc_month
from bidlens.functions.names import normalize_name, vendor_identity
from bidlens.operators.cleaning import UNKNOWN
from bidlens.operators.current import build_bid_facts
from bidlens.operators.dashboards import ALL
from bidlens.scale.joins import skew_join

# A theta sketch keeps the 2**14 smallest hashes: 128 KB at most, with a standard error below one
# percent. Unlike HyperLogLog's running estimate, it does not depend on row order.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# With this many counters, the frequent-items sketch error is below 0.03 percent of the row count.
MAX_TRACKED_VENDORS = 10_000


def build_monthly_sketches(evaluations: DataFrame) -> DataFrame:
    """Compute the row count and theta sketches of distinct vendors and bids per scrape month."""

    def build_sketch(column: ColumnOrName) -> Column:
        # Hash the value first: the sketch skips empty strings, which are valid names here.
        return F.theta_sketch_agg(F.xxhash64(column), SKETCH_BITS)

    return evaluations.groupBy(*alias_columns(month=utc_month("scraped_at"))).agg(
        *alias_columns(
            row_count="count(*)",
            vendor_sketch=build_sketch(normalize_name("vendor_name")),
            bid_sketch=build_sketch("bid_id"),
        )
    )


def estimate_distinct_per_period(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct vendors and bids per month, per year and overall from `build_monthly_sketches` output."""
    periods = f"explode(array(left(string(month), 7), string(year(month)), '{ALL}'))"
    return (
        monthly_sketches.withColumn("time_period", F.expr(periods))
        .groupBy("time_period")
        .agg(
            *alias_columns(
                row_count="sum(row_count)",
                vendors=f"theta_sketch_estimate(theta_union_agg(vendor_sketch, {SKETCH_BITS}))",
                bids=f"theta_sketch_estimate(theta_union_agg(bid_sketch, {SKETCH_BITS}))",
            )
        )
    )


def estimate_price_quantiles(
    listings: DataFrame,
    results: DataFrame,
    offers: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate quantiles of offer prices, winning prices and price gaps, per category and overall."""
    facts = build_bid_facts(listings, results, offers)
    bid_measures = facts.unpivot(
        "category", ["winner_price", "gap_pct"], "measure", "value"
    )
    offer_measures = skew_join(
        offers, listings.select("bid_id", "category"), ["bid_id"]
    ).selectExpr("category", "'offer_price'", "price")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        bid_measures.union(offer_measures)
        .filter("value IS NOT NULL")
        .withColumn(
            "category",
            F.expr(f"explode(array(coalesce(category, '{UNKNOWN}'), '{ALL}'))"),
        )
        .groupBy("measure", "category")
        .agg(
            *alias_columns(
                n="count(*)",
                at=F.percentile_approx("value", probabilities, QUANTILE_ACCURACY),
            )
        )
        .selectExpr(
            "measure",
            "category",
            "n",
            *(f"at[{i}] AS p{p}" for i, p in enumerate(percentiles)),
        )
    )


def frequent_bidders(evaluations: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find vendors that account for at least `min_share` of evaluation rows, in a single pass.

    The sketch never undercounts, so there are no false negatives.
    """
    top_k = min(int(2 / min_share), MAX_TRACKED_VENDORS)
    return (
        evaluations.select(
            *alias_columns(vendor=evaluate_once(vendor_identity("vendor_name")))
        )
        .filter("vendor IS NOT NULL")
        .agg(
            *alias_columns(
                total_rows="count(*)",
                top=f"approx_top_k(vendor, {top_k}, {MAX_TRACKED_VENDORS})",
            )
        )
        .selectExpr("inline(top) AS (vendor, estimated_rows)", "total_rows")
        .filter(f"estimated_rows >= {min_share} * total_rows")
    )
