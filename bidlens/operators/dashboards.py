"""Dashboard views over the bid facts: rollups, trends, threshold sweeps and search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.functions.competition import MULTI_BIDDER_THRESHOLD, relative_gap
from bidlens.functions.text import words
from bidlens.operators.cleaning import UNKNOWN
from bidlens.operators.current import ANY_RED_FLAG, RED_FLAG_COUNT, drop_null_rows
from bidlens.scale.order_statistics import compute_grouped_median, get_lowest_prices
from bidlens.scale.staging import stage_table

# Label for a rolled-up dimension in subtotal rows.
ALL = "ALL"


def build_competition_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate competition, flags and spend by ministry, category and quarter, with subtotals.

    Bids are pre-aggregated by these dimensions and winner so that the cube expands fewer rows.
    """
    dimensions = ["ministry", "category", "end_quarter"]
    additive_aggs = {
        "bids": "count(*)",
        "multi_bidder_bids": f"count_if(bidders > {MULTI_BIDDER_THRESHOLD})",
        "flagged_bids": f"count_if({ANY_RED_FLAG})",
        "spend": "coalesce(sum(winner_price), 0)",
        "gap_sum": "sum(gap_pct)",
        "gaps": "count(gap_pct)",
    }
    sum_aggs = {name: f"sum({name})" for name in additive_aggs}
    return (
        facts.withColumn(
            "end_quarter", F.expr("concat(year(end_day), '-Q', quarter(end_day))")
        )
        .fillna(UNKNOWN, dimensions)
        .groupBy(*dimensions, "winner")
        .agg(*alias_columns(**additive_aggs))
        .cube(*dimensions)
        .agg(*alias_columns(winners="count(DISTINCT winner)", **sum_aggs))
        .fillna(ALL, dimensions)
        .withColumn("mean_gap_pct", F.try_divide("gap_sum", "gaps"))
        .select(
            *dimensions,
            "bids",
            "multi_bidder_bids",
            "flagged_bids",
            "winners",
            "spend",
            "mean_gap_pct",
        )
    )


def compute_competition_trend(facts: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Compute monthly bid counts and the trailing single-bidder rate and median gap per category.

    Months without bids are included if they fall between the category's first and last bid.
    """
    group_keys = ["category", "end_month"]
    bids = stage_table(
        drop_null_rows(facts, "category", "end_day").selectExpr(
            "category",
            "trunc(end_day, 'month') AS end_month",
            "single_bidder",
            "gap_pct",
        )
    )
    calendar = (
        bids.groupBy("category")
        .agg(
            *alias_columns(
                months="sequence(min(end_month), max(end_month), INTERVAL 1 MONTH)"
            )
        )
        .selectExpr("category", "explode(months) AS end_month")
    )
    # Replicate each bid into every trailing window that contains it; age 0 is its own month.
    windowed_bids = bids.withColumn(
        "age", F.explode(F.lit(list(range(trailing_months))))
    ).withColumn("end_month", F.add_months("end_month", "age"))
    count_aggs = {
        "bids": "count_if(age = 0)",
        "single_bidder_bids": "count_if(age = 0 AND single_bidder)",
        "trailing_bids": "count(*)",
    }
    metrics = windowed_bids.groupBy(*group_keys).agg(
        *alias_columns(
            **count_aggs,
            trailing_single_pct="100D * count_if(single_bidder) / count(*)",
        )
    )
    medians = compute_grouped_median(windowed_bids, group_keys, "gap_pct")
    return (
        calendar.join(metrics, group_keys, "left")
        .join(
            medians.selectExpr(*group_keys, "median AS trailing_median_gap_pct"),
            group_keys,
            "left",
        )
        .fillna(0, list(count_aggs))
    )


def summarize_bidding_windows(facts: DataFrame) -> DataFrame:
    """Summarize competition and price by number of days open, for bids that received offers.

    `price_to_estimate` is the geometric mean of the winning price divided by the buyer's estimate.
    """
    return (
        facts.filter("bidders > 0 AND start_day <= end_day")
        .groupBy(*alias_columns(days_open="datediff(end_day, start_day)"))
        .agg(
            *alias_columns(
                bids="count(*)",
                mean_bidders="avg(bidders)",
                single_bidder_pct="100D * count_if(single_bidder) / count(*)",
                price_to_estimate="exp(avg(ln(winner_price / bid_value)))",
            )
        )
    )


def gap_threshold_sweep(
    offers: DataFrame, thresholds_pct: Sequence[int] = range(10, 101, 10)
) -> DataFrame:
    """Count the bids flagged for a large gap at each threshold, with and without ties."""
    gaps = get_lowest_prices(
        offers.groupBy("bid_id", "price").count(), ["bid_id"]
    ).select(
        *alias_columns(
            with_ties=relative_gap("l1", "runner_up"),
            without_ties=relative_gap("l1", "l2"),
        )
    )
    threshold_structs = [
        F.struct(
            *alias_columns(
                threshold_pct=f"{threshold}",
                comparable_bids="count(with_ties)",
                flagged_bids=f"count_if(with_ties > {threshold}D / 100)",
                flagged_ignoring_ties=f"count_if(without_ties > {threshold}D / 100)",
            )
        )
        for threshold in thresholds_pct
    ]
    return gaps.agg(F.array(*threshold_structs).alias("lines")).select(
        F.inline("lines")
    )


def search_flagged_bids(
    facts: DataFrame, search_terms: Sequence[str], limit: int
) -> DataFrame:
    """Return the top `limit` flagged bids with a title word that matches a search term.

    Results are ranked by matched word count, then flag count, then winning price, all descending.
    """
    terms_array = F.lit([term.lower() for term in search_terms])
    sort_order = [
        F.desc("matched_words"),
        F.desc("flags"),
        F.desc_nulls_last("winner_price"),
        "bid_id",
    ]
    output_columns = ["bid_id", "title", "buyer", "winner", "winner_price"]
    relevance_columns = alias_columns(
        matched_words=F.array_size(F.array_intersect(words("title"), terms_array)),
        flags=RED_FLAG_COUNT,
    )
    top_matches = (
        facts.select(*output_columns, *relevance_columns)
        .filter("matched_words > 0 AND flags > 0")
        .orderBy(*sort_order)
        .limit(limit)
    )
    return top_matches.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )
