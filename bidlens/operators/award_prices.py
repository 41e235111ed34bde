"""Compare award prices with lower offers, peer awards, previous awards and competition levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.scale.joins import get_first_per_key, skew_join
from bidlens.scale.order_statistics import compute_grouped_median
from bidlens.scale.staging import stage_table


def review_winner_not_lowest(offers: DataFrame, results: DataFrame) -> DataFrame:
    """Return awards priced above the lowest offer, each with an `explanation`.

    'unexplained' means that a qualified competitor was cheaper. Otherwise the winner's 'own_offer'
    was below the award price, or all cheaper offers were 'disqualified'.
    """
    award_cols = ["bid_id", "winner", "winner_price"]
    return (
        skew_join(offers, results.select(*award_cols), ["bid_id"])
        .filter("price < winner_price")
        .groupBy(*award_cols)
        .agg(
            *alias_columns(
                lowest_price="min(price)",
                cheaper_offers="count(*)",
                cheaper_rivals="count_if(NOT disqualified AND vendor IS DISTINCT FROM winner)",
                own_offers="count_if(vendor = winner)",
            )
        )
        .selectExpr(
            *award_cols,
            "lowest_price",
            "winner_price - lowest_price AS excess",
            "cheaper_offers",
            "cheaper_rivals",
            """CASE WHEN cheaper_rivals > 0 THEN 'unexplained'
                    WHEN own_offers > 0 THEN 'own_offer'
                    ELSE 'disqualified' END AS explanation""",
        )
    )


def _stage_unit_prices(awards: DataFrame, *columns: str) -> DataFrame:
    """Compute `unit_price` and drop rows with nulls. Staged because callers read it twice."""
    unit_prices = awards.selectExpr(
        "bid_id", *columns, "winner_price / quantity AS unit_price"
    )
    return stage_table(unit_prices).dropna()


def find_unit_price_outliers(
    awards: DataFrame, factor: float = 4.0, min_peers: int = 10
) -> DataFrame:
    """Find unit prices over `factor` times above or below the median for their category and unit."""
    peer_keys = ["category", "uom"]
    unit_prices = _stage_unit_prices(awards, *peer_keys)
    medians = compute_grouped_median(unit_prices, peer_keys, "unit_price").filter(
        f"n >= {min_peers}"
    )
    return (
        skew_join(unit_prices, medians, peer_keys)
        .selectExpr(
            *unit_prices.columns,
            "median AS median_unit_price",
            "try_divide(unit_price, median) AS ratio",
            "n AS peers",
        )
        .filter(f"ratio > {factor}D OR ratio < 1 / {factor}D")
    )


def compare_previous_award_price(
    awards: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Compare each award's unit price with that of the previous award for the same item.

    Only the cheapest award per item and day is used as a baseline. This limits each window
    partition to one row per calendar day, however often an item is bought.
    """
    item_day_keys = ["title", "uom", "end_day"]
    unit_prices = _stage_unit_prices(awards, *item_day_keys)
    previous_award_col = F.lag(F.struct("bid_id", "unit_price", "end_day")).over(
        Window.partitionBy("title", "uom").orderBy("end_day")
    )
    previous_awards = (
        get_first_per_key(unit_prices, item_day_keys, ["unit_price", "bid_id"])
        .withColumn("previous", previous_award_col)
        .selectExpr(
            *item_day_keys,
            "previous",
            "datediff(end_day, previous.end_day) AS days_between",
        )
        .filter(f"days_between <= {lookback_days}")
    )
    return skew_join(unit_prices, previous_awards, item_day_keys, "left").selectExpr(
        "bid_id",
        "unit_price",
        "previous.bid_id AS previous_bid_id",
        "previous.unit_price AS previous_unit_price",
        "days_between",
        "try_divide(unit_price, previous.unit_price) AS price_ratio",
    )


def estimate_competition_price_effect(
    facts: DataFrame, min_bids: int = 10
) -> DataFrame:
    """Fit a least-squares regression of ln(price / estimate) on ln(bidders) per category.

    `doubling_factor` is the price multiplier associated with twice as many bidders.
    """
    observations = facts.filter("bidders >= 1").selectExpr(
        "category", "ln(bidders) AS x", "ln(winner_price / bid_value) AS y"
    )
    regression_exprs = {
        "bids": "count(*)",
        "slope": "regr_slope(y, x)",
        "intercept": "regr_intercept(y, x)",
        "doubling_factor": "pow(2, regr_slope(y, x))",
        "r_squared": "try_divide(pow(covar_pop(y, x), 2), var_pop(x) * var_pop(y))",
    }
    return (
        observations.dropna()
        .groupBy("category")
        .agg(*alias_columns(**regression_exprs, varies="min(x) < max(x)"))
        .filter(f"bids >= {min_bids} AND varies")
        .drop("varies")
    )
