"""Measure the vendor concentration of awards per category and per buyer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.functions.competition import MIN_REPEAT_WINS
from bidlens.operators.current import drop_null_rows
from bidlens.scale.joins import skew_join, get_top_n_per_key
from bidlens.scale.ordered import with_next_streak, with_streak_ids
from bidlens.scale.staging import stage_table


def _aggregate_wins_by_market(awards: DataFrame, market_col: str) -> DataFrame:
    """Aggregate `wins` and `won_value` per market and winner, and stage the result for reuse."""
    return stage_table(
        drop_null_rows(awards, market_col, "winner")
        .groupBy(market_col, "winner")
        .agg(
            *alias_columns(wins="count(*)", won_value="coalesce(sum(winner_price), 0)")
        )
    )


def rank_category_winners(awards: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the top repeat winners per category, with their share of the category's awards."""
    wins = _aggregate_wins_by_market(awards, "category")
    repeat_winners = wins.filter(f"wins >= {MIN_REPEAT_WINS}")
    return (
        get_top_n_per_key(
            repeat_winners, ["category"], [F.desc("wins"), "winner"], top_n
        )
        .join(
            wins.groupBy("category").agg(*alias_columns(awards="sum(wins)")), "category"
        )
        .selectExpr(
            "category",
            "place",
            "winner",
            "wins",
            "won_value",
            "100D * wins / awards AS share_pct",
        )
    )


def compute_category_concentration(awards: DataFrame) -> DataFrame:
    """Compute each category's Herfindahl-Hirschman indexes (wins and value) and top-four share."""
    wins = _aggregate_wins_by_market(awards, "category")
    top_four = (
        get_top_n_per_key(wins, ["category"], [F.desc("wins")], 4)
        .groupBy("category")
        .agg(*alias_columns(top_wins="sum(wins)"))
    )
    # Convert values to shares before squaring to avoid overflow on very large prices.
    totals = wins.groupBy("category").agg(*alias_columns(total_value="sum(won_value)"))
    agg_exprs = {
        "awards": "sum(wins)",
        "winners": "count(*)",
        "hhi_wins": herfindahl_sql("wins"),
        "hhi_value": herfindahl_sql("try_divide(won_value, total_value)"),
    }
    return (
        skew_join(wins, totals, ["category"])
        .groupBy("category")
        .agg(*alias_columns(**agg_exprs))
        .join(top_four, "category")
        .selectExpr("category", *agg_exprs, "100D * top_wins / awards AS top_four_pct")
    )


def herfindahl_sql(amount_expr: str) -> str:
    """Return the SQL aggregate for the sum of squared percentage shares (10000 for a monopoly)."""
    return f"10000 * try_divide(sum(pow({amount_expr}, 2)), pow(sum({amount_expr}), 2))"


def find_buyer_vendor_dependence(
    awards: DataFrame, min_wins: int = 3, min_share_pct: int = 20
) -> DataFrame:
    """Find buyers that rely heavily on one vendor, with the pair's share of each party's awards."""
    wins = _aggregate_wins_by_market(awards, "buyer")
    buyer_totals = wins.groupBy("buyer").agg(*alias_columns(buyer_awards="sum(wins)"))
    winner_totals = wins.groupBy("winner").agg(
        *alias_columns(winner_awards="sum(wins)")
    )
    dependent_pairs = skew_join(
        wins.filter(f"wins >= {min_wins}"), buyer_totals, ["buyer"]
    ).filter(f"100 * wins >= {min_share_pct} * buyer_awards")
    return skew_join(dependent_pairs, winner_totals, ["winner"]).selectExpr(
        "buyer",
        "winner",
        "wins",
        "100D * wins / buyer_awards AS buyer_share_pct",
        "100D * wins / winner_awards AS vendor_share_pct",
        "won_value",
    )


def find_win_streaks(awards: DataFrame, min_wins: int = 3) -> DataFrame:
    """Find streaks of consecutive awards to the same vendor per buyer and category."""
    market_keys = ["buyer", "category"]
    order_cols = ["end_day", "bid_id"]
    valid_awards = stage_table(
        drop_null_rows(awards, *market_keys, "winner", "end_day").select(
            *market_keys, *order_cols, "winner"
        )
    )
    streaks = (
        with_streak_ids(valid_awards, market_keys, order_cols, ["winner"])
        .groupBy(*market_keys, "stretch", "winner")
        .agg(
            *alias_columns(
                first_bid_id="min(struct(end_day, bid_id)).bid_id",
                wins="count(*)",
                first_day="min(end_day)",
                last_day="max(end_day)",
            )
        )
    )
    return (
        with_next_streak(streaks, market_keys, "winner", "next_winner")
        .filter(f"wins >= {min_wins}")
        .withColumn("ongoing", F.isnull("next_winner"))
        .select(
            "first_bid_id",
            *market_keys,
            "winner",
            "wins",
            "first_day",
            "last_day",
            "ongoing",
        )
    )
