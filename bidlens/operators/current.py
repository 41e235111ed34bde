"""Derive each bid's current state from scrape history tables that may contain duplicates.

Only the latest scrape is used: older scrapes never fill its nulls, and ingestion order is ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns, evaluate_once
from bidlens.functions.competition import (
    LARGE_GAP_THRESHOLD,
    null_to_false,
    relative_gap,
)
from bidlens.functions.dates import parse_day
from bidlens.functions.names import vendor_identity
from bidlens.functions.prices import parse_amount
from bidlens.functions.text import cast_or_null, strip, tidy
from bidlens.scale.joins import (
    get_first_per_key,
    get_latest_per_key,
    skew_join,
    get_top_n_per_key,
)
from bidlens.scale.staging import ensure_parallelism

RED_FLAGS = ("single_bidder", "winner_not_lowest", "large_gap")
ANY_RED_FLAG = f"({' OR '.join(RED_FLAGS)})"
RED_FLAG_COUNT = " + ".join(f"int({flag})" for flag in RED_FLAGS)


def current_listings(listings: DataFrame) -> DataFrame:
    """Return each bid's latest listing with normalized text and parsed quantity, value and dates."""
    return get_latest_per_key(
        listings, ["bid_id"], ["scraped_at", "listing_id"]
    ).select(
        "bid_id",
        *alias_columns(
            category=tidy("category"),
            buyer=tidy("buyer"),
            ministry=tidy(F.substring_index("buyer", "\n", 1)),
            title=tidy("title"),
            uom=tidy("uom"),
            quantity=parse_amount("quantity"),
            bid_value=parse_amount("bid_value"),
            start_day=parse_day("start_date"),
            end_day=parse_day("end_date"),
            award_day=parse_day("award_date"),
        ),
    )


def clean_results(results: DataFrame) -> DataFrame:
    """Clean `winner` and `winner_price` in every result row, setting invalid values to null."""
    return results.select(
        "bid_id",
        "scraped_at",
        "result_id",
        *alias_columns(
            winner=evaluate_once(vendor_identity("winner_name")),
            winner_price=parse_amount("winner_price"),
        ),
        "num_bidders",
    )


def current_results(results: DataFrame) -> DataFrame:
    """Return the latest cleaned result for each bid, including bids without a winner."""
    latest_results = get_latest_per_key(
        results, ["bid_id"], ["scraped_at", "result_id"]
    )
    return clean_results(latest_results).drop("scraped_at")


def clean_offer_lines(evaluations: DataFrame) -> DataFrame:
    """Derive cleaned `vendor`, `price`, `rank_no` and `disqualified` for every evaluation row."""
    rank_digits = F.regexp_extract(strip("vendor_rank"), r"\A[Ll](\d{1,4})\z", 1)
    return evaluations.select(
        "bid_id",
        "scraped_at",
        *alias_columns(
            vendor=evaluate_once(vendor_identity("vendor_name")),
            eval_id="eval_id",
            price=parse_amount("vendor_price"),
            rank_no=cast_or_null(rank_digits, "int"),
            disqualified=F.equal_null(
                F.lower(strip("status_flag")), F.lit("disqualified")
            ),
        ),
    )


def deduplicate_offers_per_scrape(offer_lines: DataFrame) -> DataFrame:
    """Keep the cheapest `clean_offer_lines` row per bid, scrape and vendor, dropping null vendors."""
    return get_first_per_key(
        offer_lines.filter("vendor IS NOT NULL"),
        ["bid_id", "scraped_at", "vendor"],
        [F.asc_nulls_last("price"), "eval_id"],
    )


def filter_latest_scrapes(df: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Keep the rows that match their bid's latest `scraped_at` in `scrapes`."""
    latest_scrapes = scrapes.groupBy("bid_id").agg(
        *alias_columns(scraped_at="max(scraped_at)")
    )
    return skew_join(df, latest_scrapes, ["bid_id", "scraped_at"], "left_semi")


def current_offers(evaluations: DataFrame) -> DataFrame:
    """Return one cleaned offer per bid and vendor from each bid's latest scrape in a stored table."""
    offer_lines = clean_offer_lines(
        filter_latest_scrapes(ensure_parallelism(evaluations), evaluations)
    )
    return deduplicate_offers_per_scrape(offer_lines).drop("scraped_at")


def build_awards(listings: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join current listings to current results to add the winner and winning price."""
    return listings.join(results.select("bid_id", "winner", "winner_price"), "bid_id")


def aggregate_bid_prices(offers: DataFrame) -> DataFrame:
    """Aggregate offers per bid into `bidders`, lowest distinct prices `l1` and `l2`, and `runner_up`.

    Every offer is also counted under a null price level, which sorts first. A bid's first three
    price levels therefore provide all four metrics in a single scan of the offers.
    """
    price_levels = offers.selectExpr(
        "bid_id", "explode(array_distinct(array(NULL, price))) AS price"
    )
    agg_exprs = alias_columns(
        l1="min(price)",
        l2="min(price) FILTER (WHERE place = 3)",
        runner_up="min(price) FILTER (WHERE place = 3 OR count > 1)",
        bidders="max(count)",
    )
    lowest_levels = get_top_n_per_key(
        price_levels.groupBy("bid_id", "price").count(), ["bid_id"], ["price"], 3
    )
    return lowest_levels.groupBy("bid_id").agg(*agg_exprs)


def build_red_flag_columns(gap_threshold: float = LARGE_GAP_THRESHOLD) -> list[Column]:
    """Build the `RED_FLAGS` columns from `winner_price` and the output of `aggregate_bid_prices`."""
    return alias_columns(
        single_bidder="bidders <=> 1",
        winner_not_lowest=null_to_false(F.expr("winner_price > l1")),
        large_gap=null_to_false(relative_gap("l1", "runner_up") > gap_threshold),
    )


def build_bid_facts(
    listings: DataFrame,
    results: DataFrame,
    offers: DataFrame,
    gap_threshold: float = LARGE_GAP_THRESHOLD,
) -> DataFrame:
    """Build one fact row per current listing with its winner, bidder count, price gap and red flags.

    All three join inputs have one row per bid and are partitioned by `bid_id`, so the joins add no
    shuffle. Filters on the output are not pushed down to every scan of the offers: to look up a
    few bids, filter the inputs or read the stored table.
    """
    return (
        listings.join(results, "bid_id", "left")
        .join(aggregate_bid_prices(offers), "bid_id", "left")
        .select(
            "bid_id",
            "buyer",
            "ministry",
            "category",
            "title",
            "quantity",
            "bid_value",
            "start_day",
            "end_day",
            "winner",
            "winner_price",
            *alias_columns(bidders="coalesce(bidders, 0)"),
            "l1",
            "l2",
            *alias_columns(gap_pct=relative_gap("l1", "l2") * 100),
            *build_red_flag_columns(gap_threshold),
        )
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.dropna(subset=list(columns))
