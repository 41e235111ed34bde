"""Derive each crawl run's collected bids, records, coverage and pending visits.

A run paginates through the bid list until it reaches its target bid count. It then visits each
bid's detail page twice, once for the result and once for the evaluations, retrying on failure.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns, evaluate_once
from bidlens.functions.names import normalize_name
from bidlens.functions.prices import parse_price
from bidlens.functions.urls import is_detail_url, page_kind
from bidlens.operators.captures import has_bid_content
from bidlens.operators.detail_pages import WINNER_EXPR, parse_pages, with_result
from bidlens.operators.listing_pages import (
    has_next_page,
    extract_page_cards,
    with_links,
)
from bidlens.portal import DEFAULT_PORTAL, Portal
from bidlens.scale.joins import get_first_per_key, get_latest_per_key, skew_join
from bidlens.scale.ordered import with_running_totals
from bidlens.schemas import BID_FIELDS, RESULT_FIELDS, to_ddl

DEFAULT_TARGET = 30
VISIT_TYPES = ("result", "evaluation")

_RUN_BID_KEYS = ["run_id", "bid_id"]


def collect_listings(
    runs: DataFrame,
    listing_pages: DataFrame,
    portal: Portal = DEFAULT_PORTAL,
    default_target: int = DEFAULT_TARGET,
) -> DataFrame:
    """Return the listing cards collected by each run, with their links, numbered by `record_no`.

    Only the latest capture of each page is used. Pagination stops at a page with no bids or no
    next page, or at the run's target. Bids listed more than once are not deduplicated.
    """
    captures = listing_pages.select(
        "run_id", "page_no", "fetched_at", "page_id", "html"
    )
    parsed_pages = parse_pages(captures).select(
        "*",
        *alias_columns(
            cards=evaluate_once(extract_page_cards()), has_next=has_next_page()
        ),
    )
    pages = get_latest_per_key(
        parsed_pages, ["run_id", "page_no"], ["fetched_at", "page_id"]
    ).selectExpr(
        "run_id",
        "page_no",
        "page_id",
        "cards",
        "size(cards) AS bids",
        "int(size(cards) = 0 OR NOT has_next) AS stops",
    )
    pages_with_totals = with_running_totals(
        pages, ["run_id"], ["page_no"], ["bids", "stops"]
    )
    targets = runs.selectExpr(
        "run_id", f"coalesce(target_count, {default_target}) AS target"
    )
    listings = (
        skew_join(pages_with_totals.filter("stops_before = 0"), targets, ["run_id"])
        .selectExpr("*", "posexplode(cards) AS (offset, card)")
        .filter("bids_before + offset < target")
        .selectExpr(
            "run_id",
            "int(bids_before + offset + 1) AS record_no",
            "page_id",
            "offset + 1 AS card_no",
            "card.*",
        )
    )
    return with_links(listings, portal)


def extract_visit_outcomes(
    captures: DataFrame, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Extract `result` and `vendors` per run and bid, each null if no visit provided it.

    The result comes from the latest result visit with non-empty HTML, the vendors from the latest
    evaluation visit that ended on a detail page. `requested` holds both visits' request URLs.
    """
    is_detail_page = is_detail_url(F.col("final_url"), portal)
    eligible_captures = captures.filter(
        F.expr("visit = 'result' AND html <> ''")
        | (F.expr("visit = 'evaluation'") & is_detail_page)
    ).select(*_RUN_BID_KEYS, "visit", "fetched_at", "capture_id", "request_url", "html")

    def latest_value_sql(column: str, visit: str) -> str:
        return f"max_by({column}, struct(fetched_at, capture_id)) FILTER (WHERE visit = '{visit}')"

    agg_exprs = alias_columns(
        result=latest_value_sql("result", "result"),
        vendors=latest_value_sql("vendors", "evaluation"),
        requested=f"array({', '.join(latest_value_sql('request_url', visit) for visit in VISIT_TYPES)})",
    )
    return (
        with_result(parse_pages(eligible_captures))
        .groupBy(*_RUN_BID_KEYS)
        .agg(*agg_exprs)
    )


def assemble_records(listings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build one nested record per listing with `bid`, a nullable `result` and `evaluations`.

    Fields that the pages do not show, such as the category and remarks, are empty. If a visit
    fetched its page from the alternate URL, that URL becomes the `result_url`.
    """
    bid_exprs = {
        field: field if field in listings.columns else "''" for field in BID_FIELDS
    }
    bid_exprs["result_url"] = (
        "if(array_contains(requested, alternate_url), alternate_url, result_url)"
    )
    evaluation_fields = "bid_id, v.vendor_name, v.vendor_rank, v.vendor_price, v.status_flag, '' AS remarks"
    return skew_join(listings, outcomes, _RUN_BID_KEYS, "left").select(
        "run_id",
        "record_no",
        *alias_columns(
            bid=F.struct(*alias_columns(**bid_exprs)),
            result=f"CAST(result AS struct<{to_ddl(RESULT_FIELDS)}>)",
            evaluations=f"coalesce(transform(vendors, v -> struct({evaluation_fields})), array())",
        ),
    )


def compute_crawl_coverage(
    runs: DataFrame, listings: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count each run's collected bids with and without a result and evaluations.

    A bid collected twice counts as found once, so its second listing counts as skipped and failed.
    """
    run_counts = (
        listings.groupBy(*_RUN_BID_KEYS)
        .count()
        .join(outcomes, _RUN_BID_KEYS, "left")
        .groupBy("run_id")
        .agg(
            *alias_columns(
                total_bids="sum(count)",
                results_found="count(result)",
                with_evaluations="count_if(array_size(vendors) > 0)",
                empty_evaluations="count_if(array_size(vendors) = 0)",
            )
        )
    )
    return (
        runs.select("run_id")
        .join(run_counts, "run_id", "left")
        .fillna(0)
        .selectExpr(
            "run_id",
            "total_bids",
            "results_found",
            "total_bids - results_found AS results_skipped",
            "with_evaluations",
            "empty_evaluations",
            "total_bids - with_evaluations - empty_evaluations AS evaluations_failed",
        )
    )


def find_visit_mismatches(outcomes: DataFrame) -> DataFrame:
    """Find outcomes where both visits list vendors but differ in bidder count, winner or price.

    Such a record mixes two versions of the page, so its red flags may be false positives.
    """
    comparison_exprs = {
        "result_bidders": "result.num_bidders",
        "evaluation_bidders": "size(vendors)",
        "result_winner": "result.winner_name",
        "evaluation_winner": f"coalesce({WINNER_EXPR}.vendor_name, '')",
        "result_price": "result.winner_price",
        "evaluation_price": f"coalesce({WINNER_EXPR}.vendor_price, '')",
    }
    result, evaluation = (
        F.struct(
            f"{visit}_bidders",
            normalize_name(f"{visit}_winner"),
            parse_price(f"{visit}_price"),
        )
        for visit in VISIT_TYPES
    )
    return (
        outcomes.filter("result.num_bidders > 0 AND size(vendors) > 0")
        .select(*_RUN_BID_KEYS, *alias_columns(**comparison_exprs))
        .filter(result != evaluation)
    )


def build_refetch_queue(
    listings: DataFrame, captures: DataFrame, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Return the visits that have not succeeded yet, each with the URL to try next."""
    url = F.col("final_url")
    succeeded = F.when(
        F.expr("visit = 'result'"), has_bid_content("lowered")
    ).otherwise(is_detail_url(url, portal))
    attempts = (
        captures.withColumn("lowered", F.lower("html"))
        .withColumn("succeeded", evaluate_once(succeeded))
        .groupBy(*_RUN_BID_KEYS, "visit")
        .agg(
            *alias_columns(
                attempts="count(*)",
                done="bool_or(succeeded)",
                last_kind=F.max_by(
                    page_kind(url, portal), F.struct("fetched_at", "capture_id")
                ),
            )
        )
    )
    expected_visits = (
        get_first_per_key(listings, _RUN_BID_KEYS, ["record_no"])
        .filter("bid_url <> ''")
        .withColumn("visit", F.explode(F.lit(list(VISIT_TYPES))))
    )
    return (
        expected_visits.join(attempts, [*_RUN_BID_KEYS, "visit"], "left")
        .filter("done IS NOT TRUE")
        .selectExpr(
            *_RUN_BID_KEYS,
            "visit",
            "coalesce(attempts, 0) AS attempts",
            "last_kind",
            """CASE WHEN result_url = '' THEN bid_url
                    WHEN last_kind IS NULL THEN result_url
                    ELSE alternate_url END AS next_url""",
        )
    )
