"""Match each scraped listing to the result scrapes that follow it within a time window."""

from pyspark.sql import DataFrame

from bidlens.functions.columns import alias_columns
from bidlens.functions.dates import MICROS_PER_SECOND
from bidlens.scale.joins import skew_join
from bidlens.scale.ordered import with_running_totals

# Tie-break order for events with the same timestamp; it makes both window bounds inclusive.
_OPENS, _RESULT, _CLOSES = range(3)


def build_scrape_events(listings: DataFrame, results: DataFrame) -> DataFrame:
    """Union listings and results into (bid_id, scraped_at, is_result, id) events."""
    return listings.selectExpr(
        "bid_id", "scraped_at", "false AS is_result", "listing_id AS id"
    ).union(results.selectExpr("bid_id", "scraped_at", "true", "result_id"))


def results_after_listings(events: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """For each listing, count its bid's results in the next `window_seconds` and find the first.

    A range join would pair every listing of a bid with every result, so this uses a running
    count of results per bid instead. The number of matches is the count at the window's end
    minus the count at its start, and the first match is the next result after the start event.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    event_kind_expr = (
        f"explode(if(is_result, array({_RESULT}), array({_OPENS}, {_CLOSES}))) AS kind"
    )
    timeline = (
        events.distinct()
        .selectExpr("*", event_kind_expr)
        .selectExpr(
            "bid_id",
            "kind",
            "id",
            f"unix_micros(scraped_at) + if(kind = {_CLOSES}, {window_micros}, 0) at",
        )
        .selectExpr("*", f"int(kind = {_RESULT}) AS results")
    )
    running_counts = with_running_totals(
        timeline, ["bid_id"], ["at", "kind", "id"], ["results"]
    )
    listing_windows = (
        running_counts.filter(f"kind <> {_RESULT}")
        .groupBy("bid_id", *alias_columns(listing_id="id"))
        .agg(
            *alias_columns(
                opened="min(at)",
                skipped="min(results_before)",
                results="max(results_before) - min(results_before)",
            )
        )
    )
    indexed_results = running_counts.filter(f"kind = {_RESULT}").selectExpr(
        "bid_id", "results_before AS skipped", "id", "at"
    )
    return skew_join(
        listing_windows, indexed_results, ["bid_id", "skipped"], "left"
    ).selectExpr(
        "listing_id",
        "bid_id",
        "results",
        "if(results > 0, id, NULL) AS first_result_id",
        f"if(results > 0, (at - opened) DIV {MICROS_PER_SECOND}, NULL) AS wait_seconds",
    )
