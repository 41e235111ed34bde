"""Regression tests for the physical plan properties that keep queries efficient at scale."""

import re

import pytest

from bidlens.operators import current, detail_pages, listing_pages
from bidlens.operators.cleaning import clean_values
from bidlens.operators.records import ACCEPTED_FILTER, flatten_records, validate_records
from bidlens.plans import market, scrapes
from bidlens.sources.raw_json import split_records
from bidlens.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("extract", "table"),
    [
        (detail_pages.table_cells, "result_pages"),
        (detail_pages.vendor_rows, "result_pages"),
        (detail_pages.page_results, "result_pages"),
        (listing_pages.bid_cards, "listing_pages"),
    ],
)
def test_extraction_parses_each_page_once_and_never_shuffles(
    spark, odd_tables, plan_of, extract, table
):
    plan = plan_of(extract(read_table(spark, odd_tables, table)))
    assert (
        count_plan_operators(plan, "ArrowEvalPython"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 0)


def test_records_are_parsed_once_and_cleaned_without_python_udf_or_shuffle(
    spark, odd_tables, plan_of
):
    validated_df = validate_records(
        split_records(read_table(spark, odd_tables, "raw_files"))
    )
    plan = plan_of(clean_values(flatten_records(validated_df.filter(ACCEPTED_FILTER))))
    assert plan.count("from_json") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_vendor_filter_does_not_duplicate_name_normalization(
    spark, odd_tables, plan_of
):
    offers_df = current.current_offers(
        read_table(spark, odd_tables, "vendor_evaluations")
    )
    assert plan_of(offers_df.filter("vendor <> 'x'")).count("incorporated") == 1


def test_scans_prune_unused_columns(spark, odd_tables, plan_of):
    plan = plan_of(market.gap_threshold_sweep(spark, odd_tables))
    scanned_columns = set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {
        "bid_id",
        "scraped_at",
        "eval_id",
        "vendor_name",
        "vendor_price",
    }


def test_filter_on_bid_fact_inputs_is_pushed_down_to_every_scan(
    spark, odd_tables, plan_of
):
    input_queries = (
        scrapes.current_listings,
        scrapes.current_results,
        scrapes.current_offers,
    )
    filtered_dfs = [
        query(spark, odd_tables).filter("bid_id = 'B/5'") for query in input_queries
    ]
    plan = plan_of(current.build_bid_facts(*filtered_dfs))
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    assert pushed_filters and all(
        "EqualTo(bid_id,B/5)" in filters for filters in pushed_filters
    )


def test_bid_facts_scan_evaluations_twice_with_bounded_shuffle_count(
    spark, odd_tables, plan_of, scattered
):
    plan = plan_of(scrapes.current_facts(spark, odd_tables))
    assert len(re.findall(r"ReadSchema: (?!.*(listing_id|result_id))", plan)) == 2
    assert count_plan_operators(plan, "Exchange") <= 9
