"""Test the queries over captured pages against a page-by-page pure-Python reference."""

import json

from bidlens.operators import detail_pages
from bidlens.plans.catalog import get_all_queries
from tests.support import crawl_rules
from tests.support.rows import (
    parametrize_queries,
    assert_same_rows,
    at,
    append_rows,
    run_duckdb_query,
)

QUERIES_WITH_REFERENCE = [
    name for name in get_all_queries() if hasattr(crawl_rules, name)
]


@parametrize_queries(*QUERIES_WITH_REFERENCE)
def test_query_matches_reference_implementation(name, tables, answer):
    expected = getattr(crawl_rules, name)(tables)
    assert expected, "the tables must give the query something to find"
    assert_same_rows(answer, expected)


@parametrize_queries("pages_to_report")
def test_full_pipeline_reports_on_extracted_records(tables, answer, tmp_path):
    content = json.dumps(crawl_rules.extract_bid_records(tables))
    append_rows(
        tmp_path, "raw_files", [{"file_id": 1, "written_at": at(0), "content": content}]
    )
    assert_same_rows(answer, run_duckdb_query(tmp_path, "insights_report"))


def test_page_with_many_vendors_is_parsed_without_truncation(spark):
    ranks = range(30_000, 0, -1)
    rows_html = "".join(
        f"<tr><td><span>v{n}</span></td><td>L{n}</td></tr>" for n in ranks
    )
    html = f"<table><tr><th>Seller</th><th>Rank</th></tr><tbody>{rows_html}</tbody></table>"
    captures_df = spark.createDataFrame(
        [(1, "b", html)], ["capture_id", "bid_id", "html"]
    )
    result = detail_pages.page_results(captures_df).first()
    assert (result.winner_name, result.num_bidders) == ("v1", 30_000)
    assert detail_pages.table_cells(captures_df).count() == 60_002
