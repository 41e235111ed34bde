"""Test that Python workers parse pages in bounded batches, using large synthetic pages."""

from collections.abc import Iterator

import pyarrow as pa
import pytest

from bidlens.functions import html_nodes, markup
from bidlens.plans import pages
from tests.support.rows import at, append_rows, session_settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
NUM_PAGES = 400
PADDING = f"<p>{'x' * 130_000}</p>"
LISTING_HTML_TEMPLATE = (
    '<div id="bidCard"><div class="card"><p class="block_header"><a class="bid_no_hover">{}</a>'
    '</p></div></div><div class="pagination2"></div>'
)
DETAIL_HTML = "<table><tr><th>Seller</th><th>Rank</th></tr><tbody><tr><td>Mira</td><td>L1</td></table>"


@pytest.fixture(scope="module")
def long_pages(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("long")
    run_fields = dict(run_id=1, fetched_at=at(0))
    listings = [
        run_fields
        | dict(
            page_id=n, page_no=n, html=PADDING + LISTING_HTML_TEMPLATE.format(f"B/{n}")
        )
        for n in range(NUM_PAGES)
    ]
    details = [
        run_fields
        | dict(
            capture_id=n, bid_id=f"B/{n}", visit="result", html=PADDING + DETAIL_HTML
        )
        for n in range(NUM_PAGES)
    ]
    append_rows(tables_dir, "listing_pages", listings)
    append_rows(tables_dir, "result_pages", details)
    return append_rows(
        tables_dir,
        "crawl_runs",
        [dict(run_id=1, started_at=at(0), target_count=NUM_PAGES)],
    )


@pytest.fixture
def small_workers(spark, monkeypatch):
    """Reset to Spark's default Arrow batch size; fail on oversized input or output batches."""
    split_pages = html_nodes.split_pages

    def split_pages_with_size_checks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if batch.nbytes > 9 << 20:
                raise MemoryError(f"{batch.nbytes} bytes of pages at once")
            for nodes in split_pages([batch]):
                if nodes.nbytes > 1 << 20:
                    raise MemoryError(f"{nodes.nbytes} bytes of nodes at once")
                yield nodes

    monkeypatch.setattr(html_nodes, "split_pages", split_pages_with_size_checks)
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def test_user_configured_batch_limit_is_preserved(spark):
    with session_settings(spark, {MAX_BATCH_BYTES_KEY: "12345"}):
        markup.parse_html(spark, "html")
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "12345"


def test_crawl_coverage_uses_bounded_memory_on_large_pages(
    spark, long_pages, small_workers
):
    (run,) = pages.crawl_coverage(spark, long_pages).collect()
    assert (run.total_bids, run.results_found) == (NUM_PAGES, NUM_PAGES)


def test_full_pipeline_uses_bounded_memory_on_large_pages(
    spark, long_pages, small_workers
):
    (winner,) = (
        pages.pages_to_report(spark, long_pages).filter("size(bid_ids) > 0").collect()
    )
    assert (winner.name, set(winner.bid_ids)) == (
        "mira",
        {f"B/{n}" for n in range(NUM_PAGES)},
    )


def test_layout_drift_uses_bounded_memory_on_large_pages(
    spark, long_pages, small_workers
):
    (month,) = pages.layout_drift(spark, long_pages).collect()
    assert (month.layout, month.captures, month.without_vendors) == (
        "seller|rank",
        NUM_PAGES,
        0,
    )


def test_listing_extraction_uses_bounded_memory_on_large_pages(
    spark, long_pages, small_workers
):
    listings_df = pages.collect_run_listings(spark, long_pages).select(
        "record_no", "page_id", "bid_id"
    )
    assert sorted(map(tuple, listings_df.collect())) == [
        (n + 1, n, f"B/{n}") for n in range(NUM_PAGES)
    ]
