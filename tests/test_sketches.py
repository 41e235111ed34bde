"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

from bidlens.operators import sketches
from tests.support.rows import parametrize_queries, run_duckdb_query, read_table_rows


def get_evaluations_with_vendor(tables) -> list[dict]:
    names = run_duckdb_query(tables, "normalize_vendor_names")
    vendor_by_eval_id = {
        row["row_id"]: row["normalized"] for row in names if row["source"] == "vendor"
    }
    rows = read_table_rows(tables, "vendor_evaluations")
    return [row | {"vendor": vendor_by_eval_id[row["eval_id"]]} for row in rows]


@parametrize_queries("approx_distinct_vendors")
def test_distinct_counts_are_within_five_percent(tables, answer):
    rows_by_period = defaultdict(list)
    for row in get_evaluations_with_vendor(tables):
        for period in ("%Y-%m", "%Y", "ALL"):
            rows_by_period[row["scraped_at"].strftime(period)].append(row)
    estimates = {row["time_period"]: row for row in answer}
    assert estimates.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        assert estimates[period]["row_count"] == len(rows)
        for estimate_col, source_col in (("vendors", "vendor"), ("bids", "bid_id")):
            exact_count = len({row[source_col] for row in rows})
            assert (
                abs(estimates[period][estimate_col] - exact_count) <= 0.05 * exact_count
            )


@parametrize_queries("frequent_bidders")
def test_finds_all_frequent_bidders_with_counts_within_error_bound(tables, answer):
    names = (row["vendor"].strip() for row in get_evaluations_with_vendor(tables))
    exact_counts = Counter(
        name
        for name in names
        if name not in ("", "-", "n/a", "na", "nil", "none", "null")
    )
    required_vendors = {
        vendor
        for vendor, count in exact_counts.items()
        if 200 * count >= exact_counts.total()
    }
    allowed_vendors = {
        vendor
        for vendor, count in exact_counts.items()
        if 250 * count >= exact_counts.total()
    }
    assert (
        required_vendors
        and required_vendors <= {row["vendor"] for row in answer} <= allowed_vendors
    )
    for row in answer:
        assert row["total_rows"] == exact_counts.total()
        assert (
            abs(row["estimated_rows"] - exact_counts[row["vendor"]])
            <= exact_counts.total() / 1000
        )


def test_estimates_above_sketch_capacity_are_accurate_and_ignore_duplicates_and_order(
    spark,
):
    evaluations_df = spark.range(300_000).selectExpr(
        "TIMESTAMP '2025-01-01' AS scraped_at",
        "string(id DIV 3) AS bid_id",
        "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 300 = 1 THEN 'less' ELSE string(id) END"
        " AS vendor_name",
    )
    baseline, with_duplicates = (
        sketches.estimate_distinct_per_period(
            sketches.build_monthly_sketches(input_df)
        ).first()
        for input_df in (
            evaluations_df,
            evaluations_df.union(evaluations_df).repartition(7),
        )
    )
    assert (baseline.vendors, baseline.bids) == (
        with_duplicates.vendors,
        with_duplicates.bids,
    )
    assert (
        abs(baseline.bids - 100_000) < 5_000
        and abs(baseline.vendors - 297_502) < 15_000
    )
    (frequent_bidder,) = sketches.frequent_bidders(evaluations_df).collect()
    assert (
        frequent_bidder.vendor == "often"
        and 1_500 <= frequent_bidder.estimated_rows <= 1_800
    )
