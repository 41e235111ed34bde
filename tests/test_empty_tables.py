"""Test that every query runs on empty tables."""

from bidlens.plans.catalog import get_all_queries
from tests.support.rows import parametrize_queries

# Queries that return a fixed number of rows even on empty input; all others return no rows.
FIXED_ROW_COUNTS = {
    "anomaly_totals": 6,
    "custom_flag_report": 5,
    "gap_threshold_sweep": 10,
    "insights_report": 10,
    "pages_to_report": 10,
    "processing_summary": 1,
    "report_digest": 4,
    "report_partial_columns": 3,
}


@parametrize_queries(*get_all_queries(), on=("empty",))
def test_query_runs_on_empty_tables(name, answer):
    assert len(answer) == FIXED_ROW_COUNTS.get(name, 0)
