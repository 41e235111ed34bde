"""Schemas for scraped bid records and the flattened rows derived from them.

A bid is one tender. A record contains its listing (`bid`), its `result` and one evaluation for
each vendor that made an offer. Flattened data has one row per record and evaluation.
"""

from collections.abc import Mapping

# Field names and types for the three sections of a record, in the order they are written.
BID_FIELDS = dict.fromkeys(
    (
        "bid_id",
        "category",
        "buyer",
        "quantity",
        "bid_value",
        "award_date",
        "detail_url",
        "numeric_id",
        "title",
        "uom",
        "start_date",
        "end_date",
        "bid_url",
        "result_url",
    ),
    "string",
)
RESULT_FIELDS = {
    "bid_id": "string",
    "winner_name": "string",
    "winner_price": "string",
    "num_bidders": "int",
    "total_participants": "int",
    "result_date": "string",
}
EVALUATION_FIELDS = dict.fromkeys(
    ("bid_id", "vendor_name", "vendor_rank", "vendor_price", "status_flag", "remarks"),
    "string",
)

PRICE_COLUMNS = ("winner_price", "vendor_price")
NAME_COLUMNS = ("winner_name", "vendor_name")
ANOMALY_FLAGS = (
    "anomaly_winner_not_lowest",
    "anomaly_single_bidder",
    "anomaly_large_gap",
)

# Lineage of a flattened row: source file, record within the file, evaluation within the record.
POSITION_COLUMNS = {"file_id": "bigint", "record_no": "int", "eval_no": "int"}
FLAT_FIELDS = BID_FIELDS | RESULT_FIELDS | EVALUATION_FIELDS
CLEANED_COLUMNS = (
    POSITION_COLUMNS
    | FLAT_FIELDS
    | dict.fromkeys(PRICE_COLUMNS, "double")
    | {"is_complete": "boolean", "is_duplicate": "boolean"}
)
PROCESSED_COLUMNS = (
    CLEANED_COLUMNS | dict.fromkeys(ANOMALY_FLAGS, "boolean") | {"anomaly_count": "int"}
)
# A rejected file or record, with the rejection reason.
REJECTED_COLUMNS = {
    "file_id": "bigint",
    "record_no": "int",
    "verdict": "string",
    "unknown_fields": "array<string>",
    "rejected_text": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
