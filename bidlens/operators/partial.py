"""Handle exports with missing columns: checks that cannot run return false or 0, not an error."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.schemas import PROCESSED_COLUMNS

# Columns required by each check.
REQUIRED_COLUMNS = {
    "duplicates": ("bid_id", "vendor_name"),
    "winner not lowest": ("bid_id", "vendor_price", "winner_price"),
    "single bidder": ("bid_id", "vendor_name"),
    "large gap": ("bid_id", "vendor_price"),
    "multi-bidder percentage": ("bid_id", "vendor_name"),
    "price gaps": ("bid_id", "vendor_price"),
    "repeat winners": ("bid_id", "winner_name"),
    "categories": ("bid_id", "category"),
}


def describe_skipped_checks(columns: Iterable[str]) -> list[str]:
    """Return a message for each check that is skipped because a required column is missing."""
    available_columns = set(columns)
    return [
        f"Skipped {check}: no column {', '.join(missing)}"
        for check, required in REQUIRED_COLUMNS.items()
        if (
            missing := [
                column for column in required if column not in available_columns
            ]
        )
    ]


def add_missing_columns(df: DataFrame) -> DataFrame:
    """Add any missing required columns as typed nulls, which no check counts or flags."""
    missing = {
        column for required in REQUIRED_COLUMNS.values() for column in required
    } - set(df.columns)
    if not missing:
        return df
    return df.withColumns(
        {
            column: F.lit(None).cast(PROCESSED_COLUMNS[column])
            for column in sorted(missing)
        }
    )
