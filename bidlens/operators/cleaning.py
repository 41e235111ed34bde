"""Clean flattened records: parse prices, normalize names, fill nulls and flag duplicates.

Each step applies to the record fields present and leaves other columns unchanged. No step drops rows.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.functions.competition import null_to_false
from bidlens.functions.names import ABBREVIATIONS, normalize_name
from bidlens.functions.prices import parse_price
from bidlens.operators.partial import add_missing_columns
from bidlens.operators.records import (
    ACCEPTED_FILTER,
    VERDICT_COLUMNS,
    flatten_records,
    select_verdicts,
)
from bidlens.scale.joins import skew_join
from bidlens.scale.staging import stage_table
from bidlens.schemas import FLAT_FIELDS, NAME_COLUMNS, PRICE_COLUMNS

UNKNOWN = "Unknown"


class CleanedRecords(NamedTuple):
    """Accepted records, flattened and cleaned by `clean_values`, and rejected records."""

    rows: DataFrame
    rejected: DataFrame


def clean_records(validated: DataFrame) -> CleanedRecords:
    """Flatten and clean validated records, staging before the split so the JSON is read once."""
    staged = stage_table(clean_values(flatten_records(validated)))
    return CleanedRecords(
        rows=staged.filter(ACCEPTED_FILTER).drop(*VERDICT_COLUMNS),
        rejected=staged.filter(f"NOT {ACCEPTED_FILTER}").select(
            *select_verdicts(validated).columns
        ),
    )


def clean_values(df: DataFrame) -> DataFrame:
    """Apply row-level cleaning, prices and names first so their nulls do not count as missing."""
    return fill_missing(mark_complete(normalize_names(parse_prices(df))))


def parse_prices(df: DataFrame) -> DataFrame:
    """Parse winner and vendor price strings into numbers."""
    return df.withColumns(
        {name: parse_price(name) for name in _get_existing_columns(df, PRICE_COLUMNS)}
    )


def normalize_names(
    df: DataFrame, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> DataFrame:
    """Normalize winner and vendor names to a canonical spelling."""
    return df.withColumns(
        {
            name: normalize_name(name, abbreviations)
            for name in _get_existing_columns(df, NAME_COLUMNS)
        }
    )


def mark_complete(df: DataFrame) -> DataFrame:
    """Add `is_complete`, true if no record field is null or NaN. Empty strings count as present."""
    checks = [
        (
            f"nanvl({name}, NULL) IS NOT NULL"
            if dtype == "double"
            else f"{name} IS NOT NULL"
        )
        for name, dtype in df.dtypes
        if name in FLAT_FIELDS
    ]
    return df.withColumn("is_complete", F.expr(" AND ".join(checks) or "true"))


def fill_missing(
    df: DataFrame,
    string_fill: str = UNKNOWN,
    numeric_fill: float = 0,
    boolean_fill: bool = False,
) -> DataFrame:
    """Fill null strings and null or NaN numbers in record fields, and nulls in all boolean columns."""
    fields = _get_existing_columns(df, list(FLAT_FIELDS))
    return (
        df.fillna(string_fill, fields).fillna(numeric_fill, fields).fillna(boolean_fill)
    )


def compute_duplicate_flags(df: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per scope, bid and vendor, with `is_duplicate` set if that key repeats."""
    return df.groupBy(*scope_cols, "bid_id", "vendor_name").agg(
        *alias_columns(is_duplicate="count(*) > 1")
    )


def mark_duplicates(df: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Add `is_duplicate`, true for all rows that share a bid and vendor, including the first.

    Only rows with the same values in `scope_cols` are compared.
    """
    padded = add_missing_columns(df)
    duplicate_keys = compute_duplicate_flags(padded, scope_cols).filter("is_duplicate")
    return skew_join(
        padded, duplicate_keys, [*scope_cols, "bid_id", "vendor_name"], "left"
    ).select(*df.columns, null_to_false("is_duplicate").alias("is_duplicate"))


def _get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [column for column in df.columns if column in columns]
