"""Add three anomaly flags to each cleaned row of a bid.

    anomaly_winner_not_lowest  the row's winner_price is above the bid's lowest positive price
    anomaly_single_bidder      the bid has exactly one distinct vendor_name, counting blanks
    anomaly_large_gap          the second-lowest positive price (ties kept) is far above the lowest

Bids without an ID all share '' or 'Unknown', so bid_id can be heavily skewed. Per-bid statistics
therefore use aggregations with a map-side combine instead of a window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.functions.competition import (
    LARGE_GAP_THRESHOLD,
    null_to_false,
    relative_gap,
)
from bidlens.operators.cleaning import compute_duplicate_flags
from bidlens.operators.partial import add_missing_columns
from bidlens.scale.joins import skew_join, get_top_n_per_key
from bidlens.scale.staging import stage_table
from bidlens.schemas import ANOMALY_FLAGS


def flag_anomalies(
    df: DataFrame,
    gap_threshold: float = LARGE_GAP_THRESHOLD,
    scope: Sequence[str] = (),
    flags: Sequence[str] = ANOMALY_FLAGS,
) -> DataFrame:
    """Add the requested `flags` and `anomaly_count`, the number of them that are true.

    Rows are grouped into bids by bid_id and the `scope` columns.
    """
    bid_keys = [*scope, "bid_id"]
    padded_df = add_missing_columns(df)
    enriched_df = skew_join(
        padded_df, _compute_bid_stats(padded_df, padded_df, bid_keys), bid_keys, "left"
    )
    return _select_flags(enriched_df, df.columns, gap_threshold, flags)


def flag_duplicates_and_anomalies(
    df: DataFrame, gap_threshold: float = LARGE_GAP_THRESHOLD, scope: Sequence[str] = ()
) -> DataFrame:
    """Combine `mark_duplicates` and `flag_anomalies`, shuffling the wide rows only once."""
    bid_keys = [*scope, "bid_id"]
    duplicate_flags = compute_duplicate_flags(df, scope)
    bidder_stats = stage_table(
        skew_join(
            duplicate_flags, _compute_bid_stats(df, duplicate_flags, bid_keys), bid_keys
        )
    )
    enriched_df = skew_join(df, bidder_stats, [*bid_keys, "vendor_name"], "left")
    return _select_flags(
        enriched_df, [*df.columns, "is_duplicate"], gap_threshold, ANOMALY_FLAGS
    )


def _compute_bid_stats(
    df: DataFrame, bidders: DataFrame, bid_keys: list[str]
) -> DataFrame:
    vendor_stats = bidders.groupBy(*bid_keys).agg(
        *alias_columns(_one_vendor="min(vendor_name) = max(vendor_name)")
    )
    priced_df = df.filter("vendor_price > 0 AND NOT isnan(vendor_price)")
    lowest_prices = (
        get_top_n_per_key(priced_df, bid_keys, ["vendor_price"], 2)
        .groupBy(*bid_keys)
        .agg(
            *alias_columns(
                _first="min(vendor_price)",
                _second="min(if(place = 2, vendor_price, NULL))",
            )
        )
    )
    return vendor_stats.join(lowest_prices, bid_keys, "left")


def _select_flags(
    enriched_df: DataFrame,
    columns: Sequence[str],
    gap_threshold: float,
    flags: Sequence[str],
) -> DataFrame:
    conditions = {
        "anomaly_winner_not_lowest": F.expr("nanvl(winner_price, NULL) > _first"),
        "anomaly_single_bidder": F.col("_one_vendor"),
        "anomaly_large_gap": relative_gap("_first", "_second") > gap_threshold,
    }
    flagged_df = enriched_df.select(
        *columns, *(null_to_false(conditions[flag]).alias(flag) for flag in flags)
    )
    return flagged_df.withColumn(
        "anomaly_count", F.expr(" + ".join(f"int({f})" for f in flags))
    )
