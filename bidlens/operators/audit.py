"""Audit metrics for cleaning and processing runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import create_literal_df, alias_columns
from bidlens.functions.prices import positive
from bidlens.scale.order_statistics import compute_global_median

_MEASURE_CONDITIONS = {
    "all": "true",
    "winner_not_lowest": "anomaly_winner_not_lowest",
    "single_bidder": "anomaly_single_bidder",
    "large_gap": "anomaly_large_gap",
    "one_or_more": "anomaly_count >= 1",
    "two_or_more": "anomaly_count >= 2",
}


def compute_cleaning_metrics(
    files: DataFrame, cleaned: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Summarize records, rows, distinct names, price ranges, completeness and duplicates per raw file."""
    rejected_metrics = rejected.groupBy("file_id").agg(
        *alias_columns(
            readable="bool_and(record_no > 0)",
            rejected_records="count_if(record_no > 0)",
        )
    )
    count_exprs = {
        "total_rows": "count(*)",
        "complete_rows": "count_if(is_complete)",
        "duplicate_rows": "count_if(is_duplicate)",
        "vendor_names": "count(DISTINCT vendor_name)",
        "winner_names": "count(DISTINCT winner_name)",
    }
    range_exprs = {
        f"{agg_func}_{price_col}": f"{agg_func}({price_col})"
        for price_col in ("vendor_price", "winner_price")
        for agg_func in ("min", "max")
    }
    # Exactly one row of each record has eval_no 0 or 1.
    cleaned_metrics = cleaned.groupBy("file_id").agg(
        *alias_columns(
            accepted_records="count_if(eval_no <= 1)", **count_exprs, **range_exprs
        )
    )
    count_cols = ["accepted_records", "rejected_records", *count_exprs]
    return (
        files.select("file_id")
        .join(rejected_metrics, "file_id", "left")
        .join(cleaned_metrics, "file_id", "left")
        .fillna({"readable": True} | dict.fromkeys(count_cols, 0))
        .select("file_id", "readable", *count_cols, *range_exprs)
    )


def processing_summary(processed: DataFrame) -> DataFrame:
    """Return a one-row summary of size, completeness, duplicates, anomalies and positive prices."""
    df = processed.withColumn("price", positive("vendor_price"))
    metrics_df = df.agg(
        *alias_columns(
            total_rows="count(*)",
            unique_bids="count(DISTINCT bid_id)",
            unique_vendors="count(DISTINCT vendor_name)",
            completeness_pct="try_divide(count_if(is_complete), count(*)) * 100",
            duplicate_rows="count_if(is_duplicate)",
            anomalous_rows="count_if(anomaly_count > 0)",
            min_price="min(price)",
            max_price="max(price)",
            mean_price="avg(price)",
            prices="count(price)",
        )
    )
    *metric_values, price_count = metrics_df.first()
    metric_values.append(compute_global_median(df, "price", price_count))
    schema = metrics_df.schema[:-1].add("median_price", "double")
    return create_literal_df(df.sparkSession, [tuple(metric_values)], schema)


def anomaly_totals(processed: DataFrame) -> DataFrame:
    """Count rows and bids in total, per flag, and with at least one and at least two flags."""
    counts_per_bid = processed.groupBy("bid_id").agg(
        *alias_columns(
            **{
                measure: f"count_if({condition})"
                for measure, condition in _MEASURE_CONDITIONS.items()
            }
        )
    )
    totals = [
        F.struct(
            *alias_columns(
                measure=f"'{measure}'",
                row_count=f"coalesce(sum(`{measure}`), 0)",
                bid_count=f"count_if(`{measure}` > 0)",
            )
        )
        for measure in _MEASURE_CONDITIONS
    ]
    return counts_per_bid.agg(F.array(*totals).alias("totals")).select(
        F.inline("totals")
    )
