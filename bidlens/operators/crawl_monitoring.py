"""Monitor crawl health: portal layout drift, blocked access, failures and stalls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.functions.dates import MICROS_PER_SECOND, utc_month
from bidlens.functions.urls import ALTERNATE_VIEW
from bidlens.operators.detail_pages import parse_pages, with_vendor_lines
from bidlens.scale.joins import skew_join
from bidlens.scale.ordered import with_next_streak, with_streak_ids
from bidlens.scale.staging import stage_table

# The crawler waits this long for a captcha to be solved; a longer pause is a stall.
STALL_SECONDS = 300

_BLOCK_COUNT_EXPRS = {
    "captchas": "count_if(has_captcha)",
    "logins": "count_if(page_kind = 'login')",
}


def compute_layout_drift(captures: DataFrame) -> DataFrame:
    """Compute the monthly share and extraction failures of each evaluation table header layout.

    The window that finds a layout's first month has only one row per month in each partition.
    """
    pages = with_vendor_lines(parse_pages(captures.select("fetched_at", "html")))
    layouts = stage_table(
        pages.filter("chosen IS NOT NULL")
        .groupBy(
            *alias_columns(
                fetch_month=utc_month("fetched_at"),
                layout="lower(array_join(chosen.headers, '|'))",
            )
        )
        .agg(
            *alias_columns(
                captures="count(*)",
                without_vendors="count_if(size(vendors) = 0)",
                without_price_column="count_if(chosen.price_col IS NULL)",
            )
        )
    )
    monthly_totals = layouts.groupBy("fetch_month").agg(
        *alias_columns(in_month="sum(captures)")
    )
    return skew_join(layouts, monthly_totals, ["fetch_month"]).selectExpr(
        *layouts.columns,
        "100D * captures / in_month AS share_pct",
        "fetch_month = min(fetch_month) OVER (PARTITION BY layout) AS is_new",
    )


def find_blocked_episodes(
    classified_captures: DataFrame, min_captures: int = 2
) -> DataFrame:
    """Find streaks of consecutive unusable captures per run, with the time the run recovered."""
    order_cols = ["fetched_at", "capture_id"]
    capture_statuses = stage_table(
        classified_captures.select(
            "run_id", *order_cols, "bid_id", "page_kind", "has_captcha", "usable"
        )
    )
    agg_exprs = {
        "first_capture_id": "min_by(capture_id, struct(fetched_at, capture_id))",
        "started_at": "min(fetched_at)",
        "ended_at": "max(fetched_at)",
        "captures": "count(*)",
        "bids": "count(DISTINCT bid_id)",
        **_BLOCK_COUNT_EXPRS,
    }
    streaks = (
        with_streak_ids(capture_statuses, ["run_id"], order_cols, ["usable"])
        .groupBy("run_id", "stretch", "usable")
        .agg(*alias_columns(**agg_exprs))
    )
    return (
        with_next_streak(streaks, ["run_id"], "started_at", "recovered_at")
        .filter(f"NOT usable AND captures >= {min_captures}")
        .select("run_id", *agg_exprs, "recovered_at")
    )


def compute_health_windows(
    classified_captures: DataFrame,
    min_captures: int = 10,
    max_failure_rate: float = 0.25,
) -> DataFrame:
    """Count captures and failures in 10-minute windows sliding by 5 minutes, with an `alert` flag."""
    count_exprs = {
        "captures": "count(*)",
        "failed": "count_if(NOT usable)",
        **_BLOCK_COUNT_EXPRS,
    }
    return (
        classified_captures.groupBy(F.window("fetched_at", "10 minutes", "5 minutes"))
        .agg(*alias_columns(**count_exprs))
        .selectExpr(
            "window.start AS window_start",
            *count_exprs,
            f"captures >= {min_captures} AND failed > {max_failure_rate} * captures AS alert",
        )
    )


def aggregate_activity_buckets(
    captures: DataFrame, stall_seconds: int = STALL_SECONDS
) -> DataFrame:
    """Aggregate each run's captures into fixed time buckets too short to contain a stall."""
    bucket_expr = f"floor(unix_seconds(fetched_at) / {stall_seconds})"
    return captures.groupBy("run_id", *alias_columns(cell=bucket_expr)).agg(
        *alias_columns(
            started_at="min(fetched_at)",
            ended_at="max(fetched_at)",
            captures="count(*)",
            retries=f"count_if(contains(request_url, '{ALTERNATE_VIEW}'))",
        )
    )


def crawl_sessions(buckets: DataFrame, stall_seconds: int = STALL_SECONDS) -> DataFrame:
    """Sessionize the output of `aggregate_activity_buckets`, starting a new session after a stall.

    Rows for the same bucket are merged first, so the size of a window partition is bounded by the
    run's duration rather than its capture count.
    """
    merge_exprs = alias_columns(
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        captures="sum(captures)",
        retries="sum(retries)",
    )
    run_window = Window.partitionBy("run_id").orderBy("cell")
    gap_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(run_window)
    )
    return (
        buckets.groupBy("run_id", "cell")
        .agg(*merge_exprs)
        .withColumn("stalled", gap_micros > stall_seconds * MICROS_PER_SECOND)
        .withColumn("session", F.count_if("stalled").over(run_window))
        .groupBy("run_id", "session")
        .agg(*merge_exprs)
        .drop("session")
    )
