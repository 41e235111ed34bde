"""Competition thresholds and metrics shared by flags, reports and scorecards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.columns import ColumnOrName

# Flag a second price that exceeds the first by more than this fraction of the first.
LARGE_GAP_THRESHOLD = 0.5
# A bid counts as multi-bidder when its bidder count exceeds this value.
MULTI_BIDDER_THRESHOLD = 3
# Minimum number of wins for a vendor to count as a repeat winner.
MIN_REPEAT_WINS = 2
# Competition is rated healthy or moderate above these percentages of multi-bidder bids.
HEALTHY_THRESHOLD_PCT = 50
MODERATE_THRESHOLD_PCT = 25


def relative_gap(lower: str, higher: str) -> Column:
    """Return `(higher - lower) / lower`, or null if undefined."""
    return F.expr(f"nanvl(try_divide({higher} - {lower}, {lower}), NULL)")


def null_to_false(condition: ColumnOrName) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return F.coalesce(condition, F.lit(False))


def competition_band(multi_bidder_pct: Column) -> Column:
    """Classify the percentage of multi-bidder bids as 'healthy', 'moderate' or 'low'."""
    return (
        F.when(multi_bidder_pct > HEALTHY_THRESHOLD_PCT, "healthy")
        .when(multi_bidder_pct > MODERATE_THRESHOLD_PCT, "moderate")
        .otherwise("low")
    )


def round_hundredths(value: float | None) -> float:
    """Round to two decimals by scaling by 100 and rounding half to even. None becomes 0."""
    return round((value or 0.0) * 100, 0) / 100


def flag_label(flag: ColumnOrName) -> Column:
    """Convert a flag column name to a display label, e.g. 'anomaly_large_gap' to 'Large Gap'."""
    return F.initcap(F.translate(F.regexp_replace(flag, "anomaly_", ""), "_", " "))
