"""Estimate each vendor's price level relative to its competitors, controlling for the tender.

The model is ln(price) = bid level + vendor level, fitted by least squares with a ridge penalty
on the vendor levels. A bid's level is its mean residual after subtracting the vendor levels, so
only the vendor levels v are unknown:

    (offers + penalty) * v - sum over its bids of the bid's mean v = sum of its centred ln(price)

A single-offer vendor's level is 1 / (1 + penalty) of its residual from the bid level. It is thus
eliminated from the system, and its offer has weight penalty / (1 + penalty) in the bid's means.

The remaining system is solved by matrix-free conjugate gradients. The Chronopoulos and Gear (1989)
variant computes all inner products together, so each iteration takes a single pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.scale.joins import skew_join
from bidlens.scale.resident import CachedPartitionedTable
from bidlens.scale.staging import (
    stage_with_surrogate_key,
    release_staged,
    stage_table,
    stage_with_metrics,
)

# Convergence usually takes a few dozen iterations; this cap only guards against numerical failure.
MAX_ITERATIONS = 2000

_SCALED_RESIDUAL_SQL = "(residual / weight)"


def estimate_price_levels(
    offers: DataFrame, penalty: float = 5.0, tolerance: float = 1e-7
) -> DataFrame:
    """Return `price_factor`, to a relative `tolerance`, for each vendor with a priced competitor."""
    priced_offers = stage_table(
        offers.selectExpr("bid_id", "vendor", "ln(price) AS y")
    ).dropna()
    bids = stage_with_surrogate_key(
        priced_offers.groupBy("bid_id").count().filter("count >= 2").drop("count"),
        "bid_no",
    )
    contested_offers = stage_table(
        skew_join(priced_offers, bids, ["bid_id"]).drop("bid_id")
    )
    vendors = stage_with_surrogate_key(
        contested_offers.groupBy("vendor").agg(*alias_columns(offers="count(*)")), "id"
    )
    observations = stage_table(
        skew_join(contested_offers, vendors, ["vendor"]).drop("vendor")
    )
    release_staged(bids, contested_offers)
    levels = _fit(observations, penalty, tolerance)
    return vendors.join(levels, "id").selectExpr(
        "vendor", "offers", "exp(level) AS price_factor"
    )


def _fit(observations: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    """Fit a `level` per vendor `id` from `bid_no`, log price `y` and the vendor's `offers` count."""
    weight_sql = f"if(offers > 1, 1D, {penalty / (1 + penalty)!r}D)"
    bid_stats = stage_table(
        observations.groupBy("bid_no").agg(
            *alias_columns(
                size=f"sum({weight_sql})",
                mean=f"sum({weight_sql} * y) / sum({weight_sql})",
            )
        )
    )
    centred_offers = stage_table(
        skew_join(observations, bid_stats, ["bid_no"]).selectExpr(
            "bid_no", "size", "id", "offers", "y - mean AS centred"
        )
    )
    multi_offer_rows = centred_offers.filter("offers > 1")
    single_offer_rows = centred_offers.filter("offers = 1")
    equations = stage_table(
        multi_offer_rows.groupBy("id").agg(
            *alias_columns(weight=f"count(*) + {penalty}D", residual="sum(centred)")
        )
    )
    with (
        CachedPartitionedTable(
            multi_offer_rows.select("id", "bid_no"), "id"
        ) as by_vendor,
        CachedPartitionedTable(
            multi_offer_rows.select("bid_no", "size", "id"), "bid_no"
        ) as by_bid,
    ):
        # The matrix is diagonally dominant by at least the penalty, so the error in any level is
        # bounded by the largest residual divided by the penalty.
        levels = _solve(equations, by_vendor, by_bid, tolerance * penalty)
        level_sums = stage_table(
            _sums_per_bid(by_vendor, levels.selectExpr("id", "level AS value"))
        )
    return levels.union(
        skew_join(single_offer_rows, level_sums, ["bid_no"], "left").selectExpr(
            "id", f"(centred + coalesce(total, 0) / size) / {1 + penalty}D"
        )
    )


def _solve(
    equations: DataFrame,
    by_vendor: CachedPartitionedTable,
    by_bid: CachedPartitionedTable,
    max_residual: float,
) -> DataFrame:
    state = equations.selectExpr("*", "0D AS level", "0D AS direction", "0D AS effect")
    previous_rho = alpha = None
    staged_state = state
    for _ in range(MAX_ITERATIONS):
        state, metrics = stage_with_metrics(
            _with_matvec_product(state, by_vendor, by_bid),
            size=f"sum(residual * {_SCALED_RESIDUAL_SQL})",
            curvature=f"sum(response * {_SCALED_RESIDUAL_SQL})",
            worst="coalesce(max(abs(residual)), 0)",
        )
        release_staged(staged_state)
        staged_state = state
        if metrics["worst"] <= max_residual:
            return state.select("id", "level")
        rho = metrics["size"]
        curvature = metrics["curvature"]
        beta = 0.0
        if previous_rho is not None:
            beta = rho / previous_rho
            curvature -= beta * rho / alpha
        previous_rho, alpha = rho, rho / curvature
        state = state.withColumns(
            {
                "direction": F.expr(f"{_SCALED_RESIDUAL_SQL} + {beta!r}D * direction"),
                "effect": F.expr(f"response + {beta!r}D * effect"),
            }
        ).withColumns(
            {
                "level": F.expr(f"level + {alpha!r}D * direction"),
                "residual": F.expr(f"residual - {alpha!r}D * effect"),
            }
        )
    raise ArithmeticError(f"price levels did not converge in {MAX_ITERATIONS} steps")


def _with_matvec_product(
    state: DataFrame, by_vendor: CachedPartitionedTable, by_bid: CachedPartitionedTable
) -> DataFrame:
    """Add `response`, the product of the system matrix and the preconditioned residual."""
    totals = _sums_per_bid(
        by_vendor, state.selectExpr("id", f"{_SCALED_RESIDUAL_SQL} AS value")
    )
    bid_mean_sums = (
        by_bid.with_values(totals)
        .groupBy("id")
        .agg(*alias_columns(means="sum(total / size)"))
    )
    return (
        state.join(bid_mean_sums, "id")
        .withColumn("response", F.expr("residual - means"))
        .drop("means")
    )


def _sums_per_bid(by_vendor: CachedPartitionedTable, values: DataFrame) -> DataFrame:
    return (
        by_vendor.with_values(values)
        .groupBy("bid_no")
        .agg(*alias_columns(total="sum(value)"))
    )
