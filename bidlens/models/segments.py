"""Segment vendors by bidding behaviour using k-means on their scorecards."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.scale.staging import stage_table, stage_with_metrics

FEATURES = {
    "log_bids": "ln(bids)",
    "win_rate_pct": "win_rate_pct",
    "disqualified_share": "disqualified_bids / bids",
    # The ratio of two mistyped prices can overflow, and k-means requires finite values.
    "log_price_ratio": "ln(least(mean_price_ratio, 1e308))",
}


class SegmentationResult(NamedTuple):
    """Each vendor's segment, and each segment's size and mean features."""

    vendors: DataFrame
    profiles: DataFrame


def segment_vendors(
    scorecards: DataFrame, num_segments: int = 5, min_bids: int = 5, restarts: int = 2
) -> SegmentationResult:
    """Cluster vendors with at least `min_bids` bids on their standardised `FEATURES`.

    Segments are numbered by descending size. The seeded restart with the lowest cost is kept.
    """
    vendors, metrics = stage_with_metrics(
        scorecards.filter(
            f"bids >= {min_bids} AND mean_price_ratio IS NOT NULL"
        ).select("vendor", "bids", *alias_columns(**FEATURES)),
        vendors="count(*)",
        **{f"mean_{name}": f"coalesce(avg({name}), 0)" for name in FEATURES},
        **{f"spread_{name}": f"stddev_pop({name})" for name in FEATURES},
    )
    standardised = [
        (
            (F.col(name) - metrics[f"mean_{name}"]) / metrics[f"spread_{name}"]
            if metrics[f"spread_{name}"]
            else F.lit(0.0)
        )
        for name in FEATURES
    ]
    points = vendors.withColumn("features", array_to_vector(F.array(*standardised)))
    if metrics["vendors"]:
        clustered = stage_table(
            _fit_best_kmeans(points, num_segments, restarts)
            .transform(points)
            .drop("features")
        )
    else:
        clustered = vendors.withColumn("prediction", F.lit(0))

    sizes = clustered.groupBy("prediction").agg(
        *alias_columns(size="count(*)", first="min(vendor)")
    )
    clusters_by_size = [
        row["prediction"]
        for row in sizes.orderBy(F.desc("size"), "first").take(num_segments)
    ]
    segment_id = F.array_position(
        F.lit(clusters_by_size).cast("array<int>"), F.col("prediction")
    )
    segmented = clustered.withColumn("segment", segment_id.cast("int"))
    mean_exprs = {name: f"avg({name})" for name in FEATURES}
    return SegmentationResult(
        vendors=segmented.select("vendor", "bids", "segment"),
        profiles=segmented.groupBy("segment").agg(
            *alias_columns(vendors="count(*)", **mean_exprs)
        ),
    )


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, restarts: int
) -> KMeansModel:
    def count_empty_clusters(model: KMeansModel) -> int:
        return num_segments - sum(size > 0 for size in model.summary.clusterSizes)

    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(k=num_segments, maxIter=50, tol=5e-3, solver="row")
    models = [k_means.setSeed(seed).fit(points) for seed in range(restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if not count_empty_clusters(best_model):
        return best_model
    # Initialization samples distant points first, so small datasets need more steps to cover all.
    return min(
        best_model,
        k_means.setInitSteps(2 * num_segments).fit(points),
        key=count_empty_clusters,
    )
