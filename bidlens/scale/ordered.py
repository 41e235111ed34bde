"""Ordered window operations over groups that may be too large for one task.

Rows are range-partitioned by (keys, order_by) into partitions of roughly equal size. A local
window runs over each group within each partition. The last row of each local window summarises
the state to carry into the group's later partitions. These corrections apply only to groups that
cross a partition boundary, at most two rows per partition for any data, so they are broadcast.

Keys must be non-null, and `order_by` must be unique within a group. Sampling the range boundaries
recomputes the input from its last shuffle, so stage inputs that are expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bidlens.scale.staging import stage_table

_WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scan_local: _WindowTransform,
    scan_boundaries: _WindowTransform,
) -> DataFrame:
    """Run a two-phase scan, first within partitions and then across them.

    `scan_local` runs on each group's rows in each partition. `scan_boundaries` runs on the group's
    last row from each partition, and the columns it adds are joined back.
    """
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Partition boundaries are sampled, so stage the result to keep them stable across both reads.
    local_df = stage_table(
        scan_local(partitioned_df, local_window).withColumn(
            "_ends", F.isnull(_next_slice(local_window))
        )
    )

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    boundary_df = scan_boundaries(local_df.filter("_ends"), group_window)
    corrections = (
        boundary_df.withColumn(
            "_other",
            F.coalesce(F.lag("_slice").over(group_window), _next_slice(group_window)),
        )
        .filter("_other IS NOT NULL")
        .select("_slice", *keys, *boundary_df.columns[len(local_df.columns) :])
    )
    return local_df.join(F.broadcast(corrections), ["_slice", *keys], "left")


def _next_slice(window: WindowSpec) -> Column:
    return F.lead("_slice").over(window)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Sum integer columns per group: `<name>_before` over prior rows, `<name>_total` over all."""

    def build_sums(window: WindowSpec, column: str, prefix: str) -> dict[str, Column]:
        return {
            f"{prefix}_before": F.sum(column).over(_cumulative_frame(window))
            - F.col(column),
            f"{prefix}_total": F.sum(column).over(_unbounded_frame(window)),
        }

    def scan_local(local_df: DataFrame, window: WindowSpec) -> DataFrame:
        for name in sum_columns:
            local_df = local_df.withColumns(build_sums(window, name, f"_piece_{name}"))
        return local_df

    def scan_boundaries(boundary_df: DataFrame, window: WindowSpec) -> DataFrame:
        for name in sum_columns:
            boundary_df = boundary_df.withColumns(
                build_sums(window, f"_piece_{name}_total", f"_group_{name}")
            )
        return boundary_df

    return _scan(df, keys, order_by, scan_local, scan_boundaries).selectExpr(
        *df.columns,
        *(
            f"_piece_{c}_before + coalesce(_group_{c}_before, 0) AS {c}_before"
            for c in sum_columns
        ),
        *(
            f"coalesce(_group_{c}_total, _piece_{c}_total) AS {c}_total"
            for c in sum_columns
        ),
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add `previous`, the lag of `column` within each group; null for the group's first row."""

    def scan_local(local_df: DataFrame, window: WindowSpec) -> DataFrame:
        return local_df.withColumn("_before", F.lag(F.struct(column)).over(window))

    def scan_boundaries(boundary_df: DataFrame, window: WindowSpec) -> DataFrame:
        return boundary_df.withColumn("_carried", F.lag(F.struct(column)).over(window))

    return _scan(df, keys, order_by, scan_local, scan_boundaries).selectExpr(
        *df.columns, f"coalesce(_before, _carried).{column} AS previous"
    )


def with_streak_ids(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_columns: Sequence[str],
) -> DataFrame:
    """Add `stretch`, a 1-based streak ID within each group (gaps and islands).

    A streak is a run of consecutive rows with equal `state_columns`, using null-safe equality.
    """

    def scan_local(local_df: DataFrame, window: WindowSpec) -> DataFrame:
        starts_streak = ~F.equal_null("_state", F.lag("_state").over(window))
        return (
            local_df.withColumn("_state", F.struct(*state_columns))
            .withColumns(
                {
                    "_opens": starts_streak,
                    "_first": F.first("_state").over(_cumulative_frame(window)),
                }
            )
            .withColumn(
                "_stretch", F.count_if("_opens").over(_cumulative_frame(window))
            )
        )

    def scan_boundaries(boundary_df: DataFrame, window: WindowSpec) -> DataFrame:
        continues_streak = F.equal_null("_first", F.lag("_state").over(window))
        cumulative_streaks = F.expr("sum(_stretch - int(_goes_on))").over(
            _cumulative_frame(window)
        )
        return boundary_df.withColumn("_goes_on", continues_streak).withColumn(
            "_offset", cumulative_streaks - F.col("_stretch")
        )

    return _scan(df, keys, order_by, scan_local, scan_boundaries).selectExpr(
        *df.columns, "_stretch + coalesce(_offset, 0) AS stretch"
    )


def with_next_streak(
    streaks: DataFrame, keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Add `column` from the group's next streak as `alias`. Expects one row per streak."""
    next_streaks = streaks.selectExpr(
        *keys, "stretch - 1 AS stretch", f"{column} AS {alias}"
    )
    return streaks.join(next_streaks, [*keys, "stretch"], "left")
