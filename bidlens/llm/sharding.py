"""Shard a table into contiguous ranges of a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in every column, so each shard has tight min/max bounds
and a filter on any of the columns can prune most shards. All steps are Spark expressions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from bidlens.functions.columns import alias_columns
from bidlens.llm.frames import column, columns_except
from bidlens.scale.ordered import with_running_totals
from bidlens.scale.staging import batch_stages, stage_table
from bidlens.sources.versions import read_stored_table, replace_table

SHARD_COLUMNS = ("curve_index", "shard", "slot")
# The Hilbert transition table has dimensions x 4^dimensions entries.
MAX_DIMENSIONS = 5
# Parquet readers ignore directories whose names start with an underscore.
_BOUNDS_DIR = "_boxes"


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_breakers: Sequence[str],
    weight_column: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard`, and `slot`, the consecutive row index in the shard.

    Each dimension, of any orderable type, is split into 2^`bits` bins by its exact quantiles. Rows
    are sorted by the Hilbert index of their grid cell and then by `tie_breakers`, which also spread
    a hot cell across tasks and shards. The sorted rows are split into ranges whose row counts
    differ by at most one or, given an integer `weight_column`, into ranges of nearly equal weight.

    Nulls sort first in dimensions and tie breakers, and a weight that is null or below 1 counts
    as 1. Rows that tie on every sort key get consecutive slots. Texts are not truncated, shards in
    excess of the row count stay empty, and empty input returns an empty result. Existing columns
    with the three output names are overwritten.
    """
    if (
        not 0 < len(dimensions) <= MAX_DIMENSIONS
        or not 0 < bits <= 10
        or num_shards < 1
    ):
        raise ValueError(
            f"need 1 to {MAX_DIMENSIONS} dimensions, 1 to 10 bits and some shards"
        )
    weight = column(weight_column).cast("long") if weight_column else F.lit(1)
    axes = {f"axis_{n}": column(name) for n, name in enumerate(dimensions)}
    input_df = df.select(
        *alias_columns(
            **axes,
            row=F.struct(*columns_except(df, SHARD_COLUMNS)),
            ties=F.struct(*map(column, tie_breakers)),
            weight=F.greatest(weight, F.lit(1)),
        )
    )
    index = hilbert_index(_quantile_bins(input_df.select(*axes), bits), bits)
    sorted_df = stage_table(
        input_df.withColumn("curve_index", index)
        .drop(*axes)
        .repartitionByRange("curve_index", "ties")
        .sortWithinPartitions("curve_index", "ties")
        .withColumns(
            {"slice": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    return (
        sorted_df.join(
            F.broadcast(_compute_shard_ranges(sorted_df, num_shards)), "slice"
        )
        .filter("number BETWEEN first_number AND last_number")
        .selectExpr(
            "row.*",
            "curve_index",
            "shard",
            "first_slot + number - first_number AS slot",
        )
    )


def _compute_shard_ranges(sorted_df: DataFrame, num_shards: int) -> DataFrame:
    """Return each shard's row number range per partition, in at most partitions + shards rows.

    Row numbers increase across partitions and are consecutive within each one. Only the row numbers
    and weights are read here, so the wide rows are shuffled just once.
    """
    weights_df = sorted_df.selectExpr("slice", "number", "weight", "1 AS rows")
    ranked_df = with_running_totals(weights_df, [], ["number"], ["rows", "weight"])
    midpoint_sql = "2 * CAST(weight_before AS DECIMAL(20)) + weight"
    range_aggs = alias_columns(
        first_number="min(number)", last_number="max(number)", rank="min(rows_before)"
    )
    return (
        ranked_df.groupBy(
            "slice",
            *alias_columns(
                shard=f"int(({midpoint_sql}) * {num_shards} DIV (2 * weight_total))"
            ),
        )
        .agg(*range_aggs)
        .withColumn("first_slot", F.expr("rank - min(rank) OVER (PARTITION BY shard)"))
    )


def write_shards(sharded_df: DataFrame, path: str, dimensions: Sequence[str]) -> None:
    """Write Parquet files in curve order to `shard=N` partitions, then write the shard bounds.

    The output of `hilbert_shards` is already range-partitioned along the curve and is not shuffled
    again. A large shard spans several files.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    bounds = F.struct(*map(column, dimensions))
    # The type of `layout` gives readers the schema even when there are no data files.
    metadata_columns = alias_columns(
        box=bounds, layout=F.lit(None).cast(sharded_df.schema)
    )
    bounds_df = compute_shard_bounds(sharded_df, dimensions).select(
        "shard", *metadata_columns
    )
    replace_table(bounds_df, f"{path}/{_BOUNDS_DIR}")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows whose dimensions fall within the inclusive (low, high) `ranges`.

    Only shards whose bounds overlap the ranges are scanned. An endpoint of None is unbounded, and
    null values never satisfy any other endpoint. Raises an error if the write did not complete.
    """
    bounds_df = read_stored_table(spark, f"{path}/{_BOUNDS_DIR}")
    df = spark.read.schema(bounds_df.schema["layout"].dataType).parquet(path)
    for name, (low, high) in ranges.items():
        bounds = F.col("box")[name]
        if low is not None:
            bounds_df, df = bounds_df.filter(bounds["high"] >= low), df.filter(
                column(name) >= low
            )
        if high is not None:
            bounds_df, df = bounds_df.filter(bounds["low"] <= high), df.filter(
                column(name) <= high
            )
    return df.filter(
        F.col("shard").isin([row.shard for row in bounds_df.select("shard").collect()])
    )


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the (low, high) bounds of each dimension per shard, used for shard pruning."""
    bounds = [
        F.struct(
            *alias_columns(low=F.min(column(name)), high=F.max(column(name)))
        ).alias(name)
        for name in dimensions
    ]
    return sharded_df.groupBy("shard").agg(*bounds)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates each have `bits` bits.

    Bits are processed from most to least significant. The accumulator packs the partial index
    (quotient) with the current orientation (remainder), and the table from
    `_build_hilbert_transitions` updates both for each corner.
    """
    num_dims = len(coordinates)
    num_orientations = num_dims << num_dims
    transitions = _int_array_literal(_build_hilbert_transitions(num_dims))
    corners = F.transform(
        F.array(F.array(*coordinates)),
        lambda point: F.array(
            *(_corner_index(point, num_dims, level) for level in reversed(range(bits)))
        ),
    )[0]

    def apply_transition(acc: Column, corner: Column) -> Column:
        orientation = acc % num_orientations
        transition = transitions[(orientation * (1 << num_dims) + corner).cast("int")]
        return (acc - orientation) * (1 << num_dims) + transition

    final_state = F.aggregate(corners, F.lit(0).cast("long"), apply_transition)
    return F.call_function("div", final_state, F.lit(num_orientations))


def _corner_index(point: Column, num_dims: int, level: int) -> Column:
    return reduce(
        add,
        (F.getbit(point[axis], F.lit(level)) * (1 << axis) for axis in range(num_dims)),
    )


def _build_hilbert_transitions(num_dims: int) -> list[int]:
    """Build the state transition table, indexed by orientation and corner.

    Each entry is the corner's visit order x the number of orientations + the next orientation.
    An orientation is the corner at which the curve enters a cube and the axis along which it
    leaves (Hamilton, "Compact Hilbert Indices", 2006).
    """
    num_corners = 1 << num_dims

    def rotate_left(corner: int, shift: int) -> int:
        return (
            corner << shift % num_dims | corner >> num_dims - shift % num_dims
        ) % num_corners

    transitions = [0] * (num_dims * num_corners * num_corners)
    for orientation in range(num_dims * num_corners):
        axis, entry = divmod(orientation, num_corners)
        for rank in range(num_corners):
            corner = entry ^ rotate_left(rank ^ rank >> 1, axis + 1)
            even = max(rank - 1, 0) & ~1
            odd = rank if rank % 2 else max(rank - 1, 0)
            next_entry = entry ^ rotate_left(even ^ even >> 1, axis + 1)
            next_axis = (axis + (odd ^ odd + 1).bit_length()) % num_dims
            transitions[orientation * num_corners + corner] = (
                rank * num_dims + next_axis
            ) * num_corners + next_entry
    return transitions


def _quantile_bins(points_df: DataFrame, bits: int) -> list[Column]:
    """Return a quantile bin expression per column, based on each value's midpoint percentile rank.

    Equal values are aggregated before ranking. Only the minimum value of each bin is collected to
    the driver.
    """
    names = points_df.columns
    exploded_df = points_df.selectExpr(
        f"explode(sequence(0, {len(names) - 1})) AS axis", *names
    ).selectExpr(
        "axis",
        *(
            f"if(axis = {axis}, {name}, NULL) AS {name}"
            for axis, name in enumerate(names)
        ),
    )
    counts_df = exploded_df.groupBy("axis", *names).count()
    with batch_stages():
        ranked_df = with_running_totals(counts_df, ["axis"], names, ["count"])
        bin_index = F.expr(
            f"int((2 * count_before + count) * {1 << bits} DIV (2 * count_total))"
        )
        bin_edges = ranked_df.groupBy("axis", bin_index.alias("cell")).agg(
            *(F.min(x).alias(x) for x in names)
        )
        bin_edges = sorted(bin_edges.collect(), key=lambda row: row["cell"])
    return [_find_bin(field, bin_edges, bits) for field in points_df.schema]


def _find_bin(field: StructField, bin_edges: list[Row], bits: int) -> Column:
    """Binary search for the last bin whose minimum is at most the field's value; nulls map to 0."""
    min_by_bin = {
        row["cell"]: row[field.name] for row in bin_edges if row[field.name] is not None
    }
    lower_bounds = F.array(*map(F.lit, min_by_bin.values())).cast(
        ArrayType(field.dataType)
    )

    def advance(position: Column, step: Column) -> Column:
        can_advance = F.get(lower_bounds, position + step - 1) <= F.col(field.name)
        return F.when(can_advance, position + step).otherwise(position)

    position = F.aggregate(
        F.lit([1 << bit for bit in range(bits, -1, -1)]), F.lit(0), advance
    )
    return _int_array_literal([0, *min_by_bin])[position]


def _int_array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")
