"""Bounded-size range predicates for data skipping on files sorted by key."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.scale.joins import get_top_n_per_key

MAX_RANGES = 64
# Candidate suffix lengths: keys share a range if they match once that suffix is removed.
_IGNORED_CHARACTERS = (1, 2, 3, 4, 6, 9, 14, 24, 2**30)


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every `key` value in `df` and as few others as possible.

    The predicate is a union of at most `MAX_RANGES` ranges, as narrow as that limit allows. An
    outlier key gets its own range instead of widening another.
    """
    suffix_length = F.explode(F.lit(list(_IGNORED_CHARACTERS))).alias("ignored")
    ranges = (
        df.select(key, suffix_length)
        .groupBy(
            "ignored",
            *alias_columns(
                stem=f"left(string({key}), length(string({key})) - ignored)"
            ),
        )
        .agg(*alias_columns(low=f"min({key})", high=f"max({key})"))
    )
    candidates = get_top_n_per_key(
        ranges, ["ignored"], ["stem"], MAX_RANGES + 1
    ).collect()
    range_counts = Counter(row.ignored for row in candidates)
    best_length = min(
        (length for length, count in range_counts.items() if count <= MAX_RANGES),
        default=0,
    )
    return _any_of(
        [
            F.col(key).between(row.low, row.high)
            for row in candidates
            if row.ignored == best_length
        ]
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
