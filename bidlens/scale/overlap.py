"""Exact set-overlap join: find members that share many groups without generating all pairs.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Two members that share `t`
groups still share one after excluding each member's `t - 1` largest groups. Candidates are
therefore generated only from the remaining groups (the prefix), and the excluded groups are
verified by lookup. A very large group is among the largest for all its members, so it generates
no candidates. Neither does a member with fewer than `t` groups.

Memberships are distinct, non-null (`group`, `member`) rows; both columns may be structs. They are
read several times, so callers should stage them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.scale.joins import skew_join, get_top_n_per_key
from bidlens.scale.staging import get_shuffle_partitions, stage_table

# Groups are salted into tiles of about this many members to spread pair generation across tasks.
MEMBERS_PER_TILE = 64


def find_frequent_pairs(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return (member_a, member_b, shared) for pairs a < b sharing at least `min_shared` groups."""
    memberships = memberships.select("group", "member")
    group_sizes = (
        memberships.groupBy("group")
        .agg(*alias_columns(size="count(*)"))
        .filter("size > 1")
    )
    sized_memberships = skew_join(memberships, group_sizes, ["group"])
    members = stage_table(
        get_top_n_per_key(
            sized_memberships, ["member"], [F.desc("size"), F.desc("group")], min_shared
        )
        .groupBy("member")
        .agg(
            *alias_columns(
                set_aside=f"collect_list(`group`) FILTER (WHERE place < {min_shared})",
                cutoff=f"max(struct(size, `group`)) FILTER (WHERE place = {min_shared})",
            )
        )
        .filter("cutoff IS NOT NULL")
    )
    prefix_df = stage_table(
        skew_join(sized_memberships, members.drop("set_aside"), ["member"]).filter(
            "struct(size, `group`) <= cutoff"
        )
    )
    # `first` has the lower cutoff. Shared groups up to that cutoff are already counted, and any
    # beyond it must be among the groups excluded from the prefix of `first`.
    candidates = skew_join(
        _generate_candidate_pairs(prefix_df),
        members.selectExpr("member AS first", "set_aside"),
        ["first"],
    ).selectExpr("first", "member", "count", "explode_outer(set_aside) AS `group`")
    return (
        skew_join(
            candidates,
            memberships.withColumn("hit", F.lit(1)),
            ["group", "member"],
            "left",
        )
        .groupBy(
            *alias_columns(
                member_a="least(first, member)", member_b="greatest(first, member)"
            )
        )
        .agg(*alias_columns(shared="max(count) + count(hit)"))
        .filter(f"shared >= {min_shared}")
    )


def _generate_candidate_pairs(prefix_df: DataFrame) -> DataFrame:
    """Return (first, member, count) for pairs whose prefixes have a group in common."""
    num_partitions = get_shuffle_partitions(prefix_df.sparkSession)
    num_tiles_expr = f"least(ceil(size / {MEMBERS_PER_TILE}), {num_partitions})"
    replicated_df = prefix_df.selectExpr(
        "`group`",
        "member AS first",
        "cutoff AS first_cutoff",
        f"explode(sequence(0, {num_tiles_expr} - 1)) AS tile",
    )
    salted_df = prefix_df.withColumn(
        "tile", F.expr(f"pmod(xxhash64(member), {num_tiles_expr})")
    )
    # Fix the partition count, because the cost depends on the join's output size, not its input.
    return (
        replicated_df.repartition(num_partitions, "group", "tile")
        .join(salted_df, ["group", "tile"])
        .filter("first_cutoff < cutoff OR (first_cutoff = cutoff AND first < member)")
        .groupBy("first", "member")
        .count()
    )


def with_group_counts(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add `groups_a` and `groups_b`, the number of groups each member of a pair belongs to."""
    counts = memberships.groupBy("member").count()
    for side in "ab":
        side_counts = counts.selectExpr(
            f"member AS member_{side}", f"count AS groups_{side}"
        )
        pairs = skew_join(pairs, side_counts, [f"member_{side}"])
    return pairs


def find_shared_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return (member_a, member_b, group) for every group containing both members of a given pair.

    The lookup starts from the member with fewer groups, so a member that belongs to very many
    groups costs no more than its partner.
    """
    probe_pairs = with_group_counts(pairs, memberships).selectExpr(
        "member_a",
        "member_b",
        "if(groups_a <= groups_b, member_a, member_b) AS member",
        "if(groups_a <= groups_b, member_b, member_a) AS partner",
    )
    group_members = memberships.select("group", "member")
    candidate_groups = skew_join(group_members, probe_pairs, ["member"]).selectExpr(
        "member_a", "member_b", "`group`", "partner AS member"
    )
    return skew_join(candidate_groups, group_members, ["group", "member"]).drop(
        "member"
    )
