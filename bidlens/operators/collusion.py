"""Detect bidding patterns that suggest collusion. The results are audit leads, not proof."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.operators.current import drop_null_rows
from bidlens.scale.joins import skew_join
from bidlens.scale.order_statistics import compute_grouped_median
from bidlens.scale.ordered import with_previous
from bidlens.scale.overlap import (
    find_frequent_pairs,
    find_shared_groups,
    with_group_counts,
)
from bidlens.scale.staging import stage_with_surrogate_key, stage_table

_VENDOR_ALIASES = ("member_a AS vendor_a", "member_b AS vendor_b")


def stage_bid_memberships(offers: DataFrame, *columns: str) -> DataFrame:
    """Stage offers as a membership table, with the bid as `group` and the vendor as `member`."""
    return stage_table(
        offers.selectExpr("bid_id AS `group`", "vendor AS member", *columns)
    )


def find_cobidding_pairs(offers: DataFrame, min_shared_bids: int = 3) -> DataFrame:
    """Find vendor pairs that share at least `min_shared_bids` bids, with their Jaccard `overlap`."""
    memberships = stage_bid_memberships(offers)
    return with_group_counts(
        find_frequent_pairs(memberships, min_shared_bids), memberships
    ).selectExpr(
        *_VENDOR_ALIASES,
        "shared AS shared_bids",
        "groups_a AS bids_a",
        "groups_b AS bids_b",
        "shared / (groups_a + groups_b - shared) AS overlap",
    )


def find_identical_price_pairs(offers: DataFrame, min_tied_bids: int = 2) -> DataFrame:
    """Find vendor pairs that quote exactly the same price in at least `min_tied_bids` bids."""
    memberships = drop_null_rows(stage_bid_memberships(offers, "price"), "price")
    lowest_prices = memberships.groupBy("group").agg(
        *alias_columns(lowest="min(price)")
    )
    price_memberships = stage_table(
        skew_join(memberships, lowest_prices, ["group"]).selectExpr(
            "struct(`group`, price, price = lowest AS is_lowest) AS `group`", "member"
        )
    )
    pair_keys = ["member_a", "member_b"]
    pairs = stage_table(find_frequent_pairs(price_memberships, min_tied_bids))
    tied_bids = find_shared_groups(pairs, price_memberships).selectExpr(
        *pair_keys, "`group`.is_lowest"
    )
    shared_bids = find_shared_groups(pairs, memberships).selectExpr(
        *pair_keys, "boolean(NULL)"
    )
    return (
        tied_bids.union(shared_bids)
        .groupBy(*map(F.expr, _VENDOR_ALIASES))
        .agg(
            *alias_columns(
                tied_bids="count(is_lowest)",
                tied_at_lowest="count_if(is_lowest)",
                shared_bids="count_if(is_lowest IS NULL)",
            )
        )
    )


def find_frequent_bidder_trios(
    offers: DataFrame, min_shared_bids: int = 5
) -> DataFrame:
    """Find vendor trios that share at least `min_shared_bids` bids.

    `alone_bids` counts the shared bids that have no other bidder.

    A trio a < b < c is frequent if and only if the frequent pairs (a, b) and (a, c) share at least
    `min_shared_bids` bids, so the pair search runs a second time with those pairs as members.
    """
    vendors, memberships = _get_trio_candidates(offers, min_shared_bids)
    pairs = stage_table(find_frequent_pairs(memberships, min_shared_bids))
    pair_memberships = stage_table(
        find_shared_groups(pairs, memberships).selectExpr(
            "struct(member_a, `group`) AS `group`",
            "struct(member_a AS a, member_b AS b) AS member",
        )
    )
    trios = find_frequent_pairs(pair_memberships, min_shared_bids).selectExpr(
        "member_a.a", "member_a.b", "member_b.b AS c", "shared"
    )
    exclusive_bid_counts = (
        memberships.filter("bidders = 3")
        .groupBy("group")
        .agg(*alias_columns(three="sort_array(collect_list(member))"))
        .filter("size(three) = 3")
        .groupBy(*alias_columns(a="three[0]", b="three[1]", c="three[2]"))
        .count()
    )
    trios = trios.join(exclusive_bid_counts, list("abc"), "left")
    for member_col in "abc":
        vendor_names = vendors.selectExpr(
            f"member AS {member_col}", f"vendor AS vendor_{member_col}"
        )
        trios = skew_join(trios, vendor_names, [member_col])
    return trios.selectExpr(
        *("vendor_a", "vendor_b", "vendor_c"),
        *("shared AS shared_bids", "coalesce(count, 0) AS alone_bids"),
    )


def _get_trio_candidates(
    offers: DataFrame, min_bids: int
) -> tuple[DataFrame, DataFrame]:
    """Return vendors in at least `min_bids` bids with three or more bidders, and their memberships.

    No other offer can contribute to a frequent trio. Bids and vendors get surrogate keys, with
    vendor keys assigned in name order.
    """
    offers = stage_table(offers.select("bid_id", "vendor"))
    bidder_counts = offers.groupBy("bid_id").agg(*alias_columns(bidders="count(*)"))
    bids = stage_with_surrogate_key(bidder_counts.filter("bidders >= 3"), "group")
    candidate_offers = stage_table(skew_join(offers, bids, ["bid_id"]).drop("bid_id"))
    frequent_vendors = (
        candidate_offers.groupBy("vendor").count().filter(f"count >= {min_bids}")
    )
    vendors = stage_with_surrogate_key(
        frequent_vendors.select("vendor").orderBy("vendor"), "member"
    )
    return vendors, stage_table(
        skew_join(candidate_offers, vendors, ["vendor"]).drop("vendor")
    )


def find_cover_bidders(
    offers: DataFrame, results: DataFrame, min_covered_bids: int = 3
) -> DataFrame:
    """Find vendors that never win and quote above the same winner in at least half of their bids."""
    pair_keys = ["vendor", "winner"]
    offers = stage_table(offers.select("bid_id", "vendor", "price"))
    awards = stage_table(
        drop_null_rows(results, "winner").select("bid_id", "winner", "winner_price")
    )
    non_winners = (
        offers.groupBy("vendor")
        .agg(*alias_columns(vendor_bids="count(*)"))
        .filter(f"vendor_bids >= {min_covered_bids}")
        .join(awards.selectExpr("winner AS vendor").distinct(), "vendor", "left_anti")
    )
    cover_offers = (
        skew_join(skew_join(offers, non_winners, ["vendor"]), awards, ["bid_id"])
        .filter("price > winner_price")
        .selectExpr(*pair_keys, "vendor_bids", "price / winner_price AS ratio")
    )
    return (
        compute_grouped_median(cover_offers, [*pair_keys, "vendor_bids"], "ratio")
        .filter(f"n >= {min_covered_bids} AND 2 * n >= vendor_bids")
        .selectExpr(
            *pair_keys,
            "n AS covered_bids",
            "vendor_bids",
            "median AS median_price_ratio",
        )
    )


def detect_bid_rotation(
    awards: DataFrame, offers: DataFrame, min_bids: int = 4
) -> DataFrame:
    """Find vendor sets (lineups) that recur in a buyer's bids and in which every vendor has won."""
    offers = stage_table(offers.select("bid_id", "vendor"))
    bids = stage_table(_get_rotation_candidates(awards, offers, min_bids))
    lineups = (
        skew_join(offers, bids.select("bid_id"), ["bid_id"])
        .groupBy("bid_id")
        .agg(*alias_columns(lineup="sort_array(collect_list(vendor))"))
    )
    group_keys = ["buyer", "lineup"]
    return (
        with_previous(
            bids.join(lineups, "bid_id"), group_keys, ["end_day", "bid_id"], "winner"
        )
        .groupBy(*group_keys, "winner")
        .agg(
            *alias_columns(
                wins="count(*)",
                takeovers="count_if(winner <> previous)",
                first_win="min(struct(end_day, bid_id))",
            )
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                first_bid_id="min(first_win).bid_id",
                bids="sum(wins)",
                switches="sum(takeovers)",
                min_wins="min(wins)",
                max_wins="max(wins)",
                winners="count(*)",
            )
        )
        .filter(f"bids >= {min_bids} AND winners = size(lineup)")
        .select("first_bid_id", *group_keys, "bids", "switches", "min_wins", "max_wins")
    )


def _get_rotation_candidates(
    awards: DataFrame, offers: DataFrame, min_bids: int
) -> DataFrame:
    """Prefilter bids by a hash of their lineup before collecting any lineup into an array.

    A lineup of n vendors needs at least n bids for every vendor to win. The size of each remaining
    lineup is therefore bounded by the square root of the number of offers.
    """
    valid_awards = awards.select("bid_id", "buyer", "end_day", "winner").dropna()
    lineup_keys = ["buyer", "bidders", "fingerprint"]
    bids = stage_table(
        skew_join(offers, valid_awards, ["bid_id"])
        .groupBy(*valid_awards.columns)
        .agg(
            *alias_columns(
                bidders="count(*)",
                fingerprint="bit_xor(xxhash64(vendor))",
                has_winner="bool_or(vendor = winner)",
            )
        )
        .filter("bidders >= 2 AND has_winner")
    )
    recurring_lineups = (
        bids.groupBy(*lineup_keys)
        .count()
        .filter(f"count >= greatest(bidders, {min_bids})")
    )
    return skew_join(bids, recurring_lineups, lineup_keys).select(*valid_awards.columns)
