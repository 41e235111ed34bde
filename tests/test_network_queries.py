"""Test the iterative and similarity queries against brute-force reference implementations."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support.graph_rules import components, k_core_edges
from tests.support.rows import parametrize_queries, run_duckdb_query

LEGAL_FORMS = (
    "private limited privatelimited pvt corporation incorporated company".split()
)


def extract_core_name(name: str) -> str:
    tokens = name.split()
    tokens = tokens[1:] if tokens[0] == "m/s" and tokens[1:] else tokens
    while tokens[1:] and tokens[-1] in LEGAL_FORMS:
        tokens.pop()
    return " ".join(tokens)


def one_edit_apart(a: str, b: str) -> bool:
    idx = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return (
        a[idx + 1 :] == b[idx + 1 :]
        or a[idx:] == b[idx + 1 :]
        or a[idx + 1 :] == b[idx:]
    )


def reference_vendor_clusters(tables) -> list[dict]:
    names = {offer["vendor"] for offer in run_duckdb_query(tables, "current_offers")}
    names |= {
        result["winner"] for result in run_duckdb_query(tables, "current_results")
    } - {None}
    core_names = {name: extract_core_name(name) for name in names}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(core_names.items(), 2)
        if x == y or (min(len(x), len(y)) >= 8 and one_edit_apart(x, y))
    ]
    return [
        {
            "vendor": name,
            "core": core_names[name],
            "firm": min(cluster),
            "firm_names": len(cluster),
        }
        for cluster in components(edges + list(zip(names, names)))
        for name in cluster
    ]


@parametrize_queries("retendered_bids")
def test_every_retendered_bid_is_matched_to_valid_earlier_bid(tables, answer):
    bids_by_buyer = defaultdict(list)
    for bid in run_duckdb_query(tables, "current_listings"):
        if bid["buyer"] and bid["title"] and bid["start_day"]:
            tokens = set(bid["title"].split())
            bids_by_buyer[bid["buyer"]].append(
                (bid["bid_id"], bid["start_day"], tokens)
            )
    valid_pairs = {
        (later_id, earlier_id): (len(a & b) / len(a | b), (day - earlier_day).days)
        for bids in bids_by_buyer.values()
        for later_id, day, a in bids
        for earlier_id, earlier_day, b in bids
        if 14 <= (day - earlier_day).days <= 120 and 4 * len(a & b) >= 3 * len(a | b)
    }
    assert sorted(row["bid_id"] for row in answer) == sorted(
        {later_id for later_id, _ in valid_pairs}
    )
    assert any(row["similarity"] < 1 for row in answer)
    for row in answer:
        expected = valid_pairs[row["bid_id"], row["earlier_bid_id"]]
        assert (row["similarity"], row["days_between"]) == pytest.approx(expected)
