"""Tests for parsing HTML into nodes. The malformed HTML here is synthetic test data."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlens.functions.html_nodes import ATTRIBUTES, parse_nodes
from tests.support import page_rules

HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<TD class='a b'>",
    "</td >",
    '<a href="x>y" id=k>',
    "</a>",
    "<br>",
    "</br>",
    "<span/>",
    "<!-- <div> -->",
    "<script>'</div>'</script>",
    "<style>a > b {}</style>",
    " text ",
    "1 < 2",
    "&amp;&nbsp;&#8377;",
]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=14).map("".join))
def test_nodes_match_stdlib_parser(html):
    selectors, _, texts, parents, subtree_ends, _ = parse_nodes(html, {})
    root = page_rules.parse_html(html)
    expected = [root, *root.walk()]
    assert len(texts) == len(expected)
    for position, node in enumerate(expected[1:], 1):
        if isinstance(node, str):
            assert (texts[position], subtree_ends[position]) == (node.strip(), position)
        else:
            assert selectors[position].split()[0] == node.tag
            assert expected[parents[position]] is node.parent
            assert subtree_ends[position] == position + len(list(node.walk()))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text("<>/!-=\"' a&;#9", max_size=30))
def test_arbitrary_input_produces_well_formed_tree(html):
    _, _, _, parents, subtree_ends, _ = parse_nodes(html, {})
    assert subtree_ends[0] == len(subtree_ends) - 1
    assert all(
        parents[n] < n <= subtree_ends[n] <= subtree_ends[parents[n]]
        for n in range(1, len(subtree_ends))
    )


def test_entity_like_query_parameters_are_preserved_as_in_browsers():
    _, attributes, *_ = parse_nodes('<a href="?a=1&copy=2&amp;b=&#51;&region=4">', {})
    assert attributes[1][ATTRIBUTES.index("href")] == "?a=1&copy=2&b=3&region=4"


def test_oversized_character_reference_decodes_to_replacement_character():
    oversized_ref = "&#" + "9" * 5000 + ";"
    _, _, texts, *_ = parse_nodes(f'<a href="{oversized_ref}">{oversized_ref}</a>', {})
    assert texts[2] == "\ufffd"


def test_truncated_tag_produces_no_text():
    _, _, texts, *_ = parse_nodes('<td>12<span class="bid_pr', {})
    assert [text for text in texts if text] == ["12"]


@pytest.mark.parametrize(
    "piece", ["<div>", "<a b='", "<!--", "<script>", "<b></i>", "<", "&"]
)
def test_long_malformed_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    parse_nodes(piece * 100_000, {})
    assert time.process_time() - start_time < 5
