"""Tests for column functions: explicit examples and property-based checks against Python references."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlens.functions.competition import competition_band, flag_label, round_hundredths
from bidlens.functions.dates import parse_day
from bidlens.functions.names import name_core, normalize_name, vendor_identity
from bidlens.functions.prices import parse_amount, parse_price, positive
from bidlens.functions.text import WHITE_SPACE, fold, strip, tidy
from bidlens.functions.urls import is_detail_url, numeric_id, page_kind, resolve_url
from bidlens.portal import Portal
from tests.support.rows import apply_column_function
from tests.support.text_rules import reference_normalize_name, reference_parse_price

BASE_URL = "https://bids.tenders.example"

TEXT_EXAMPLES = {
    parse_price: {
        "1,23,456.00": 123456.0,
        "₹1,23,456": 123456.0,
        "5000.50": 5000.5,
        "₹7,45,210.50": 745210.5,
        "1,234,567.89": 1234567.89,
        "Rs. 2,480": 2480.0,
        "Rs .5": 5.0,
        ".5": 0.5,
        "5.": 5.0,
        "-500": -500.0,
        "(500)": 500.0,
        "1e5": 100000.0,
        "1e5d": 1.0,
        "0x1F": 0.0,
        "1_000": 1000.0,
        "1__0": 1.0,
        "१२,३४५.५": 12345.5,
        "𝟏𝟐": 12.0,
        "\u2003₹\u00a01\u00a0200\n": 1200.0,
        "-INFINITY": -math.inf,
        "1_" * 20_000 + "1": math.inf,
        "₹ -": 0.0,
        "N/A": 0.0,
        "NIL": 0.0,
        "": 0.0,
        None: 0.0,
    },
    parse_amount: {
        "12": 12.0,
        "0": None,
        "-3": None,
        "nan": None,
        "inf": None,
        None: None,
    },
    normalize_name: {
        "Zorvik PVT. Ltd.": "zorvik private limited",
        "  Zorvik \u00a0 CORP\t": "zorvik corporation",
        "MOONRISE ENTERPRISES": "moonrise enterprises",
        "  ABC   PVT   LTD  ": "abc private limited",
        "ΟΔΟΣ İNC": "ΟΔΟΣ İNC".lower(),
        "M.S. Co": "ms company",
        "co-op": "company-op",
        "Déco co_op co2 𝐀co": "déco co_op co2 𝐀co",
        "P.V.T": "pvt",
        "x ltd .": "x limited ",
        None: "none",
    },
    vendor_identity: {
        "x ltd .": "x limited",
        " N/A": None,
        "N.A.": None,
        ".": None,
        None: None,
    },
    name_core: {
        "m/s zorvik private limited": "zorvik",
        "zorvik  company  works limited": "zorvik company works",
        "m/s": "m/s",
        "m/s limited": "limited",
        "private limited": "private",
        "zorvik privatelimited": "zorvik",
        "zorvik unlimited": "zorvik unlimited",
    },
    tidy: {
        " Steel\r\n PUMP ": "steel pump",
        " Nil": None,
        "nan": "nan",
        "": None,
        None: None,
    },
    parse_day: {
        "09-03-2024 7:00 PM": date(2024, 3, 9),
        "\u00a029/02/2024": date(2024, 2, 29),
        "2099-12-319": date(2099, 12, 31),
        "29-02-2025": None,
        "01-02/2025": None,
        "1-2-2025": None,
        "01-01-2100": None,
        "०१-०१-२०२५": None,
        "To be notified": None,
        None: None,
    },
    flag_label: {"anomaly_winner_not_lowest": "Winner Not Lowest"},
    resolve_url: {
        "/doc/1": f"{BASE_URL}/doc/1",
        "//doc": f"{BASE_URL}//doc",
        "doc/1": f"{BASE_URL}/doc/1",
        "httpdocs/1": "httpdocs/1",
        "HTTP://x": f"{BASE_URL}/HTTP://x",
        "": "",
    },
    numeric_id: {
        "x/825": "825",
        "x/853//": "853",
        "x/825?page=2": "",
        "x/a1": "",
        "x/1\n": "",
    },
    page_kind: {
        f"{BASE_URL}/auth/logout": "logout",
        "https://tenders.example": "landing",
        None: "other",
    },
    is_detail_url: {
        f"{BASE_URL}/showbidDocument/9": True,
        f"{BASE_URL}/dashboard/": False,
        f"https://sso.tenders.example/evaluation?to={BASE_URL}/": False,
        None: False,
    },
}
NUMBER_EXAMPLES = {
    competition_band: {
        50.01: "healthy",
        50.0: "moderate",
        25.01: "moderate",
        25.0: "low",
    },
    positive: {
        2.0: 2.0,
        math.inf: math.inf,
        0.0: None,
        -1.0: None,
        math.nan: None,
        None: None,
    },
}


@pytest.mark.parametrize("function", TEXT_EXAMPLES)
def test_text_examples(spark, function):
    examples = TEXT_EXAMPLES[function]
    assert apply_column_function(spark, function, examples) == list(examples.values())


@pytest.mark.parametrize("function", NUMBER_EXAMPLES)
def test_number_examples(spark, function):
    examples = NUMBER_EXAMPLES[function]
    assert apply_column_function(spark, function, examples, "double") == list(
        examples.values()
    )


def test_strip_and_fold_trim_the_same_whitespace(spark):
    padded = [f"{space}a{space}" for space in WHITE_SPACE] + ["\u200ba"]
    expected = ["a"] * len(WHITE_SPACE) + ["\u200ba"]
    assert (
        apply_column_function(spark, strip, padded)
        == apply_column_function(spark, fold, padded)
        == expected
    )


def test_abbreviations_and_portal_are_configurable(spark):
    normalized = apply_column_function(
        spark, lambda n: normalize_name(n, {"bros": "brothers"}), ["A Bros Co"]
    )
    assert normalized == ["a brothers co"]
    custom_portal = Portal("other.example", "b.other.example", "login.other.example")
    resolved = apply_column_function(
        spark, lambda href: resolve_url(href, custom_portal), ["/1"]
    )
    assert resolved == ["https://b.other.example/1"]


def text_batch_strategy(fragments: list[str]):
    text_strategy = st.lists(st.sampled_from(fragments), max_size=7).map("".join)
    return st.lists(text_strategy, min_size=150, max_size=150)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    text_batch_strategy([*"0179.,_-+eE ₹\u00a0\x1f७٣(d", "nan", "Inf", "inity", "Rs"])
)
def test_parse_price_matches_python_reference(spark, texts):
    expected = pytest.approx(
        [reference_parse_price(text) for text in texts], rel=0, abs=0, nan_ok=True
    )
    assert apply_column_function(spark, parse_price, texts) == expected


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(text_batch_strategy([*" .\t\u00a0-_2²éिक𝐀ẞ", "PVT", "Ltd", "co", "Corp", "inc"]))
def test_normalize_name_expands_only_whole_word_abbreviations(spark, names):
    assert apply_column_function(spark, normalize_name, names) == [
        reference_normalize_name(name) for name in names
    ]


def test_percentages_are_rounded_half_to_even_after_scaling():
    cases = {0.575: 0.57, 66.665: 66.67, 0.125: 0.12, 100 * 11 / 35: 31.43, None: 0}
    assert {number: round_hundredths(number) for number in cases} == cases
    assert round_hundredths(float("inf")) == float("inf")
