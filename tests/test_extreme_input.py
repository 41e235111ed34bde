"""Tests with valid synthetic input at the limits of the formats and numeric types."""

import json

from bidlens.operators.concentration import compute_category_concentration
from bidlens.operators.listing_pages import extract_page_states
from bidlens.operators.records import flatten_records, validate_records
from bidlens.sources.raw_json import split_records

EMPTY_CARD_HTML = '<div id="bidCard"><div class="card"></div></div>'


def test_awarded_filter_is_detected_only_in_body(spark):
    pages = [
        (1, f"<title>Awarded</title>{EMPTY_CARD_HTML}"),
        (2, f"<body>Awarded{EMPTY_CARD_HTML}</body>"),
    ]
    states_df = extract_page_states(
        spark.createDataFrame(pages, "page_id long, html string")
    )
    assert {row.page_id: (row.cards, row.awarded) for row in states_df.collect()} == {
        1: (1, False),
        2: (1, True),
    }


def test_concentration_handles_extreme_prices(spark):
    awards = [("pumps", "a", 1e200), ("pumps", "b", 5.0), ("pipes", "a", 1e-200)]
    concentration_df = compute_category_concentration(
        spark.createDataFrame(
            awards, "category string, winner string, winner_price double"
        )
    )
    assert [row.hhi_value for row in concentration_df.collect()] == [10000, 10000]


def test_large_json_integers_preserve_precision(spark):
    big_int = int("1" * 39)
    titles = [
        big_int,
        -(10**80),
        big_int // 10,
        f'a "quote\\" {big_int}, "x": {big_int}',
        str(big_int),
        big_int,
    ]
    records = [
        {"bid": {"quantity": 1.5e300, "title": title, "uom": -7}} for title in titles
    ]
    files = [
        (1, json.dumps(records * 500)),
        (2, f'[{{"bid": {{"title": {big_int}.5e-30}}}}]'),
    ]
    files.append((3, f"[{{{big_int} : 1}}]"))
    validated_df = validate_records(
        split_records(spark.createDataFrame(files, ["file_id", "content"]))
    )
    rows = flatten_records(validated_df).orderBy("file_id", "record_no").collect()
    assert [row.title for row in rows[:-2]] == list(map(str, titles)) * 500
    assert [row.verdict for row in rows[-2:]] == ["accepted", "bad_file"]
