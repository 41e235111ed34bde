"""Test edge cases in flattening, cleaning, anomaly flagging and reporting on synthetic rows."""

import json
import math

from bidlens.operators import insights
from bidlens.operators.anomalies import flag_anomalies
from bidlens.operators.cleaning import clean_values, fill_missing, mark_duplicates
from bidlens.operators.partial import describe_skipped_checks
from bidlens.operators.records import flatten_records, validate_records
from bidlens.schemas import ANOMALY_FLAGS, FLAT_FIELDS
from bidlens.sources.processed_csv import read_csv, read_processed, write_csv
from bidlens.sources.raw_json import split_records

OFFER_SCHEMA = (
    "bid_id string, vendor_name string, vendor_price double, winner_price double"
)


def flatten_file_contents(spark, *contents: str) -> list:
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id long, content string"
    )
    rows = flatten_records(validate_records(split_records(files_df))).collect()
    return sorted(rows, key=lambda row: (row.file_id, row.record_no, row.eval_no))


def create_offers_df(spark, prices_by_bid: dict[str, list]):
    rows = [
        (b, f"v{n}", float(p), 0.0)
        for b in prices_by_bid
        for n, p in enumerate(prices_by_bid[b])
    ]
    return spark.createDataFrame(rows, OFFER_SCHEMA)


def test_flatten_emits_one_row_per_evaluation_and_keeps_records_without_any(spark):
    vendors = [{"bid_id": "ignored", "vendor_name": name} for name in "ABC"]
    bid_result = {"bid_id": "ignored", "winner_name": "A", "total_participants": 3}
    records = [
        {"bid": {"bid_id": "1"}, "result": bid_result, "evaluations": vendors},
        {"bid": {"bid_id": "2"}, "result": None, "evaluations": vendors[:1]},
        {"bid": {"bid_id": "3"}, "result": bid_result},
    ]
    rows = flatten_file_contents(spark, json.dumps(records))
    columns = ("bid_id", "eval_no", "vendor_name", "winner_name", "total_participants")
    assert [tuple(row[column] for column in columns) for row in rows] == [
        ("1", 1, "A", "A", 3),
        ("1", 2, "B", "A", 3),
        ("1", 3, "C", "A", 3),
        ("2", 1, "A", "", 0),
        ("3", 0, "", "A", 3),
    ]
    assert list(rows[0].asDict())[-24:] == list(FLAT_FIELDS)


def test_parses_nulls_large_integers_duplicate_keys_and_mistyped_values(spark):
    null_row, duplicate_key_row, mistyped_row = flatten_file_contents(
        spark,
        '[{"bid": {"title": null, "quantity": 12345678901234567890123, "uom": "\\u20b9\\n"}}]',
        '[{"bid": {"extra": 1}, "bid": {"title": "first", "title": "last"}}]',
        '[{"bid": {"title": [1]}, "result": {"num_bidders": "many"}}]',
    )
    assert (null_row.title, null_row.buyer, null_row.uom) == (None, "", "₹\n")
    assert null_row.quantity == "12345678901234567890123"
    assert (duplicate_key_row.verdict, duplicate_key_row.title) == ("accepted", "last")
    assert (mistyped_row.verdict, mistyped_row.num_bidders) == ("accepted", None)


def test_rejects_files_that_are_not_a_single_valid_json_array(spark):
    malformed = [
        "['a']",
        "[NaN]",
        "[{},]",
        "[01]",
        "[{}] x",
        "[{}],[1]",
        "[[{}]",
        '""',
        "[/**/]",
    ]
    assert [row.verdict for row in flatten_file_contents(spark, *malformed)] == [
        "bad_file"
    ] * len(malformed)


def test_rejected_element_preserves_its_json(spark):
    rows = flatten_file_contents(spark, '[null, "text", {"bid": 1}]')
    assert [row.rejected_text for row in rows] == ["null", '"text"', '{"bid":1}']


def test_completeness_is_checked_after_normalization_and_before_filling_nulls(spark):
    rows = [
        ("", None, None, 1),
        (None, "A", "5", 1),
        ("b", "A", "nan", 1),
        ("c", "A", "5", None),
    ]
    schema = "bid_id string, vendor_name string, vendor_price string, num_bidders int"
    assert list(
        map(tuple, clean_values(spark.createDataFrame(rows, schema)).collect())
    ) == [
        ("", "none", 0.0, 1, True),
        ("Unknown", "a", 5.0, 1, False),
        ("b", "a", 0.0, 1, False),
        ("c", "a", 5.0, 0, False),
    ]


def test_fill_values_are_configurable(spark):
    df = spark.createDataFrame(
        [(None,) * 4], "uom string, num_bidders int, ok boolean, x string"
    )
    assert tuple(fill_missing(df, "?", -1).first()) == ("?", -1, False, None)


def test_large_gap_keeps_ties_uses_exclusive_threshold_and_flags_all_bid_rows(spark):
    offers_df = create_offers_df(
        spark,
        {
            "tied": [100, 100, 900],
            "at the limit": [100, 150],
            "above": [151, 0, 100],
            "one price": [100, -5, math.nan],
            "endless": [math.inf, math.inf],
        },
    )

    def get_flagged_bid_ids(threshold: float) -> list[str]:
        flagged_df = flag_anomalies(offers_df, threshold, flags=["anomaly_large_gap"])
        return sorted(
            row.bid_id for row in flagged_df.filter("anomaly_count = 1").collect()
        )

    assert get_flagged_bid_ids(0.5) == ["above"] * 3
    assert get_flagged_bid_ids(0.4) == ["above"] * 3 + ["at the limit"] * 2


def test_winner_not_lowest_is_evaluated_per_row_and_blank_vendor_counts_as_bidder(
    spark,
):
    rows = [("a", "x", 100.0, 0.0), ("a", "y", 120.0, 120.0), ("b", "", 0.0, 5.0)]
    flagged_df = flag_anomalies(spark.createDataFrame(rows, OFFER_SCHEMA))
    assert sorted(
        map(tuple, flagged_df.select("vendor_name", *ANOMALY_FLAGS).collect())
    ) == [
        ("", False, True, False),
        ("x", False, False, False),
        ("y", True, False, False),
    ]


def test_reported_gap_ignores_ties(spark):
    offers_df = create_offers_df(
        spark, {"tied": [100, 100, 900], "plain": [300, 400], "flat": [7, 7]}
    )
    metrics = insights.Report(offers_df).pricing()
    assert metrics == {"average": 416.67, "median": 416.67, "min": 33.33, "max": 800}


def test_bid_without_vendors_is_counted_in_denominator(spark):
    rows = [("a", "x"), ("a", "y"), ("b", None), (None, "z")]
    offers_df = spark.createDataFrame(rows, ["bid_id", "vendor_name"])
    assert insights.Report(offers_df, more_than=1).competition() == {
        "multi_bidder_percentage": 50
    }


def test_missing_bid_id_column_yields_default_values(spark):
    columns = ["vendor_name", "category", "winner_name"]
    df = spark.createDataFrame([("x", "pumps", "x")] * 2, columns)
    flagged_df = flag_anomalies(mark_duplicates(df))
    assert [tuple(row)[3:] for row in flagged_df.collect()] == [
        (False, False, False, False, 0)
    ] * 2
    report = insights.Report(df)
    entries = report.entries(report.figures()).collect()
    assert {entry.section for entry in entries} == {
        "overview",
        "competition",
        "pricing",
    }
    assert {entry.name: entry.value for entry in entries if entry.value} == {
        "total_rows": 2
    }
    assert "Skipped duplicates: no column bid_id" in describe_skipped_checks(df.columns)
    assert describe_skipped_checks(FLAT_FIELDS) == []


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    texts = ["", " a ", '"', '""', "\\", 'a\\"b', "a,b", "\r", "a\r\nb\n"]
    texts += ["\x00", "#", "\ufeff", "007"]
    numbers = [0.1 + 0.2, -0.0, 1e300, 5e-324, math.inf, -math.inf]
    rows = [
        (text, number, text) for text in [*texts, "é" * 100_000] for number in numbers
    ]
    column_types = {"title": "string", "vendor_price": "double", "remarks": "string"}
    write_csv(spark.createDataFrame(rows, list(column_types)), str(tmp_path / "csv"))
    round_trip_df = read_csv(spark, str(tmp_path / "csv"), column_types)
    assert sorted(map(tuple, round_trip_df.collect())) == sorted(rows)
    report_input_df = read_processed(spark, str(tmp_path / "csv"))
    assert report_input_df.filter("title IS NULL").count() == len(numbers)
