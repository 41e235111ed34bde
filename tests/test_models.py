"""Test the models on held-out bids, synthetic data with known structure, and minimal data."""

from collections import Counter
from datetime import date
from math import log
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bidlens.models import markets, price_levels, risks, segments, titles, training
from bidlens.operators.current import RED_FLAGS, build_bid_facts
from bidlens.plans import scrapes
from bidlens.scale.staging import stage_table
from tests.support.metering import measure_shuffle_bytes
from tests.support.rows import assert_same_rows, collect_rows

EARLY, LATE = date(2025, 6, 30), date(2025, 7, 1)
LISTING_SCHEMA = (
    "bid_id string, category string, buyer string, ministry string, title string, uom string, "
    "quantity double, bid_value double, start_day date, end_day date"
)
RESULT_SCHEMA = "bid_id string, winner string, winner_price double"
OFFER_SCHEMA = "bid_id string, vendor string, price double, disqualified boolean"


def to_pandas(rows) -> pd.DataFrame:
    return pd.DataFrame(rows if isinstance(rows, list) else collect_rows(rows))


def compute_roc_auc(predictions_pdf: pd.DataFrame, label_col: str) -> float:
    labels = predictions_pdf[label_col]
    ranks = predictions_pdf["probability"].rank()[labels]
    return (
        (ranks.sum() - labels.sum() * (labels.sum() + 1) / 2)
        / labels.sum()
        / (~labels).sum()
    )


def create_synthetic_bids(spark, num_items: int):
    """Create five bids per item, with the last one closing after the training period."""
    return spark.range(5 * num_items).selectExpr(
        "id",
        "string(id) AS bid_id",
        f"concat('kind ', id % {num_items}) AS category",
        f"concat('supply of item', id % {num_items}) AS title",
        "'piece' AS uom",
        "double(1 + id % 7) AS quantity",
        f"if(id < {4 * num_items}, DATE '{EARLY}', DATE '{LATE}') AS end_day",
        f"quantity * exp(pmod(xxhash64(id % {num_items}), 600) / 100) AS winner_price",
    )


def test_category_model_handles_high_cardinality_labels_and_vocabulary(spark):
    predictions_df = titles.predict_category(create_synthetic_bids(spark, 20_000))
    assert training.evaluate_category_accuracy(predictions_df) == {
        "test_bids": 20_000,
        "accuracy": 1,
    }


def test_category_model_learns_categories_without_unique_tokens(spark):
    title = F.expr("concat('make', id % 1000 DIV 40, ' shape', id % 40)")
    predictions_df = titles.predict_category(
        create_synthetic_bids(spark, 1000).withColumn("title", title)
    )
    assert training.evaluate_category_accuracy(predictions_df)["accuracy"] == 1


def assert_matches_exhaustive_scoring(
    spark, train_pairs: list[tuple[str, str]], test_titles: list[str]
):
    """Train on synthetic (category, title) pairs and compare with scoring every category."""
    bid_counts = Counter(category for category, _ in train_pairs)
    token_counts = Counter(
        (category, token)
        for category, title in train_pairs
        for token in set(title.split())
    )
    token_totals = Counter(category for category, _ in token_counts.elements())
    vocabulary = {token for _, token in token_counts}

    def score(category: str, title: str) -> float:
        denominator = token_totals[category] + titles.SMOOTHING * len(vocabulary)
        known_tokens = vocabulary & set(title.split())
        log_likelihood = sum(
            log((token_counts[category, token] + titles.SMOOTHING) / denominator)
            for token in known_tokens
        )
        return round(log(bid_counts[category]) + log_likelihood, 9)

    rows = [(*pair, EARLY) for pair in train_pairs] + [
        (None, title, LATE) for title in test_titles
    ]
    listings_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "bid_id long, category string, title string, end_day date",
    )
    actual = titles.predict_category(listings_df).orderBy("bid_id").collect()
    expected = [
        min(bid_counts, key=lambda name: (-score(name, title), name))
        for _, title, _ in rows
    ]
    assert [row.predicted_category for row in actual] == expected


def test_predicts_most_likely_category_despite_shared_model_codes_and_class_imbalance(
    spark,
):
    rng = Random(1)

    def make_title(category_id: int) -> str:
        return f"make{category_id // 5} shape{category_id % 5} code{rng.randrange(400)}"

    train_pairs = [(f"kind {n % 25}", make_title(n % 25)) for n in range(500)]
    train_pairs += [("hot", make_title(n % 25)) for n in range(250)]
    assert_matches_exhaustive_scoring(
        spark, train_pairs, [make_title(n % 25) for n in range(200)]
    )


def test_category_can_be_predicted_without_matching_title_tokens(spark):
    train_pairs = [
        (f"wordy {n}", " ".join(f"w{n}x{m}" for m in range(200))) for n in range(2)
    ]
    train_pairs += [("hot", " ".join(f"h{m}" for m in range(50)))] * 40
    train_pairs += [("terse", "pen"), ("equally terse", "ink")] * 20
    assert_matches_exhaustive_scoring(
        spark, train_pairs, ["w0x0", "w0x0 w1x0", "w0x0 w0x1", "new"]
    )


@pytest.mark.parametrize("seed", range(2))
def test_predictions_for_random_titles_match_exhaustive_scoring(spark, scattered, seed):
    rng = Random(seed)

    def make_title() -> str:
        return " ".join(f"w{int(80 ** rng.random())}" for _ in range(rng.randint(1, 8)))

    train_pairs = [
        (f"kind {int(60 ** rng.random())}", make_title()) for _ in range(300)
    ]
    assert_matches_exhaustive_scoring(
        spark, train_pairs, [make_title() for _ in range(700)]
    )


def test_price_model_learns_prices_of_many_distinct_items(spark):
    bids_df = create_synthetic_bids(spark, 6000).withColumn("category", F.lit("goods"))
    listings_df = bids_df.drop("winner_price")
    results_df = bids_df.select("bid_id", "winner_price")
    predictions_df = titles.predict_winning_price(listings_df, results_df)
    assert training.evaluate_price_error(predictions_df)["median_log_error"] < 0.15


def test_holdout_labels_do_not_leak_into_model(spark, odd_tables):
    listings_df = stage_table(scrapes.current_listings(spark, odd_tables))
    offers_df = stage_table(scrapes.current_offers(spark, odd_tables))
    flipped_df = offers_df.join(
        listings_df.select("bid_id", "end_day"), "bid_id"
    ).withColumn("disqualified", F.col("disqualified") != (F.col("end_day") >= LATE))
    baseline_predictions_df, flipped_predictions_df = (
        risks.predict_disqualification(listings_df, input_df).drop("disqualified")
        for input_df in (offers_df, flipped_df)
    )
    assert baseline_predictions_df.where("split = 'test'").count() > 0
    assert_same_rows(
        baseline_predictions_df, collect_rows(flipped_predictions_df), tolerance=1e-4
    )


@pytest.mark.parametrize(
    "first_day", [EARLY, LATE], ids=["one training bid", "no training bid"]
)
def test_predictions_with_minimal_or_no_training_data(spark, first_day):
    listings_df = spark.createDataFrame(
        [
            dict(
                bid_id="a",
                category="pumps",
                title="-!",
                quantity=1.0,
                end_day=first_day,
            ),
            dict(bid_id="b", title="unseen words", quantity=1e300, end_day=LATE),
        ],
        LISTING_SCHEMA,
    )
    results_df = spark.createDataFrame([("a", "v", 1e20)], RESULT_SCHEMA)
    offers_df = spark.createDataFrame(
        [("a", "v", 5.0, False), ("b", "new", 5.0, True)], OFFER_SCHEMA
    )
    predictions = [
        titles.predict_category(listings_df),
        titles.predict_winning_price(listings_df, results_df),
        risks.predict_single_bidder(listings_df, offers_df),
        risks.predict_disqualification(listings_df, offers_df),
    ]
    category, price, single_bidder, disqualified = (
        [r[-1] for r in p.collect()] for p in predictions
    )
    if first_day == LATE:
        assert category == price == single_bidder == disqualified == [None, None]
    else:
        assert (category, single_bidder, disqualified) == (
            ["pumps"] * 2,
            [1, 1],
            [0, 0],
        )
        assert np.isfinite(np.log(price)).all()


def test_two_distinct_points_yield_two_segments_with_infinite_price_ratios(spark):
    scorecards_df = spark.createDataFrame(
        [(vendor, bids, 0, 0.0, np.inf) for vendor, bids in zip("bcde", (5, 9, 9, 4))],
        "vendor string, bids long, disqualified_bids long, win_rate_pct double, "
        "mean_price_ratio double",
    )
    segments_df = segments.segment_vendors(scorecards_df).vendors
    assert {row.vendor: row.segment for row in segments_df.collect()} == {
        "b": 2,
        "c": 1,
        "d": 1,
    }


def test_detects_synthetic_markets_despite_hub_vendor(spark):
    rng = Random(5)
    offers = [("lonely bid", "hermit")]
    for bid in range(240):
        regional_vendors = [f"{'abcd'[bid % 4]}{n}" for n in rng.sample(range(10), 3)]
        offers += [
            (str(bid), vendor)
            for vendor in regional_vendors + ["giant"] * (bid % 3 == 0)
        ]
    markets_pdf = to_pandas(
        markets.detect_vendor_markets(
            spark.createDataFrame(offers, ["bid_id", "vendor"])
        )
    )
    non_hub_pdf = markets_pdf[markets_pdf["vendor"] != "giant"]
    assert dict(zip(non_hub_pdf["vendor"], non_hub_pdf["market"])) == {
        "hermit": "hermit"
    } | {f"{region}{n}": f"{region}0" for region in "abcd" for n in range(10)}
    for _, market in markets_pdf.groupby("market"):
        assert market["share_pct"].sum() == pytest.approx(100)
        assert market["market_hhi"].to_numpy() == pytest.approx(
            (market["share_pct"] ** 2).sum()
        )


def test_single_offer_vendors_are_fitted_outside_solver_iterations(spark, scattered):
    rng = Random(4)
    rows = [
        (str(bid), vendor, rng.uniform(50, 150))
        for bid in range(60)
        for vendor in [f"regular {n}" for n in rng.sample(range(12), 3)]
        + [f"guest {bid}/{n}" for n in range(2000 if bid < 10 else bid % 3)]
    ]
    offers_df = spark.createDataFrame(
        rows, "bid_id string, vendor string, price double"
    )
    with measure_shuffle_bytes(spark) as get_shuffle_bytes:
        levels_pdf = to_pandas(price_levels.estimate_price_levels(offers_df))
    fitted_pdf = pd.DataFrame(rows, columns=offers_df.columns).merge(
        levels_pdf, "left", "vendor"
    )
    adjusted = np.log(fitted_pdf["price"] / fitted_pdf["price_factor"])
    residuals = adjusted - adjusted.groupby(fitted_pdf["bid_id"]).transform("mean")
    gradients = residuals.groupby(fitted_pdf["vendor"]).transform("sum") - 5 * np.log(
        fitted_pdf["price_factor"]
    )
    assert (gradients.abs() < 1e-6).all()
    assert get_shuffle_bytes() / len(rows) < 300


def test_market_detection_iteration_has_bounded_shuffle_bytes_per_offer(
    spark, scattered
):
    rng = Random(6)
    rows = [
        (str(bid), str(n)) for bid in range(2000) for n in rng.sample(range(1000), 8)
    ]
    offers_df = spark.createDataFrame(rows, "bid_id string, vendor string")
    with measure_shuffle_bytes(spark) as get_shuffle_bytes:
        actual = markets.detect_vendor_markets(offers_df, min_improvement=1).collect()
    assert {row.vendor: row.offers for row in actual} == Counter(
        vendor for _, vendor in rows
    )
    assert get_shuffle_bytes() / len(rows) < 300
