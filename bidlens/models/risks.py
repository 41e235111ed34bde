"""Predict the risk that a tender draws a single bidder, and that an offer is disqualified.

Both models are logistic regressions on a few numeric features. Buyers and vendors have too high
a cardinality for one coefficient each, so they are target-encoded through a join.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.models.training import TEST_START_DATE, TRAIN_FILTER, assign_split_by_date
from bidlens.operators.current import drop_null_rows
from bidlens.scale.joins import skew_join
from bidlens.scale.staging import stage_table, stage_with_metrics

# Pseudo-count that smooths each target encoding toward the overall rate.
PRIOR_ROWS = 10
NUM_FOLDS = 5


def predict_single_bidder(
    listings: DataFrame, offers: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict the single-bidder `probability` of each bid with offers from its listing features."""
    outcomes = offers.groupBy("bid_id").agg(
        *alias_columns(single_bidder="count(*) = 1")
    )
    return _predict_risk(
        drop_null_rows(listings, "end_day").join(outcomes, "bid_id"),
        keys=["bid_id"],
        outcome="single_bidder",
        records_of=["buyer", "category"],
        numbers={
            "days_open": "ln(1 + datediff(end_day, start_day))",
            "log_quantity": "ln(quantity)",
            "log_estimate": "ln(bid_value)",
        },
        test_from=test_from,
    )


def predict_disqualification(
    listings: DataFrame, offers: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict each priced offer's `probability` of disqualification from its vendor and price."""
    quotes = offers.selectExpr("bid_id", "vendor", "ln(price) AS y", "disqualified")
    priced_offers = stage_table(quotes).dropna()
    bids = (
        priced_offers.groupBy("bid_id")
        .agg(*alias_columns(mean="avg(y)", rivals="count(*) - 1"))
        .join(drop_null_rows(listings, "end_day"), "bid_id")
    )

    def build_discount_sql(baseline: str, threshold: float) -> str:
        return f"least(greatest({baseline} - y - {threshold}, 0), 0.4)"

    return _predict_risk(
        skew_join(priced_offers, bids, ["bid_id"]),
        keys=["bid_id", "vendor"],
        outcome="disqualified",
        records_of=["vendor"],
        numbers={
            "below_rivals": build_discount_sql("mean", 0.1),
            "below_estimate": build_discount_sql("ln(bid_value)", 0.25),
            "log_rivals": "ln(1 + rivals)",
        },
        test_from=test_from,
    )


def _predict_risk(
    df: DataFrame,
    keys: Sequence[str],
    outcome: str,
    records_of: Sequence[str],
    numbers: Mapping[str, str],
    test_from: date,
) -> DataFrame:
    df, metrics = stage_with_metrics(
        df.select(
            *dict.fromkeys([*keys, *records_of]),
            assign_split_by_date(outcome, test_from),
            outcome,
            *alias_columns(fold=f"int(pmod(xxhash64(bid_id), {NUM_FOLDS}))", **numbers),
        ),
        rate=f"avg(if({TRAIN_FILTER}, int({outcome}), NULL))",
    )
    output_cols = [*keys, "split", outcome]
    if metrics["rate"] in (None, 0, 1):
        return df.select(
            *output_cols, F.lit(metrics["rate"]).cast("double").alias("probability")
        )

    encoded_df = df
    for column in records_of:
        encodings = _fit_target_encoding(
            df.filter(TRAIN_FILTER), column, outcome, metrics["rate"]
        )
        encoded_df = skew_join(encoded_df, encodings, [column], "left")
    features = [
        *(
            f"coalesce({column}_record[if({TRAIN_FILTER}, fold, {NUM_FOLDS})], 0)"
            for column in records_of
        ),
        *(f"coalesce({name}, 0)" for name in numbers),
        *(f"double({name} IS NULL)" for name in numbers),
    ]
    examples = stage_table(
        encoded_df.selectExpr(*output_cols, f"array({', '.join(features)}) AS features")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(
        examples.filter(TRAIN_FILTER).select(
            *alias_columns(
                features=array_to_vector("features"), label=f"double({outcome})"
            )
        )
    )
    weights = model.coefficients.toArray().tolist()
    terms = [f"{weight!r}D * features[{i}]" for i, weight in enumerate(weights)]
    log_odds = " + ".join([f"{model.intercept!r}D", *terms])
    return examples.selectExpr(
        *output_cols, f"1 / (1 + exp(-({log_odds}))) AS probability"
    )


def _fit_target_encoding(
    train_df: DataFrame, column: str, outcome: str, base_rate: float
) -> DataFrame:
    """Encode each value of `column` as its smoothed log-odds relative to the base rate.

    The array holds one out-of-fold encoding per fold, followed by one fitted on all folds.
    Training rows use the encoding that excludes their own fold to avoid target leakage.
    """

    def build_encoding_sql(fold: int) -> str:
        positives = f"count_if(fold <> {fold} AND {outcome})"
        negatives = f"count_if(fold <> {fold} AND NOT {outcome})"
        return (
            f"ln(1 + {positives} / {PRIOR_ROWS * base_rate!r}D)"
            f" - ln(1 + {negatives} / {PRIOR_ROWS * (1 - base_rate)!r}D)"
        )

    encodings_sql = ", ".join(map(build_encoding_sql, range(NUM_FOLDS + 1)))
    return train_df.groupBy(column).agg(
        F.expr(f"array({encodings_sql}) AS {column}_record")
    )
