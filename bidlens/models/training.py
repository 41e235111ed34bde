"""Time-based train/test split and evaluation metrics shared by the predictive models."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns

# Models are trained on bids that closed before this date and tested on the rest.
TEST_START_DATE = date(2025, 7, 1)

TRAIN_FILTER = "split = 'train'"
TEST_FILTER = "split = 'test'"


def assign_split_by_date(outcome: str, test_from: date) -> Column:
    """Return 'fill' for a null outcome, 'train' if the bid closed before `test_from`, else 'test'."""
    return F.expr(f"""CASE WHEN {outcome} IS NULL THEN 'fill'
                 WHEN end_day < DATE '{test_from}' THEN 'train'
                 ELSE 'test' END AS split""")


def evaluate_category_accuracy(predictions: DataFrame) -> dict:
    """Compute category prediction accuracy on the test set."""
    metric_exprs = alias_columns(
        test_bids="count(*)", accuracy="avg(int(predicted_category = category))"
    )
    return predictions.filter(TEST_FILTER).agg(*metric_exprs).first().asDict()


def evaluate_price_error(predictions: DataFrame) -> dict:
    """Compute the median absolute value of ln(predicted / actual price) on the test set."""
    error_sql = "approx_percentile(abs(ln(predicted_price / winner_price)), 0.5)"
    metric_exprs = alias_columns(test_bids="count(*)", median_log_error=error_sql)
    return predictions.filter(TEST_FILTER).agg(*metric_exprs).first().asDict()


def evaluate_roc_auc(predictions: DataFrame, outcome: str) -> dict:
    """Compute ROC AUC on the test set. The AUC is None unless both classes are present."""
    test_df = predictions.filter(TEST_FILTER).selectExpr(
        "probability", f"double({outcome}) AS label"
    )
    row_count, positive_count = (
        test_df.dropna().agg(F.count("*"), F.sum("label")).first()
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = (
        evaluator.evaluate(test_df)
        if row_count and 0 < positive_count < row_count
        else None
    )
    return {"test_rows": row_count, "area_under_curve": auc}
