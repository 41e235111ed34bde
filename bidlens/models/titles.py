"""Predict a bid's category and winning price from its title.

Both models use the full training set and vocabulary. The category model is stored as tables and
applied with joins; the price model uses feature hashing.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.models.training import TEST_START_DATE, TRAIN_FILTER, assign_split_by_date
from bidlens.operators.current import drop_null_rows
from bidlens.scale.joins import get_first_per_key, skew_join
from bidlens.scale.staging import stage_table, stage_with_metrics

SMOOTHING = 0.05
# The price model has one coefficient per used hash bucket, which bounds its size. Colliding words
# share a coefficient; no word is dropped.
NUM_HASH_FEATURES = 1 << 22

# Round so that floating-point summation order does not break ties between categories.
_SCORE_SQL = "round(ln(bids) + seen - known * log_words, 9) AS score"
# Slightly below the best score so far, so that rounding never prunes a tied category.
_PRUNING_THRESHOLD_SQL = "score - 1e-6 * known"


def _title_words() -> Column:
    return F.array_distinct(
        F.regexp_extract_all("title", F.lit(r"[\p{L}\p{M}\p{N}]+|\S"), 0)
    )


def predict_category(
    listings: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict the category of every bid with a title using Naive Bayes on the title's words.

    Titles with no in-vocabulary words fall back to the most frequent category.
    """
    split = assign_split_by_date("category", test_from)
    bids = stage_table(
        drop_null_rows(listings, "title").select("bid_id", split, "category", "title")
    )
    word = F.explode(_title_words()).alias("word")
    train_df = bids.filter(TRAIN_FILTER)
    word_counts = stage_table(
        train_df.select("category", word).groupBy("word", "category").count()
    )
    count_exprs = alias_columns(bids="count(*)", words=F.sum(F.size(_title_words())))
    class_stats = stage_table(train_df.groupBy("category").agg(*count_exprs))
    default_category = class_stats.selectExpr(
        "min(struct(-bids, category)).category"
    ).scalar()

    # Titles can be long, so key the exploded words by a digest instead.
    keyed_bids = bids.withColumn("digest", F.unhex(F.md5("title")))
    title_words = keyed_bids.select("digest", "title").distinct().select("digest", word)
    predictions = stage_table(
        _find_best_categories(title_words, word_counts, class_stats)
    )
    return skew_join(keyed_bids, predictions, ["digest"], "left").select(
        "bid_id",
        "split",
        "category",
        F.coalesce("best", default_category).alias("predicted_category"),
    )


def _find_best_categories(
    title_words: DataFrame, word_counts: DataFrame, class_stats: DataFrame
) -> DataFrame:
    """Return (digest, best), the most likely category of each title with an in-vocabulary word.

    A word found in all categories would cross join titles with categories. To avoid this, first
    score a shortlist: all categories of the title's most specific word, and the most frequent
    category of each other word. Then score the remaining categories, pruning those whose upper
    bound is below the shortlist's best score.
    """
    vocabulary, metrics = stage_with_metrics(
        word_counts.groupBy("word").agg(
            *alias_columns(
                spread="count(*)", commonest="min(struct(-count, category)).category"
            )
        ),
        words="count(*)",
    )
    class_stats = class_stats.withColumn(
        "log_words", F.expr(f"ln(words + {SMOOTHING * metrics['words']})")
    )
    known_words = stage_table(skew_join(title_words, vocabulary, ["word"]))
    most_specific_words = get_first_per_key(known_words, ["digest"], ["spread", "word"])
    shortlist = (
        skew_join(most_specific_words, word_counts, ["word"])
        .select("digest", "category")
        .union(known_words.select("digest", "commonest"))
    )
    initial_best = stage_table(
        _top_category_per_key(
            "digest",
            _score_candidates(shortlist, known_words, word_counts, class_stats),
        )
    )

    remaining_counts = skew_join(word_counts, vocabulary, ["word"]).filter(
        "category <> commonest"
    )
    candidates = _candidates_with_overlap(
        initial_best, known_words, remaining_counts, class_stats
    ).union(_candidates_without_overlap(initial_best, class_stats))
    scored = initial_best.union(
        _score_candidates(candidates, known_words, word_counts, class_stats)
    )
    return _top_category_per_key("digest", scored).selectExpr(
        "digest", "category AS best"
    )


def _score_candidates(
    candidates: DataFrame,
    known_words: DataFrame,
    word_counts: DataFrame,
    class_stats: DataFrame,
) -> DataFrame:
    """Compute the `score` and in-vocabulary word count (`known`) of each (digest, category)."""
    evidence = (
        skew_join(
            known_words.join(candidates.distinct(), "digest"),
            word_counts,
            ["word", "category"],
            "left",
        )
        .groupBy("digest", "category")
        .agg(
            *alias_columns(
                known="count(*)", seen=f"sum(ln(coalesce(count, 0) + {SMOOTHING}))"
            )
        )
    )
    scored = skew_join(evidence, class_stats, ["category"])
    return scored.selectExpr("digest", "category", "known", _SCORE_SQL)


def _top_category_per_key(key: str, scored: DataFrame) -> DataFrame:
    return get_first_per_key(scored, [key], [F.desc("score"), "category"])


def _candidates_with_overlap(
    initial_best: DataFrame,
    known_words: DataFrame,
    word_counts: DataFrame,
    class_stats: DataFrame,
) -> DataFrame:
    """Return (digest, category) pairs that share a word and may reach the best score so far.

    A title's words are ordered from most to least specific, and a category is matched on the first
    word it shares. Its score is then `opening` (the prior plus that word), `unseen` for each earlier
    word, and for each later word at most the lesser of the word's `peak` and the category's
    `ceiling`. This upper bound is checked against per-word maxima first, so a word is joined to its
    categories only if one of them could score highest.
    """
    term_exprs = {
        "opening": f"ln(bids) + ln(count + {SMOOTHING}) - log_words",
        "unseen": f"ln({SMOOTHING}) - log_words",
        "peak": f"ln(count + {SMOOTHING}) - log_words",
        "ceiling": f"ln(bids + {SMOOTHING}) - log_words",
    }
    category_terms = skew_join(word_counts, class_stats, ["category"])
    category_terms = stage_table(
        category_terms.select("word", "category", *alias_columns(**term_exprs))
    )
    maxima = category_terms.groupBy("word").agg(
        *(F.max(term).alias(term) for term in term_exprs)
    )
    # Smoothing can make a word more likely in a small category that lacks it than in a large one.
    peak = F.greatest(
        "peak", class_stats.selectExpr(f"max({term_exprs['unseen']})").scalar()
    )

    title_words = known_words.join(initial_best.drop("category"), "digest")
    word_bounds = skew_join(title_words, maxima, ["word"], "left").withColumn(
        "peak", peak
    )
    reverse_window = Window.partitionBy("digest").orderBy(
        F.desc("spread"), F.desc("word")
    )
    later_words_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    word_bounds = word_bounds.withColumns(
        {
            "later": F.count("*").over(later_words_window),
            "later_peaks": F.sum("peak").over(later_words_window),
        }
    ).withColumn("earlier", F.expr("known - later - 1"))

    upper_bound_sql = "opening + earlier * unseen + least(later_peaks, later * ceiling)"
    # Skip the first word, whose categories are all in the shortlist already.
    candidate_words = word_bounds.filter(
        f"earlier > 0 AND {upper_bound_sql} >= {_PRUNING_THRESHOLD_SQL}"
    ).drop(*term_exprs)
    candidates = skew_join(candidate_words, category_terms, ["word"])
    return candidates.filter(f"{upper_bound_sql} >= {_PRUNING_THRESHOLD_SQL}").select(
        "digest", "category"
    )


def _candidates_without_overlap(
    initial_best: DataFrame, class_stats: DataFrame
) -> DataFrame:
    """Return (digest, category) pairs that may reach the best score so far with no shared word.

    Without overlap, the top category depends only on the title's word count. Among categories with
    the same bid count, the one with the fewest words scores highest, so only distinct bid counts
    are crossed with distinct title lengths.
    """
    title_lengths = initial_best.agg(F.collect_set("known")).scalar()
    scored = (
        get_first_per_key(class_stats, ["bids"], ["words", "category"])
        .withColumn("lengths", title_lengths)
        .withColumn("known", F.explode("lengths"))
        .withColumn("seen", F.expr(f"known * ln({SMOOTHING})"))
        .selectExpr("known", "category", _SCORE_SQL)
    )
    best_by_length = _top_category_per_key("known", scored).withColumnRenamed(
        "score", "bound"
    )
    candidates = skew_join(initial_best.drop("category"), best_by_length, ["known"])
    return candidates.filter(f"bound >= {_PRUNING_THRESHOLD_SQL}").select(
        "digest", "category"
    )


def predict_winning_price(
    listings: DataFrame, results: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict prices by ridge regression of ln(unit price) on title, category, unit and ln(quantity).

    The buyer's estimate is not a feature, so the prediction is an independent benchmark. Huber
    loss prevents a single misparsed price from dominating a rare word's coefficient.
    """
    categorical_tokens_sql = (
        "array(concat_ws('=', 'category', category), concat_ws('=', 'unit', uom))"
    )
    tokens = F.concat(_title_words(), F.expr(categorical_tokens_sql))
    bids, metrics = stage_with_metrics(
        drop_null_rows(listings, "title", "quantity", "end_day")
        .join(results, "bid_id", "left")
        .select(
            "bid_id",
            assign_split_by_date("winner_price", test_from),
            "winner_price",
            *alias_columns(
                slots=F.transform(
                    tokens,
                    lambda token: F.pmod(F.hash(token), NUM_HASH_FEATURES).cast(
                        "string"
                    ),
                ),
                log_quantity="ln(quantity)",
                label="ln(winner_price) - ln(quantity)",
            ),
        ),
        training=f"count_if({TRAIN_FILTER})",
    )
    output_cols = ["bid_id", "split", "winner_price"]
    if not metrics["training"]:
        return bids.selectExpr(*output_cols, "double(NULL) AS predicted_price")

    model = Pipeline(
        stages=[
            CountVectorizer(
                inputCol="slots", outputCol="counts", vocabSize=NUM_HASH_FEATURES
            ),
            VectorAssembler(inputCols=["counts", "log_quantity"], outputCol="features"),
            LinearRegression(
                loss="huber", regParam=1 / metrics["training"], standardization=False
            ),
        ]
    ).fit(bids.filter(TRAIN_FILTER))
    # Clamp the exponent to keep the result finite and positive.
    price_sql = "exp(least(greatest(prediction + log_quantity, -700), 700))"
    return model.transform(bids).selectExpr(
        *output_cols, f"{price_sql} AS predicted_price"
    )
