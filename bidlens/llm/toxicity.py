"""Detect toxic passages as the maximal-scoring segments of a text.

Each word is scored by its log-odds of appearing in toxic versus clean text. A linear-time scan
finds all maximal segments of these scores (Ruzzo and Tompa, 1999). In clean text the top segment
score follows an extreme-value distribution (Karlin and Altschul, 1990), which separates significant
segments from those that occur by chance in long texts. A text's evidence is the sum of the
normalised scores of its significant segments.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.llm.arrays import TokenizedTexts
from bidlens.llm.frames import (
    deterministic_uniform,
    column,
    make_text_udf,
    with_struct_fields,
)
from bidlens.llm.toxic_words import Lexicon, train_lexicon
from bidlens.scale.staging import batch_stages, stage_table

_SEGMENT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "log_odds": pa.float64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "segments": pa.list_(_SEGMENT_TYPE)}
)
# Evidence above this is treated as certain; calibration caps it here and bins it in steps of 0.1.
_MAX_EVIDENCE = 40.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of word scores and its calibration parameters.

    A clean text of n words has about (1 + `k` * n) * exp(-s) segments scoring at least s. The
    distribution's scale is 1 because the scores are log-odds. Given evidence e, the log-odds that
    a text is toxic are `slope` * e + `intercept`.
    """

    lexicon: Lexicon
    significance: float
    k: float = 0.0
    slope: float = 0.0
    intercept: float = -math.inf

    def scan(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return each text's word count and maximal segments, with character offsets."""
        words = TokenizedTexts(texts)
        matches, scores = self.lexicon.look_up(words)
        bounds = np.searchsorted(matches, words.first)
        results = [[] for _ in texts]
        for text_idx in np.flatnonzero(np.diff(bounds)):
            span = slice(bounds[text_idx], bounds[text_idx + 1])
            # Collapse each run of ordinary words between two lexicon matches into one scan step.
            gaps = (
                np.diff(matches[span], append=matches[span][-1] + 1) - 1
            ) * self.lexicon.ordinary
            steps = np.column_stack([scores[span], gaps]).ravel().tolist()
            starts = words.starts[matches[span]] - words.text_starts[text_idx]
            offsets = np.column_stack(
                [starts, starts + words.lengths[matches[span]]]
            ).ravel()
            continuation_bytes = np.flatnonzero(
                np.frombuffer(texts[text_idx], np.uint8) >> 6 == 2
            )
            offsets -= np.searchsorted(continuation_bytes, offsets)
            results[text_idx] = [
                (offsets[a], offsets[b], total)
                for a, b, total in find_maximal_segments(steps)
            ]
        segments = pa.array(results, pa.list_(_SEGMENT_TYPE))
        return pa.StructArray.from_arrays(
            [words.counts, segments], type=_SCAN_RESULT_TYPE
        )

    def passages(self, scan: Column) -> Column:
        """Return the significant segments, each with its E-value (the count expected by chance)."""
        with_e_values = F.transform(
            scan["segments"],
            lambda seg: seg.withField(
                "e_value", F.exp(self._by_chance(scan) - seg["log_odds"])
            ),
        )
        return F.filter(with_e_values, lambda seg: seg["e_value"] <= self.significance)

    def evidence(self, scan: Column) -> Column:
        """Sum the normalised passage scores, or use the best segment's if there are no passages."""
        baseline = self._by_chance(scan)
        scores = self.passages(scan)["log_odds"]
        max_score = F.coalesce(F.array_max(scan["segments"]["log_odds"]), F.lit(0.0))
        total = F.aggregate(
            scores, F.lit(0.0), lambda acc, score: acc + score - baseline
        )
        return F.when(F.size(scores) > 0, total).otherwise(max_score - baseline)

    def _by_chance(self, scan: Column) -> Column:
        return F.log1p(self.k * scan["n_words"])


def find_maximal_segments(scores: Sequence[float]) -> Iterator[tuple[int, int, float]]:
    """Return (start, end, total) for each maximal-scoring subsequence, from left to right.

    Ties are broken in favour of the shortest segment.
    """
    # Each candidate stores its bounds, the prefix sums at both ends, and the index of the nearest
    # earlier candidate that starts at a lower prefix sum.
    candidates: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for idx, score in enumerate(scores):
        start, left_sum, total = idx, total, total + score
        if score <= 0:
            continue
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx][2] >= left_sum:
                lower_idx = candidates[lower_idx][4]
            if lower_idx < 0 or candidates[lower_idx][3] >= total:
                break
            start, _, left_sum, _, next_lower_idx = candidates[lower_idx]
            del candidates[lower_idx:]
            lower_idx = next_lower_idx
        candidates.append((start, idx + 1, left_sum, total, lower_idx))
    return (
        (start, end, right_sum - left_sum)
        for start, end, left_sum, right_sum, _ in candidates
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and its significant `passages`.

    A passage is (start, end, log_odds, e_value), with zero-based, end-exclusive character offsets.
    A null or empty text has no passages and gets the score for zero evidence; a model trained
    without toxic text scores everything 0. Texts are never truncated, and identical texts get
    identical scores. Duplicate rows are preserved, empty input gives empty output, and existing
    `score` and `passages` columns are overwritten.
    """

    def build_prediction(scan: Column) -> Column:
        odds_against = F.exp(-model.slope * model.evidence(scan) - model.intercept)
        return F.struct(
            *alias_columns(score=1 / (1 + odds_against), passages=model.passages(scan))
        )

    scan_udf = make_text_udf(docs.sparkSession, model.scan, _SCAN_RESULT_TYPE)
    return with_struct_fields(docs, scan_udf(column(text_column)), build_prediction)


def train_toxicity_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = 200_000,
    prior: float = 1.0,
    significance: float = 0.05,
) -> ToxicityModel:
    """Train and calibrate word scores on a sample of up to roughly `sample_rows` labelled texts.

    Labels are 0/1 or booleans. Unlabelled rows are skipped, and the sample is deduplicated and
    never collected to the driver. `prior` is the weight of the Dirichlet prior, as a pseudocount
    per word. A passage is significant if clean text of the same length is expected to have at most
    `significance` segments that score as high.
    """
    labelled = docs.select(
        column(text_column).alias("text"),
        column(label_column).cast("boolean").alias("toxic"),
    ).filter("toxic IS NOT NULL")
    row_count, toxic_count = labelled.selectExpr("count(*)", "count_if(toxic)").first()
    if not toxic_count:
        return ToxicityModel(Lexicon(), significance)
    raw_sample = labelled.filter(
        deterministic_uniform(F.col("text")) < sample_rows / row_count
    )
    with batch_stages():
        # Stage the sample to avoid rescanning the corpus, which may be far larger.
        sample = stage_table(raw_sample.distinct())
        model = ToxicityModel(train_lexicon(sample, prior), significance)
        scan_udf = make_text_udf(docs.sparkSession, model.scan, _SCAN_RESULT_TYPE)
        scans = stage_table(
            sample.select("toxic", scan_udf(F.col("text")).alias("scan"))
        )
        model = replace(model, k=_fit_k(scans.filter("NOT toxic"), model.lexicon))
        evidence_bin = F.round(
            F.least(model.evidence(F.col("scan")), F.lit(_MAX_EVIDENCE)), 1
        )
        histogram = scans.groupBy(evidence_bin.alias("step")).agg(
            F.count_if("toxic"), F.count("*")
        )
        slope, intercept = _fit_logistic(
            *np.reshape(sorted(histogram.collect()), (-1, 3)).T
        )
    return replace(model, slope=slope, intercept=intercept)


def _fit_k(clean_scans: DataFrame, lexicon: Lexicon) -> float:
    """Estimate `k` from the clean segments that score at least as high as a typical toxic word.

    The estimate is smoothed with one pseudo-segment at the theoretical rate for rare toxic words
    (the score penalty per ordinary word), so that clean texts without any segments do not make
    everything significant.
    """
    if not lexicon.ordinary:
        return 0.0
    high_scores = F.filter(
        "scan.segments.log_odds", lambda score: score >= lexicon.typical
    )
    n_segments, n_words = clean_scans.select(
        F.sum(F.size(high_scores)), F.sum("scan.n_words")
    ).first()
    return ((n_segments or 0) + 1) / (
        (n_words or 0) * math.exp(-lexicon.typical) - 1 / lexicon.ordinary
    )


def _fit_logistic(
    evidence: np.ndarray, toxic_counts: np.ndarray, text_counts: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by damped Newton; a weak prior keeps them finite on separable data."""
    features = np.column_stack([evidence, np.ones(len(evidence))])
    penalty = np.diag([1.0, 0.01])
    weights = np.zeros(2)
    for _ in range(200):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (text_counts * probs - toxic_counts) + penalty @ weights
        hessian = features.T * (text_counts * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])
