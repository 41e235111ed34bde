"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained with stochastic gradient descent on a bounded sample, and its size is independent of the
corpus size. Inference runs on full texts within the scan task.
"""

import sys
import unicodedata
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from bidlens.llm.frames import (
    deterministic_uniform,
    column,
    make_text_udf,
    with_struct_fields,
)
from bidlens.scale.joins import get_top_n_per_key

UNDETERMINED = "und"
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 18
_EMBEDDING_DIM = 16
# (min, max) window lengths in characters, sampled log-uniformly. Calibration windows can span
# whole texts, since a short window may fall inside boilerplate in another language.
_TRAINING_LENGTHS = (4, 256)
_CALIBRATION_LENGTHS = (4, 8192)
_BATCH_WINDOWS = 32
_CHUNK_SYMBOLS = 1 << 16
_CALIBRATION_WINDOWS = 3_000
_EMBEDDING_RATE, _SOFTMAX_RATE = 20.0, 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its calibration parameters.

    `embeddings` has one row per subword bucket. Its last column is 1 if the bucket occurs in the
    training set. `softmax` projects the mean of the other columns to one logit per language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax: np.ndarray
    log_priors: np.ndarray
    sharpening: tuple[float, float] = (1.0, 0.0)
    least_score: float = 0.0
    least_familiar: float = 0.0

    def predict(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return a `PREDICTION_TYPE` struct for each text."""
        encoded = _EncodedTexts(texts)
        scorable = encoded.has_letter & bool(self.languages)
        pred_labels = np.full(len(texts), len(self.languages))
        score, coverage = np.zeros((2, len(texts)))
        if scorable.any():
            means = _mean_embeddings(
                self.embeddings, encoded.subwords(), encoded.lengths
            )[scorable]
            logits = (means[:, :-1, None] * self.softmax).sum(axis=1)
            probs = _apply_temperature_scaling(
                logits, encoded.lengths[scorable], self.sharpening, self.log_priors
            )
            pred_labels[scorable], score[scorable] = probs.argmax(axis=1), probs.max(
                axis=1
            )
            coverage[scorable] = means[:, -1]
        rejected = (
            ~scorable | (score < self.least_score) | (coverage < self.least_familiar)
        )
        pred_languages = pa.array([*self.languages, UNDETERMINED]).take(pred_labels)
        return pa.StructArray.from_arrays(
            [pred_languages, score, rejected], type=PREDICTION_TYPE
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected` to every row.

    A prediction is rejected if its score is below the model's `least_score`, or if unusually few
    of the text's subwords were seen in training (e.g. an unknown script). Rejected rows keep their
    top prediction. Null texts and texts without letters are rejected as `und` with score 0, as are
    all texts if the model is empty. Ties are broken alphabetically by language.

    Texts are never truncated, duplicate rows are preserved, and empty input gives empty output.
    Existing columns with the three output names are overwritten.
    """
    predict_udf = make_text_udf(
        docs.sparkSession, model.predict, PREDICTION_TYPE, portion_bytes=1 << 18
    )
    return with_struct_fields(docs, predict_udf(column(text_column)))


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    sample_per_language: int = 500,
    sample_bytes: int = 16 << 20,
    steps_per_language: int = 150,
    least_score: float = 0.5,
) -> LanguageModel:
    """Train a classifier on up to `sample_per_language` distinct texts from each language.

    Each language also gets an equal share of the `sample_bytes` budget, and its sample ends with
    the text that exhausts that share. Rows with a null language or no letters are skipped. A fifth
    of the sample is held out for calibration, so that an accepted prediction is correct with
    probability at least `least_score`. Training is deterministic for the same input rows.
    """
    labelled = docs.select(
        column(language_column).cast("string").alias("lang"),
        column(text_column).alias("text"),
    ).filter("lang IS NOT NULL")
    counts = dict(labelled.groupBy("lang").count().collect())
    with_letters = labelled.filter(F.col("text").rlike(r"\p{L}"))
    sample = counts and _stratified_sample(
        with_letters, counts, sample_per_language, sample_bytes / len(counts)
    )
    if not sample:
        return LanguageModel((), np.zeros((0, 1)), np.zeros((0, 0)), np.zeros(0))
    sample_langs, texts = zip(*sample)
    languages = tuple(dict.fromkeys(sample_langs))
    sampler = _WindowSampler(
        texts,
        np.array([languages.index(lang) for lang in sample_langs]),
        len(languages),
    )
    embeddings, weights = _train_sgd(sampler, steps_per_language * len(languages))
    class_counts = np.array([counts[language] for language in languages])
    model = LanguageModel(
        languages, embeddings, weights, np.log(class_counts / class_counts.sum())
    )
    return replace(_calibrate(model, sampler), least_score=least_score)


def _stratified_sample(
    labelled: DataFrame, counts: dict[str, int], max_texts: int, max_bytes: float
) -> list[tuple[str, bytes]]:
    """Sample distinct texts per language, subject to `max_texts` and `max_bytes`.

    Rows are downsampled during the scan, so only about twice the sample size is sorted and
    shuffled. Identical texts are kept or dropped together, so a heavily duplicated language may be
    undersampled. Such languages are resampled from all of their rows.
    """

    def collect_sample(df: DataFrame) -> list[tuple[str, bytes]]:
        top_n = get_top_n_per_key(
            df.distinct(),
            ["lang"],
            [deterministic_uniform(F.col("text")), "text"],
            max_texts,
        )
        running_bytes = F.expr(
            "sum(octet_length(text)) OVER (PARTITION BY lang ORDER BY place)"
        )
        flagged = top_n.withColumn(
            "fits", running_bytes - F.octet_length("text") < max_bytes
        )
        sampled = flagged.filter("fits").select(
            "lang", F.make_valid_utf8("text").cast("binary")
        )
        return [(lang, bytes(text)) for lang, text in sampled.collect()]

    fractions = [2 * max_texts / count for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("lang")]
    sample = collect_sample(
        labelled.filter(deterministic_uniform(F.col("text")) < fraction)
    )
    quota_used = Counter()
    for lang, text in sample:
        quota_used[lang] += max(1 / max_texts, len(text) / max_bytes)
    if undersampled := [
        lang
        for lang in counts
        if counts[lang] > 2 * max_texts and quota_used[lang] < 0.5
    ]:
        sample += collect_sample(labelled.filter(F.col("lang").isin(undersampled)))
    return sorted(set(sample))


@cache
def _build_symbol_table() -> np.ndarray:
    """Build a lookup table from Unicode code points to symbols.

    Letters and marks map to twice their lowercase code point, plus 1 for letters. All other
    characters map to 0.
    """
    symbols = np.zeros(sys.maxunicode + 1, np.uint32)
    for code_point in range(len(symbols)):
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            symbols[code_point] = 2 * ord(chr(code_point).lower()[0]) + (
                category == "L"
            )
    return symbols


class _EncodedTexts:
    """A batch of texts encoded as a flat symbol array.

    Each word is terminated by a 0. A text with no words is encoded as a single 0.
    """

    def __init__(self, texts: Sequence[bytes]):
        decoded = [f"{text.decode()} " for text in texts]
        starts = lengths_to_offsets([len(text) for text in decoded])[:-1]
        symbols = _build_symbol_table().take(
            np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        )
        keep_mask = symbols > 0
        keep_mask[1:] |= symbols[:-1] > 0
        combined_bits = np.bitwise_or.reduceat(symbols, starts)
        keep_mask[starts[combined_bits == 0]] = True
        self.has_letter = combined_bits & 1 == 1
        self.lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        self.symbols = symbols[keep_mask]

    def subwords(self) -> np.ndarray:
        """Return the hash bucket of the subword ending at each symbol, with one row per length."""
        in_word = self.symbols[:-1] > 0
        hashes = np.zeros(len(self.symbols), np.uint32)
        buckets = np.empty((_MAX_SUBWORD_LENGTH, len(hashes)), np.uint32)
        for length in range(_MAX_SUBWORD_LENGTH):
            prefix_hashes = hashes[:-1] * in_word
            hashes = self.symbols + np.uint32(length << 24)
            hashes[1:] += prefix_hashes
            hashes *= np.uint32(0x9E3779B1)
            buckets[length] = hashes >> np.uint32(32 - _BUCKET_BITS)
        return buckets


class _WindowSampler:
    """Samples variable-length text windows so that the model also learns from short inputs."""

    def __init__(self, texts: Sequence[bytes], labels: np.ndarray, num_languages: int):
        self.random = np.random.default_rng(0)
        self._subwords = [_EncodedTexts([text]).subwords() for text in texts]
        self._lengths = np.array([subwords.shape[1] for subwords in self._subwords])
        by_language = [
            np.flatnonzero(labels == label) for label in range(num_languages)
        ]
        self.training = [np.delete(indices, np.s_[4::5]) for indices in by_language]
        self.calibration = [
            indices[4::5] if len(indices) > 4 else indices for indices in by_language
        ]

    def draw(
        self, pools: list[np.ndarray], labels: np.ndarray, length_range: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one window from each label's pool of texts and return the subwords and lengths."""
        pool_indices = self.random.integers([len(pools[label]) for label in labels])
        text_indices = np.array(
            [pools[label][i] for label, i in zip(labels, pool_indices)]
        )
        target_lengths = np.exp(self.random.uniform(*np.log(length_range), len(labels)))
        lengths = np.minimum(
            target_lengths.astype(np.int64), self._lengths[text_indices]
        )
        starts = self.random.integers(self._lengths[text_indices] - lengths + 1)
        windows = [
            self._subwords[i][:, start : start + n]
            for i, start, n in zip(text_indices, starts, lengths)
        ]
        return np.hstack(windows), lengths

    def met_buckets(self) -> np.ndarray:
        """Return a boolean mask of the buckets that occur in the training set."""
        seen = np.zeros(1 << _BUCKET_BITS, bool)
        for text_index in np.concatenate(self.training):
            seen[self._subwords[text_index]] = True
        return seen


def _mean_embeddings(
    embeddings: np.ndarray, subwords: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each text's mean embedding. Long texts are summed in chunks to bound memory use."""
    offsets = lengths_to_offsets(lengths)
    chunk_counts = -(-lengths // _CHUNK_SYMBOLS)
    starts = offsets[parent_indices(chunk_counts)] + _CHUNK_SYMBOLS * concat_ranges(
        0, chunk_counts
    )
    batches = np.split(starts, np.flatnonzero(np.diff(starts // _CHUNK_SYMBOLS)) + 1)
    chunk_sums = []
    for batch, end in zip(
        batches, [*(next_batch[0] for next_batch in batches[1:]), offsets[-1]]
    ):
        vectors = sum(
            embeddings.take(buckets[batch[0] : end], axis=0) for buckets in subwords
        )
        chunk_sums.append(np.add.reduceat(vectors, batch - batch[0]))
    sums = np.add.reduceat(
        np.concatenate(chunk_sums),
        lengths_to_offsets(chunk_counts)[:-1],
        dtype=np.float64,
    )
    return sums / (_MAX_SUBWORD_LENGTH * lengths[:, None])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _apply_temperature_scaling(
    logits: np.ndarray,
    lengths: np.ndarray,
    scaling_params: tuple[float, float],
    log_priors: np.ndarray,
) -> np.ndarray:
    """Apply length-dependent temperature scaling, since longer texts give stronger evidence."""
    scale, power = scaling_params
    relative_lengths = (
        np.minimum(lengths, _CALIBRATION_LENGTHS[1]) / _TRAINING_LENGTHS[1]
    )
    return _softmax(logits * (scale * relative_lengths[:, None] ** power) + log_priors)


def _train_sgd(sampler: _WindowSampler, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and softmax weights with SGD on the cross-entropy loss."""
    num_languages = len(sampler.training)
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = sampler.random.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, num_languages)
    )
    for decay in np.linspace(1, 0, steps, endpoint=False):
        labels = sampler.random.integers(num_languages, size=_BATCH_WINDOWS)
        subwords, lengths = sampler.draw(sampler.training, labels, _TRAINING_LENGTHS)
        hidden = _mean_embeddings(embeddings, subwords, lengths)
        errors = decay * (_softmax(hidden @ weights) - np.eye(num_languages)[labels])
        window_updates = (
            errors
            @ weights.T
            * (_EMBEDDING_RATE / _MAX_SUBWORD_LENGTH / lengths[:, None])
        )
        weights -= _SOFTMAX_RATE * hidden.T @ errors
        symbol_updates = window_updates.astype(np.float32)[
            parent_indices(lengths)
        ].ravel()
        for buckets in subwords:
            flat_indices = buckets[:, None] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
            np.subtract.at(embeddings.ravel(), flat_indices.ravel(), symbol_updates)
    # Reduce dimensionality: at most `num_languages` embedding directions affect the logits.
    basis, weights = np.linalg.qr(weights)
    return (
        np.column_stack([embeddings @ basis, sampler.met_buckets()]).astype("f4"),
        weights,
    )


def _calibrate(model: LanguageModel, sampler: _WindowSampler) -> LanguageModel:
    priors = np.exp(model.log_priors)
    labels = sampler.random.choice(len(priors), _CALIBRATION_WINDOWS, p=priors)
    subwords, lengths = sampler.draw(sampler.calibration, labels, _CALIBRATION_LENGTHS)
    means = _mean_embeddings(model.embeddings, subwords, lengths)
    logits = means[:, :-1] @ model.softmax

    def log_likelihood(scaling_params: tuple[float, float]) -> float:
        probs = _apply_temperature_scaling(
            logits, lengths, scaling_params, model.log_priors
        )
        # The probability floor stops a few mislabelled windows from flattening all scores.
        return np.log(probs[np.arange(len(labels)), labels] + 1e-3).sum()

    best_params = max(
        product(np.geomspace(0.25, 32, 15), np.linspace(0, 1, 5)), key=log_likelihood
    )
    return replace(
        model,
        sharpening=best_params,
        least_familiar=np.quantile(means[:, -1], 0.01) / 2,
    )
