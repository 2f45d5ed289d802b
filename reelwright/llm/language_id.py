"""Language identification with error-correcting output codes.

Each language has a codeword, and each bit of the code has a linear classifier over hashed byte n-grams. Prediction
uses loss-weighted decoding: a text is assigned the language whose codeword has the lowest loss, with each bit
weighted by its classifier's training accuracy on that language (Escalera, Pujol and Radeva, 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    GOLDEN_RATIO_64,
    classify_characters,
    sliding_uint64_view,
    to_byte_buffer,
    iter_group_indices,
    iter_text_slices,
)
from reelwright.llm.corpus import doc_id, broadcast_model, text_udf, sanitized_text
from reelwright.operators.keyed import top_per_key
from reelwright.runtime.run_log import logger
from reelwright.runtime.staging import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 128

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_CHUNK_BYTES = 1 << 16
_MARK, _LETTER = 1, 2
# Smoothing term added to the text length so that very short texts cannot produce confident predictions.
_DAMPING = 8


def _classify_letters(characters: pa.Array) -> np.ndarray:
    return np.select(
        [pc.utf8_is_alpha(characters), pc.match_substring_regex(characters, r"\pM")],
        [_LETTER, _MARK],
    )


def _iter_ngram_buckets(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Iterate over texts in small chunks. Yield the rows each chunk overlaps, their start offsets in the chunk, a mask
    of letter bytes, and, for each order, the hash bucket of the n-gram ending at each byte.

    Characters other than letters and combining marks are zeroed out. An all-zero n-gram hashes to bucket 0.
    """
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), " " * max(_NGRAM_ORDERS), ""
    )
    data, offsets = to_byte_buffer(padded)
    char_classes = classify_characters(data, _classify_letters)
    windows = sliding_uint64_view(
        np.concatenate([np.zeros(7, np.uint8), data * (char_classes > 0)])
    )
    for start in range(0, len(data), _CHUNK_BYTES):
        chunk = windows[start : start + _CHUNK_BYTES].copy()
        rows = slice(
            np.searchsorted(offsets, start, "right") - 1,
            np.searchsorted(offsets, start + len(chunk)),
        )
        buckets = [
            ((chunk >> 64 - 8 * order) * GOLDEN_RATIO_64 >> 64 - _BUCKET_BITS).view(
                np.int64
            )
            for order in _NGRAM_ORDERS
        ]
        yield rows, np.maximum(offsets[rows] - start, 0), char_classes[
            start : start + len(chunk)
        ] == _LETTER, buckets


def _mean_weights(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean n-gram weight for every row of bucket ``weights``, and its number of letter bytes."""
    sums = np.zeros((len(texts), len(weights)))
    letter_counts = np.zeros(len(texts), np.int64)
    for rows, starts, is_letter, buckets in _iter_ngram_buckets(texts):
        letter_counts[rows] += np.add.reduceat(is_letter, starts, dtype=np.int64)
        for column, bucket_weights in enumerate(weights):
            position_weights = sum(
                bucket_weights.take(bucket_ids, mode="wrap") for bucket_ids in buckets
            )
            sums[rows, column] += np.add.reduceat(
                position_weights, starts, dtype=np.float64
            )
    return sums / (letter_counts[:, None] + _DAMPING), letter_counts


def build_codewords(num_languages: int) -> np.ndarray:
    """Return a codeword of -1 and 1 per language: an exhaustive code for up to five languages, else a Hadamard code."""
    if num_languages <= 5:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 1 - 2 * (splits >> np.arange(num_languages)[:, None] & 1)
    columns = np.arange(1, 1 << (num_languages - 1).bit_length())
    return 1 - 2 * (
        np.bitwise_count(np.arange(num_languages)[:, None] & columns) & 1
    ).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A codeword and decoding weights (``trust``) for each language, plus n-gram weights and a bias for each bit."""

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to per-language probabilities, with the nearest codeword scoring highest."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.code < 0)).T
        # Two codewords differ in about half of the bits, so twice the mean loss is on the scale of log odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_score_gap: float) -> pa.Array:
        """Return ``lang_pred``, ``score`` and ``ambiguous`` for each text."""
        means, letter_counts = _mean_weights(texts, self.weights)
        probs = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            probs[:, 2:] = (
                self.decode(means + self.biases) * (letter_counts > 0)[:, None]
            )
        second_best, best = np.sort(probs, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, best, best - second_best <= min_score_gap],
            ["lang_pred", "score", "ambiguous"],
        )


def _sample_training_data(
    labelled: DataFrame, sample_size: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and a hash-based stratified sample of ``label`` and full ``text``, with equal quotas."""
    docs = labelled.select(
        doc_id(),
        F.col("lang").cast("string").alias("lang"),
        sanitized_text().alias("text"),
    )
    docs = docs.filter((F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}"))
    counts = dict(docs.groupBy("lang").count().orderBy("lang").head(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if not counts:
        return [], docs
    quota = max(sample_size // len(counts), 1)
    label = (
        (F.array_position(F.lit(list(counts)), F.col("lang")) - 1)
        .cast("int")
        .alias("label")
    )
    sample_key = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / (1 << 52)
    ).alias("draw")
    fractions = F.lit([(quota + 4 * quota**0.5) / count for count in counts.values()])
    candidates = (
        docs.select(label, sample_key, "text")
        .filter(F.col("draw") < F.get(fractions, "label"))
        .distinct()
    )
    sample = top_per_key(candidates, ["label"], ["draw"], quota).select("label", "text")
    return list(counts), materialize(
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism), "sample"
    )


def _compute_language_profiles(sample: DataFrame, num_languages: int) -> np.ndarray:
    """Return each bucket's log frequency in each language, centered on its mean across languages."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, indices in iter_group_indices(batch["label"].to_numpy()):
                chunks = (
                    chunk
                    for texts in iter_text_slices(batch["text"].take(indices))
                    for chunk in _iter_ngram_buckets(texts)
                )
                counts = sum(
                    np.bincount(np.hstack(buckets), minlength=1 << _BUCKET_BITS)
                    for *_, buckets in chunks
                )
                nonzero = np.flatnonzero(counts[1:]) + 1
                yield pa.record_batch(
                    {
                        "cell": nonzero + (label << _BUCKET_BITS),
                        "count": counts[nonzero],
                    }
                )

    totals = (
        sample.mapInArrow(count_buckets, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    freqs = np.zeros((num_languages, 1 << _BUCKET_BITS), np.float32)
    freqs.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    freqs /= np.maximum(freqs.sum(axis=1, keepdims=True), 1)
    log_freqs = np.log(freqs + 0.02 * freqs.mean(axis=0) + 1e-7)
    return log_freqs - log_freqs.mean(axis=0)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights for targets of -1 and 1 using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        error_probs = np.exp(-np.logaddexp(0, targets * (features @ weights)))
        hessian = (
            features.T * (error_probs * (1 - error_probs))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (targets * error_probs) - l2_penalty * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_language_model(labelled: DataFrame, sample_size: int = 4000) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_size`` documents, with an equal quota per language.

    Spark counts n-grams to build a profile of each language. Each bit's n-gram weights are a linear combination of
    those profiles, fitted by logistic regression. Rows with no label, no letters or the label 'und' are excluded;
    ``doc_id`` is used only for sampling. The model has at most 127 x 131,072 weights.
    """
    languages, sample = _sample_training_data(labelled, sample_size)
    codewords = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codewords,
            np.ones(codewords.shape),
            np.zeros((0, 1 << _BUCKET_BITS)),
            np.zeros(0),
        )
    profiles = _compute_language_profiles(sample, len(languages))
    profiles_broadcast = broadcast_model(sample.sparkSession, profiles)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(_mean_weights(texts, profiles_broadcast.value)[0].tolist())

    training_data = sample.select(
        "label", text_udf(extract_features, "array<double>")("text")
    ).toArrow()
    labels = training_data[0].to_numpy()
    features = np.column_stack(
        [
            pc.list_flatten(training_data[1]).to_numpy().reshape(len(labels), -1),
            np.ones(len(labels)),
        ]
    )
    coefficients = np.array(
        [_fit_logistic_regression(features, targets) for targets in codewords[labels].T]
    )
    is_correct = features @ coefficients.T * codewords[labels] > 0
    correct_counts = np.array(
        [
            is_correct[labels == label].sum(axis=0) + 1.0
            for label in range(len(languages))
        ]
    )
    weights = coefficients[:, :-1].astype(np.float32) @ profiles
    return LanguageModel(
        languages,
        codewords,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
        coefficients[:, -1],
    )


def _prediction_column(
    spark: SparkSession, model: LanguageModel, min_score_gap: float
) -> Column:
    model_broadcast = broadcast_model(spark, model)
    schema = "lang_pred string, score double, ambiguous boolean"
    return text_udf(
        lambda texts: model_broadcast.value.predict(texts, min_score_gap), schema
    )(sanitized_text())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score`` and ``ambiguous`` for each row, without a shuffle.

    Predictions depend only on the full ``text``, so duplicate texts get the same result regardless of IDs or other
    columns. A prediction is ambiguous unless its score exceeds the second best by more than ``min_score_gap``; ties are
    broken alphabetically. Null text, text with no letters, and any text scored by a model with no languages are
    labelled 'und' with score 0 and marked ambiguous. Empty input returns no rows.
    """
    predictions = docs.select(
        doc_id(),
        _prediction_column(docs.sparkSession, model, min_score_gap).alias("prediction"),
    )
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Drop rows that :func:`identify_languages` marks as ambiguous, preserving all columns.

    A model with no languages cannot assess ambiguity, so in that case log a warning and drop only rows with no letters.
    """
    if not model.languages:
        logger.warning(
            "No document has a language label, so only texts without a letter are dropped"
        )
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    return docs.filter(
        ~_prediction_column(docs.sparkSession, model, min_score_gap)["ambiguous"]
    )
