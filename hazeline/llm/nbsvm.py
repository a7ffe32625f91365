"""Text quality classifier based on NBSVM, an SVM with Naive Bayes features (Wang and Manning, 2012).

Binary n-gram features are scaled by their log-count ratios between the two classes, and a linear
model with hinge loss is fitted to them by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import Ragged, hash_strings, words
from hazeline.llm.frames import text_or_empty
from hazeline.llm.linear import (
    NUM_FEATURES,
    Example,
    LinearModel,
    SampleLimits,
    SparseRows,
    to_feature_indices,
    fit_calibrated,
)
from hazeline.session import add_package_to_worker_path

MIN_SCORE = 0.3

# Word shapes collapse each run of uppercase letters, other letters or digits to one character.
_SHAPE_REPLACEMENTS = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}]+": "a", r"\p{N}+": "0"}


def fit_nbsvm(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    cost: float = 1.0,
) -> LinearModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), sampled up to ``limits``.

    ``cost`` is the SVM C parameter, which trades off hinge loss against L2 regularisation. See
    ``linear.sample_labelled_docs`` and ``linear.fit_calibrated`` for how invalid or insufficient
    labels are handled.
    """
    return fit_calibrated(
        docs, labels, ngram_indicators, partial(_fit_weights, cost=cost), limits
    )


def classify(
    docs: DataFrame, model: LinearModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if score >= ``min_score``, else 0).

    The score depends only on the full ``text``, with null treated as empty. No shuffle is needed.
    All rows are preserved, including duplicates, and empty input gives empty output. Existing
    ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", _score(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def filter_predicted_positive(
    docs: DataFrame, model: LinearModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows for which ``classify`` predicts 1, with their columns unchanged."""
    return docs.where(_score(docs, model) >= min_score)


def ngram_indicators(texts: pa.Array) -> list[SparseRows]:
    """Extract binary features for word unigrams and bigrams, and word-shape unigrams and trigrams.

    Each of the four feature groups is L2-normalised so that long texts do not outweigh short ones.
    """
    token_ids, vocabulary = words(texts)
    word_hashes = token_ids.with_values(hash_strings(vocabulary)[token_ids.values])
    feature_groups = []
    for seed, (tokens, ngram_sizes) in enumerate(
        [(word_hashes, (1, 2)), (_hash_word_shapes(token_ids, vocabulary), (1, 3))]
    ):
        for ngram_size in ngram_sizes:
            features, _ = to_feature_indices(tokens.ngrams(ngram_size, seed)).tally()
            scale = np.maximum(features.lengths, 1).astype(np.float32) ** -0.5
            feature_groups.append(
                SparseRows(features, np.repeat(scale, features.lengths))
            )
    return feature_groups


def log_count_ratios(examples: Sequence[Example], smoothing: float = 1.0) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in class 1 to class 0."""
    counts = np.zeros((2, NUM_FEATURES))
    for example in examples:
        counts[example.label, example.features] += 1
    seen = counts.any(axis=0)
    frequencies = counts[:, seen] + smoothing
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[seen] = np.log(frequencies[1] / frequencies[0])
    return ratios


def dual_coordinate_descent(
    examples: Sequence[Example],
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 20,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising half their squared L2 norm plus ``cost`` * hinge loss.

    Each step optimises one example's dual variable, clipped to [0, ``cost``].
    """
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    hessian_diag = [float(example.values @ example.values) + 1 for example in examples]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features, values, label = examples[i]
            sign = 2 * label - 1
            gradient = sign * (float(weights.take(features) @ values) + bias) - 1
            delta = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if delta:
                duals[i] += delta
                np.add.at(weights, features, sign * delta * values)
                bias += sign * delta
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, bias


def _hash_word_shapes(token_ids: Ragged, vocabulary: pa.Array) -> Ragged:
    """Hash each word's shape, using the sentinel 0 for a word that repeats the previous one."""
    for pattern, replacement in _SHAPE_REPLACEMENTS.items():
        vocabulary = pc.replace_substring_regex(vocabulary, pattern, replacement)
    shape_hashes = hash_strings(vocabulary)[token_ids.values]
    shape_hashes[1:][
        (np.diff(token_ids.values) == 0) & (np.diff(token_ids.owners) == 0)
    ] = 0
    return token_ids.with_values(shape_hashes)


def _fit_weights(examples: Sequence[Example], cost: float) -> tuple[np.ndarray, float]:
    ratios = log_count_ratios(examples)
    scaled = [
        row._replace(values=row.values * ratios[row.features]) for row in examples
    ]
    weights, bias = dual_coordinate_descent(scaled, cost)
    return weights * ratios, bias


def _score(docs: DataFrame, model: LinearModel) -> Column:
    add_package_to_worker_path(docs.sparkSession)

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return quality_score(text_or_empty("text"))
