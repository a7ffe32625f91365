"""Quality rules: fixed thresholds on text statistics and on a calibrated probability.

The probability comes from a logistic regression over hashed word and character n-grams.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    Ragged,
    to_code_points,
    dictionary_encode_lists,
    slices,
    hash_words,
)
from hazeline.llm.frames import nest_columns, text_or_empty, unnest_columns
from hazeline.llm.linear import (
    NUM_FEATURES,
    Example,
    LinearModel,
    SampleLimits,
    SparseRows,
    to_feature_indices,
    fit_calibrated,
    sigmoid,
)
from hazeline.session import add_package_to_worker_path

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Word delimiters, and the characters counted as symbols.
_WHITE_SPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"

_REPEAT_WINDOW = 8
_WORD_NGRAM_SIZES = (1, 2)
_CHAR_NGRAM_SIZES = (1, 3)


class QualityThresholds(NamedTuple):
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_limits: SampleLimits = SampleLimits()
) -> LinearModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), within ``sample_limits``.

    See ``linear.sample_labelled_docs`` and ``linear.fit_calibrated`` for how invalid or
    insufficient labels are handled.
    """
    return fit_calibrated(
        docs, labels, ngram_frequencies, logistic_regression, sample_limits
    )


def assess_quality(
    docs: DataFrame,
    model: LinearModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add statistics and quality flags computed over each full ``text``, without a shuffle.

    - ``n_words``: words delimited by ASCII whitespace; ``word_chars``: their total code points.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: the text has too few words, or too high a fraction of repeated words.
    - ``kept``: the base checks pass and the model's quality ``probability`` meets its threshold.

    Null text is treated as empty, so it has zero counts and fails. All rows are preserved,
    including duplicates, and empty input gives empty output. Existing columns with the names above
    are overwritten.
    """
    output_columns = [*STATISTICS, "base_failed", "kept", "probability"]
    return unnest_columns(
        _with_quality_assessment(docs, model, thresholds),
        **{name: F.col(name) for name in output_columns},
    )


def filter_by_quality(
    docs: DataFrame,
    model: LinearModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their columns unchanged."""
    return unnest_columns(
        _with_quality_assessment(docs, model, thresholds).where("kept")
    )


def ngram_frequencies(texts: pa.Array) -> list[SparseRows]:
    """Return the square root of each n-gram's relative frequency in its text, per n-gram type."""
    feature_groups = []
    sources = [
        (hash_words(texts), _WORD_NGRAM_SIZES),
        (to_code_points(texts), _CHAR_NGRAM_SIZES),
    ]
    for seed, (tokens, ngram_sizes) in enumerate(sources):
        for ngram_size in ngram_sizes:
            ngrams = tokens.ngrams(ngram_size, seed)
            feature_indices, counts = to_feature_indices(ngrams).tally()
            frequencies = counts / np.repeat(ngrams.lengths, feature_indices.lengths)
            feature_groups.append(
                SparseRows(feature_indices, np.sqrt(frequencies, dtype=np.float32))
            )
    return feature_groups


def logistic_regression(
    examples: Sequence[Example], rate: float = 0.3, epochs: int = 4
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression using SGD with AdaGrad step sizes and return (weights, bias)."""
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    grad_sq_sums = np.full(NUM_FEATURES, 0.01, np.float32)
    bias_grad_sq_sum = 0.01
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for idx in rng.permutation(len(examples)).tolist():
            features, values, label = examples[idx]
            error = float(sigmoid(weights.take(features) @ values + bias)) - label
            gradient = error * values
            np.add.at(grad_sq_sums, features, gradient**2)
            np.subtract.at(
                weights,
                features,
                rate * gradient / np.sqrt(grad_sq_sums.take(features)),
            )
            bias_grad_sq_sum += error**2
            bias -= rate * error / bias_grad_sq_sum**0.5
    return weights, bias


def compute_text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Compute the counts listed in ``STATISTICS`` for each text."""
    word_hashes = hash_words(texts)
    code_points = to_code_points(texts)

    def count_chars(charset: str) -> np.ndarray:
        lookup_table = np.bincount(list(map(ord, charset)), minlength=256) > 0
        return code_points.with_values(
            lookup_table.take(code_points.values, mode="clip")
        ).sums()

    word_chars = code_points.lengths - count_chars(_WHITE_SPACE)
    return [
        word_hashes.lengths,
        word_chars,
        count_chars(_SYMBOLS),
        _count_duplicate_lines(texts),
        _count_repeated_words(word_hashes),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    codes, lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim(lines, _WHITE_SPACE)).to_numpy() > 0
    non_blank_codes = codes.where(has_word[codes.values])
    return non_blank_codes.lengths - non_blank_codes.tally()[0].lengths


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    ngrams = word_hashes.ngrams(_REPEAT_WINDOW)
    distinct, counts = ngrams.tally()
    repeated = distinct.where(counts > 1)
    repeated_word_counts = np.zeros(len(word_hashes.lengths), np.int64)
    for row, (row_ngrams, row_repeats) in enumerate(
        zip(ngrams.rows(), repeated.rows())
    ):
        if len(row_repeats):
            starts = np.flatnonzero(
                row_repeats.take(np.searchsorted(row_repeats, row_ngrams), mode="clip")
                == row_ngrams
            )
            repeated_word_counts[row] = (
                np.minimum(np.diff(starts), _REPEAT_WINDOW).sum() + _REPEAT_WINDOW
            )
    return repeated_word_counts


def _with_quality_assessment(
    docs: DataFrame, model: LinearModel, thresholds: QualityThresholds
) -> DataFrame:
    add_package_to_worker_path(docs.sparkSession)

    @F.arrow_udf(
        ", ".join([*(f"{name} bigint" for name in STATISTICS), "probability double"])
    )
    def compute_metrics(texts: pa.Array) -> pa.Array:
        counts = zip(
            *(compute_text_statistics(texts[chunk]) for chunk in slices(texts))
        )
        columns = [*map(np.concatenate, counts), model.probabilities(texts)]
        return pa.StructArray.from_arrays(columns, [*STATISTICS, "probability"])

    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    is_too_short = n_words < thresholds.min_words
    is_repetitive = 100 * n_repeated > thresholds.max_repeat_percent * n_words
    meets_min_probability = F.col("probability") >= thresholds.min_probability
    return (
        nest_columns(docs, measures=compute_metrics(text_or_empty("text")))
        .select("*", "measures.*")
        .withColumn("base_failed", is_too_short | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & meets_min_probability)
    )
