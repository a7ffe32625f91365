"""Shared sampling, calibration and scoring utilities for the linear text classifiers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.batches import Ragged, slices
from hazeline.llm.frames import text_or_empty
from hazeline.operators.joins import join_summary
from hazeline.session import (
    checkpoint,
    add_package_to_worker_path,
    get_shuffle_partitions,
)

FEATURE_BITS = 20
NUM_FEATURES = 2**FEATURE_BITS

_SHARD_BYTES = 6 * 2**20
_NUM_FOLDS = 3
_NEWTON_STEPS = 50


class SparseRows(NamedTuple):
    """One feature group, stored as each text's distinct feature indices and their values."""

    features: Ragged
    values: np.ndarray


class Example(NamedTuple):
    """A labelled text as a sparse vector."""

    features: np.ndarray
    values: np.ndarray
    label: int


class SampleLimits(NamedTuple):
    """Maximum row count and total text size in bytes of the training sample."""

    rows: int = 8_000
    bytes: int = 24 * 2**20


Featuriser = Callable[[pa.Array], list[SparseRows]]
Learner = Callable[[Sequence[Example]], tuple[np.ndarray, float]]


@dataclass(frozen=True)
class LinearModel:
    """Calibrated linear model over hashed features. Its fixed size makes it safe to send to tasks."""

    featurise: Featuriser
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, scored without truncation."""
        margins = np.full(len(texts), self.bias)
        for batch in slices(texts):
            for features, values in self.featurise(texts[batch]):
                terms = features.with_values(self.weights[features.values] * values)
                margins[batch] += terms.sums(np.float64)
        return sigmoid(margins)


def sigmoid(margins: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def to_feature_indices(hashes: Ragged) -> Ragged:
    """Map 64-bit hashes to feature indices."""
    return hashes.with_values(
        (hashes.values >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    )


def fit_calibrated(
    docs: DataFrame,
    labels: DataFrame,
    featurise: Featuriser,
    learner: Learner,
    limits: SampleLimits,
) -> LinearModel:
    """Fit a model on a bounded sample of the labelled documents and calibrate its probabilities.

    The sample is sharded across tasks. Each task fits and calibrates a model, and their parameters
    are averaged (Mann et al., 2009). A shard with fewer than three examples of either label is too
    small to train on, so its model predicts the smoothed prior of label 1 for every text. With no
    labels at all, every text scores 0.5.
    """
    spark = docs.sparkSession
    add_package_to_worker_path(spark)

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights, bias = _fit_cross_validated(
            _build_examples(shard.sort_by("draw"), featurise), learner
        )
        return pa.table(
            {"weights": [weights.astype(np.float32).tobytes()], "bias": [bias]}
        )

    shards = sample_labelled_docs(docs, labels, limits).repartition(
        get_shuffle_partitions(spark), "shard"
    )
    models = (
        shards.groupBy("shard")
        .applyInArrow(fit_shard, "weights binary, bias double")
        .collect()
    )
    weights = np.zeros(NUM_FEATURES, np.float32)
    for model in models:
        weights += np.frombuffer(model.weights, np.float32) / len(models)
    return LinearModel(
        featurise, weights, float(sum(model.bias / len(models) for model in models))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return (draw, shard, text, label) for the lowest-hash labelled texts, up to ``limits``.

    ``docs`` needs doc_id and text, and ``labels`` needs doc_id and label. Rows are deduplicated.
    Labels other than 0 and 1, documents with conflicting labels, null ids, and texts larger than an
    eighth of the byte limit are excluded. Only sampled texts are shuffled.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    hashed_docs = texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    doc_sizes = hashed_docs.select(
        "doc_id", "draw", F.octet_length("text").alias("size")
    )
    candidates = (
        join_summary(
            doc_sizes.where(F.col("size") <= limits.bytes // 8), valid_labels, "doc_id"
        )
        .select("draw", "size", "label")
        .distinct()
        .orderBy("draw")
        .limit(limits.rows)
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("draw"))
    sampled = checkpoint(
        candidates.withColumn("total", cumulative_bytes).where(
            F.col("total") <= limits.bytes
        )
    )
    num_shards = (sampled.agg(F.max("total")).first()[0] or 0) // _SHARD_BYTES + 1
    shard = F.pmod(F.xxhash64("draw"), F.lit(num_shards)).alias("shard")
    return (
        hashed_docs.join(F.broadcast(sampled), "draw")
        .select("draw", shard, "text", "label")
        .distinct()
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid that maps margins to label probabilities, and return its slope and intercept."""
    num_negative, num_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, design @ params) - targets * (design @ params)).sum()

    params = np.array([0, np.log((num_positive + 1) / (num_negative + 1))])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design @ params)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (predicted - targets))
        params = min(
            (params - step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(params[0]), float(params[1])


def _fit_cross_validated(
    examples: list[Example], learner: Learner
) -> tuple[np.ndarray, float]:
    """Average the three fold models and apply Platt scaling fitted on their out-of-fold margins."""
    examples.sort(key=lambda example: example.label)
    labels = np.array([example.label for example in examples], int)
    num_negative, num_positive = np.bincount(labels, minlength=2)
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    if min(num_negative, num_positive) < _NUM_FOLDS:
        return weights, float(np.log((num_positive + 1) / (num_negative + 1)))
    margins = np.zeros(len(examples))
    for fold in range(_NUM_FOLDS):
        fold_weights, fold_bias = learner(
            [row for i, row in enumerate(examples) if i % _NUM_FOLDS != fold]
        )
        held_out = examples[fold::_NUM_FOLDS]
        margins[fold::_NUM_FOLDS] = [
            fold_weights[row.features] @ row.values + fold_bias for row in held_out
        ]
        weights = weights + fold_weights / _NUM_FOLDS
        bias = bias + fold_bias / _NUM_FOLDS
    slope, intercept = fit_platt_scaling(margins, labels)
    return slope * weights, slope * bias + intercept


def _build_examples(sample: pa.Table, featurise: Featuriser) -> list[Example]:
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_pylist()
    examples = []
    for batch in slices(texts):
        feature_groups = featurise(texts[batch])
        features = zip(*(group.features.rows() for group in feature_groups))
        values = zip(
            *(
                group.features.with_values(group.values).rows()
                for group in feature_groups
            )
        )
        examples += map(
            Example,
            map(np.concatenate, features),
            map(np.concatenate, values),
            labels[batch],
        )
    return examples
