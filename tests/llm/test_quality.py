"""Test the quality rules against a Python reference and both models against held-out labels."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import corpus, linear, queries
from hazeline.llm.linear import (
    Example,
    SampleLimits,
    sample_labelled_docs,
    fit_platt_scaling,
    sigmoid,
)
from hazeline.llm.nbsvm import (
    classify,
    dual_coordinate_descent,
    fit_nbsvm,
    filter_predicted_positive,
    log_count_ratios,
)
from hazeline.llm.quality_rules import (
    assess_quality,
    fit_quality_model,
    filter_by_quality,
    compute_text_statistics,
)

LABELS_SCHEMA = "doc_id bigint, label int"
TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "a b a b ",
    "\n",
    "\r\n",
    "\v",
    "é",
    "\xa0",
    "😀#",
    "|",
    "Ā",
    " ",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=5,
)


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


def prose(seed, num_words=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshr", k=4)) for _ in range(num_words))


def generate_corrupted_text(seed):
    """Generate uppercase, symbol-heavy text to use as a low-quality example."""
    return prose(seed).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def training(table, documents):
    texts = [prose(n) if n % 2 else generate_corrupted_text(n) for n in range(60)]
    return documents(texts), table(LABELS_SCHEMA, [(n, n % 2) for n in range(60)])


@pytest.fixture(scope="module")
def odd_docs(table):
    rows = [
        (None, prose(100)),
        *2 * [(1, prose(101))],
        (2, prose(102, 300_000)),
        (3, generate_corrupted_text(103)),
    ]
    rows += [(4, None), (5, "")]
    schema = "doc_id bigint, text string, score string, kept string, row string"
    return table(schema, [(*row, "old", "old", "mine") for row in rows])


@settings(deadline=None)
@given(TEXTS)
def test_text_statistics_match_python_reference(texts):
    actual = zip(
        *compute_text_statistics(pa.array(["padding", *texts], pa.string())[1:])
    )
    assert list(actual) == list(map(plain_statistics, texts))


def test_base_rules_at_threshold_boundaries(documents, training):
    repeated = f"{prose(1, 15)} x {prose(1, 15)}"
    texts = [
        prose(0, 19),
        prose(0, 20),
        f"{repeated} {prose(2, 68)}",
        f"{repeated} {prose(2, 69)}",
    ]
    rows = assess_quality(documents(texts), fit_quality_model(*training)).collect()
    assert [(row.base_failed, row.kept) for row in rows] == 2 * [
        (True, False),
        (False, True),
    ]


def test_quality_rules_handle_edge_case_rows(training, odd_docs):
    model = fit_quality_model(*training)
    rows = assess_quality(odd_docs, model).drop("text").collect()
    assert [row.kept for row in rows] == 4 * [True] + 3 * [False]
    assert [row.base_failed for row in rows] == 5 * [False] + 2 * [True]
    assert {row.row for row in rows} == {"mine"}
    assert filter_by_quality(odd_docs, model).collect() == odd_docs.collect()[:4]
    assert assess_quality(odd_docs.limit(0), model).collect() == []


def test_classifier_handles_edge_case_rows(training, odd_docs):
    model = fit_nbsvm(*training)
    rows = classify(odd_docs, model).drop("text").collect()
    assert [row.predicted for row in rows[:5]] == [1, 1, 1, 1, 0]
    assert 0 <= rows[5].score == rows[6].score <= 1
    positive_docs = [doc for doc, row in zip(odd_docs.collect(), rows) if row.predicted]
    assert filter_predicted_positive(odd_docs, model).collect() == positive_docs
    assert classify(odd_docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "prior"), [([], 0.5), ([(0, 1), (1, 1), (2, 1)], 0.8)]
)
def test_classifier_falls_back_to_prior_with_too_few_labels(
    table, documents, labels, prior
):
    model = fit_nbsvm(documents(["a", None, ""]), table(LABELS_SCHEMA, labels))
    assert model.probabilities(pa.array(["a", "b", ""])) == pytest.approx(3 * [prior])


def test_sampling_skips_invalid_or_conflicting_labels_and_respects_limits(table):
    docs_df = table(
        "doc_id bigint, text string", 2 * [(n, f"text {n:05}") for n in range(50)]
    )
    invalid_labels = [(0, 1), (1, None), (2, 7), (None, 1), (0, 0)]
    labels_df = table(
        LABELS_SCHEMA, invalid_labels + 2 * [(n, 1) for n in range(3, 60)]
    )
    limits = SampleLimits(100, 10_000), SampleLimits(20, 10_000), SampleLimits(100, 95)
    assert [
        sample_labelled_docs(docs_df, labels_df, limit).count() for limit in limits
    ] == [47, 20, 9]


def test_sharded_training_produces_one_model(training, monkeypatch):
    monkeypatch.setattr(linear, "_SHARD_BYTES", 6000)
    clean_score, corrupted_score = fit_nbsvm(*training).probabilities(
        pa.array([prose(100), generate_corrupted_text(101)])
    )
    assert clean_score > 0.8 and corrupted_score < 0.2


def test_log_count_ratios_match_worked_example():
    rows = [([0, 1], 1), ([0], 1), ([1, 2], 0)]
    ratios = log_count_ratios(
        [Example(np.array(f), np.ones(len(f)), label) for f, label in rows]
    )
    assert np.exp(ratios[:4]) == pytest.approx(
        [(3 / 6) / (1 / 5), (2 / 6) / 0.4, (1 / 6) / 0.4, 1]
    )


@pytest.mark.parametrize(("cost", "weight"), [(10, 0.5), (0.1, 0.4)])
def test_coordinate_descent_finds_optimal_margin_for_cost(cost, weight):
    examples = [
        Example(np.array([0]), np.float32([x]), int(x > 0)) for x in (-5, -2, 2, 9)
    ]
    weights, bias = dual_coordinate_descent(
        examples, cost, tolerance=1e-6, max_epochs=2000
    )
    assert (weights[0], bias) == pytest.approx((weight, 0), abs=1e-3)


def test_platt_scaling_recovers_known_sigmoid():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < sigmoid(3 * margins - 1)).astype(int)
    assert fit_platt_scaling(margins, labels) == pytest.approx((3, -1), abs=0.1)


def test_training_labels_exclude_held_out_documents(spark, corpus_dir):
    training_labels = corpus.read_training_labels(spark, corpus_dir).collect()
    assert training_labels and all(
        zlib.crc32(str(row.doc_id).encode()) % 5 for row in training_labels
    )


def test_classifier_job_is_accurate_on_held_out_labels(spark, corpus_dir, corpus_sql):
    labels = dict(corpus_sql("SELECT doc_id, quality FROM labels"))
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    for label in (0, 1):
        recall = np.mean(
            [row.predicted == label for row in held_out if labels[row.doc_id] == label]
        )
        assert recall > 0.8
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out]) < 0.03


def test_rules_job_computes_exact_statistics_and_keeps_clean_documents(
    spark, corpus_dir, corpus_sql
):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus_dir).collect()
    }
    texts = dict(corpus_sql("SELECT doc_id, text FROM documents"))
    assert {doc_id: row[1:6] for doc_id, row in rows_by_id.items()} == {
        doc_id: plain_statistics(text) for doc_id, text in texts.items()
    }
    labels = corpus_sql("SELECT doc_id, quality FROM labels")
    held_out = [
        (rows_by_id[doc_id], label)
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert (
        np.mean([row.kept == label for row, label in held_out if not row.base_failed])
        > 0.97
    )
