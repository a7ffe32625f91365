"""Tests for the grouped prefix-filter join, using all-pairs Jaccard similarity as the reference."""

import random
import re
from collections import Counter

import pytest

from hazeline.llm import jaccard
from hazeline.llm.jaccard import keep_one_per_class, cluster_near_duplicates
from hazeline.llm.queries import near_duplicate_classes, load_sql_definition
from hazeline.llm.shingles import build_shingle_sets

DOCS_SCHEMA = "doc_id bigint, text string"


def brute_force_similar_pairs(rows, width=5, min_percent=75):
    def get_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in rows]
    neighbours = [
        {
            m
            for m, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= min_percent * len(a | b)
        }
        - {n}
        for n, a in enumerate(shingle_sets)
    ]
    expected = []
    for n, (doc_id, _) in enumerate(rows):
        component = [n]
        for node in component:
            component.extend(neighbours[node].difference(component))
        min_doc_id = min(
            (rows[m][0] for m in component if rows[m][0] is not None), default=None
        )
        expected.append((doc_id, len(shingle_sets[n]), min_doc_id, len(neighbours[n])))
    return Counter(expected)


def numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def generate_near_duplicates(seed, count, vocab_size):
    """Generate documents, mostly by editing earlier ones, to cover the full range of similarities."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [f"w{rng.randrange(vocab_size)}" for _ in range(rng.randint(1, 90))]
        if texts and rng.random() < 0.9:
            replacement = words[: rng.randint(0, 2)]
            words = rng.choice(texts).split()
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 2)] = replacement
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(count), count), texts))


EDGE_CASE_ROWS = [
    *[(1, None), (2, None), (3, ""), (4, " \n"), (5, "Two  Words"), (6, "two\twords")],
    *[(7, "É"), (8, "é"), (9, "a\xa0b"), (10, "a b")],
    *[(11, "x " * 9), (12, "x " * 5), (13, "x " * 4)],
    *[
        (None, "only this"),
        (None, "named twin"),
        (14, "named twin"),
        *3 * [(15, "thrice")],
    ],
    *[(15, "same id"), (16, numbered_words(0, 7)), (17, numbered_words(0, 8))],
    *[(18, numbered_words(100, 178)), (19, numbered_words(100, 204))],
    *[(20, numbered_words(1000, 101_000)), (21, numbered_words(2000, 102_000))],
    *[(60 - n, numbered_words(500 + 3 * n, 530 + 3 * n)) for n in range(30)],
]


@pytest.mark.parametrize(
    ("width", "min_percent", "vocabulary", "tile"),
    [(5, 75, 5000, 4000), (2, 50, 12, 9000)],
)
def test_clusters_and_link_counts_match_brute_force(
    table, width, min_percent, vocabulary, tile
):
    rows = generate_near_duplicates(width, 400, vocabulary)
    actual = cluster_near_duplicates(
        table(DOCS_SCHEMA, rows), width, min_percent, tile
    ).collect()
    assert Counter(actual) == brute_force_similar_pairs(rows, width, min_percent)


def test_handles_edge_cases_exact_threshold_and_transitive_chain(table):
    docs_df = table(
        f"{DOCS_SCHEMA}, address string, size string",
        [(*row, "x", "x") for row in EDGE_CASE_ROWS],
    )
    actual = Counter(cluster_near_duplicates(docs_df).collect())
    assert actual == brute_force_similar_pairs(EDGE_CASE_ROWS)
    assert {(17, 4, 16, 1), (19, 100, 19, 0), (60, 26, 31, 1)} <= set(actual)


def test_deduplication_keeps_one_unmodified_row_per_cluster(table):
    rows = [
        *EDGE_CASE_ROWS,
        *[(1000 + n, text) for n, text in generate_near_duplicates(7, 300, 5000)],
    ]
    docs_df = table(
        f"{DOCS_SCHEMA}, leads string, row string",
        [(*row, "mine", "too") for row in rows],
    )
    deduplicated = keep_one_per_class(docs_df, tile_shingles=3000).collect()
    representative_ids = [
        row[0] for row in brute_force_similar_pairs(rows) if row[0] == row[2]
    ]
    assert Counter(row.doc_id for row in deduplicated) == Counter(representative_ids)
    assert set(deduplicated) <= {(*row, "mine", "too") for row in rows}


def test_templated_texts_are_grouped_for_verification(documents):
    texts = [f"{numbered_words(0, 40)} serial{n}" for n in range(500)]
    shingle_sets_df = build_shingle_sets(
        documents([*texts, numbered_words(50, 90)]), 5, 75, block_bytes=5000
    )
    assert sorted(
        row["count"] for row in shingle_sets_df.groupBy("member").count().collect()
    ) == [1, 500]
    assert shingle_sets_df.where("member IS NULL").count() == 1


def test_large_near_duplicate_cluster_skips_pairwise_verification(
    documents, monkeypatch
):
    original_verify = jaccard._verified
    verified_dfs = []
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda *args: verified_dfs.append(original_verify(*args)) or verified_dfs[0],
    )
    rng = random.Random(0)
    words = numbered_words(0, 400).split()
    drop_positions = rng.sample(
        [(a, b) for a in range(200) for b in range(200, 400)], 3000
    )
    texts = [
        " ".join(words[:a] + words[a + 1 : b] + words[b + 1 :])
        for a, b in drop_positions
    ]
    clusters_df = cluster_near_duplicates(documents([" ".join(words), *texts]))
    assert Counter(row[2:] for row in clusters_df.collect()) == {(0, 3000): 3001}
    assert verified_dfs[0].isEmpty()


def test_empty_input_returns_no_rows(documents):
    assert cluster_near_duplicates(documents([])).collect() == []


def test_near_duplicate_classes_match_reference_sql(spark, corpus_dir, corpus_sql):
    expected = corpus_sql(load_sql_definition("near_duplicate_classes"))
    assert sorted(near_duplicate_classes(spark, corpus_dir).collect()) == sorted(
        expected
    )
    assert any(n_links for *_, n_links in expected)
