"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import re

import pytest

import corpus_pipeline
from hazeline.llm.queries import quality_verdicts

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def small_corpus(sample_data):
    return str(sample_data / "sf0.001")


def test_pipeline_end_to_end(spark, corpus_dir, corpus_sql, tmp_path):
    packed = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == re.findall(r"(\w+) ", DOCUMENTS_SCHEMA) for df in stage_dfs
    )
    rule_filtered, classified, deduplicated, redacted = (
        {r.doc_id: r for r in df.collect()} for df in stage_dfs
    )

    assert set(rule_filtered) == {
        r.doc_id for r in quality_verdicts(spark, corpus_dir).collect() if r.kept
    }
    high_quality_ids = {
        doc_id
        for (doc_id,) in corpus_sql("SELECT doc_id FROM labels WHERE quality = 1")
    } & set(rule_filtered)
    assert set(classified) <= set(rule_filtered) and len(
        high_quality_ids - set(classified)
    ) <= 0.01 * len(high_quality_ids)
    assert set(deduplicated) < set(classified)
    assert len({row.text for row in deduplicated.values()}) == len(deduplicated)

    ids_with_secrets = {
        doc_id
        for doc_id, row in deduplicated.items()
        if re.search("[0-9a-f]{32}", row.text)
    }
    assert ids_with_secrets and set(redacted) == set(deduplicated)
    assert all("[REDACTED]" in redacted[doc_id].text for doc_id in ids_with_secrets)
    assert not any(re.search("[0-9a-f]{32}", row.text) for row in redacted.values())
    assert all(
        row == deduplicated[doc_id] or "[REDACTED]" in row.text
        for doc_id, row in redacted.items()
    )
    assert all(row.n_chars == len(row.text) for row in redacted.values())
    assert {row.doc_id for row in packed} == set(redacted)


@pytest.mark.parametrize("place", range(5))
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, table, small_corpus, place
):
    rows = [
        (None,) * 5,
        (1, "", None, None, None),
        *2 * [(2, "word " * 50_000, "en", "s", 3)],
    ]
    docs_df = table(
        f"{DOCUMENTS_SCHEMA}, row string, length string",
        [(*row, "x", "y") for row in rows],
    )
    run_stage = corpus_pipeline.STAGES[place][1]
    result_df = run_stage(spark, docs_df, small_corpus)
    assert {row.doc_id for row in result_df.collect()} <= {None, 1, 2}
    assert place == 4 or result_df.dtypes == docs_df.dtypes
    assert run_stage(spark, docs_df.limit(0), small_corpus).collect() == []
