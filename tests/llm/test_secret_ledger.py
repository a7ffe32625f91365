"""Test the secret ledger against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from hazeline.llm.queries import secret_findings
from hazeline.llm.secret_ledger import (
    BASE_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
    update_ledger,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def base_findings(text, whole_match=False):
    findings = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@pytest.fixture
def ledger(tmp_path):
    return str(tmp_path / "ledger")


def test_findings_match_python_reference(documents, ledger):
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "é",
        "\n",
        "abcd",
        HEX,
        ACCESS,
    ]
    rng = random.Random(0)
    texts = [
        *[
            None,
            "",
            HEX[:-1],
            ACCESS[:15],
            "token: secret : abcdefghij",
            f'😀 token = "{HEX}"',
        ],
        f"pässword passwd={HEX} " * 20_000,
        *["".join(rng.choices(fragments, k=25)) for _ in range(200)],
    ]
    rows = sorted(
        find_secrets(documents(texts), ledger, BASE_RULES).drop("text").collect()
    )
    assert [list(map(tuple, row.findings)) for row in rows] == list(
        map(base_findings, texts)
    )
    assert rows[5].findings == [("assign", 11, 43), ("hex", 11, 43)]


def test_only_new_blobs_and_changed_rules_are_scanned(table, ledger):
    def run_incremental_scan(history, rules):
        revisions_df = table("path string, revision int, text string", history)
        return sorted(
            row.rule_version
            for row in update_ledger(revisions_df, ledger, rules).collect()
        )

    history = [
        ("a", 1, f"key {ACCESS}"),
        ("a", 2, "clean"),
        ("copy", 1, f"key {ACCESS}"),
    ]
    rule_versions = sorted(rule.version for rule in BASE_RULES)
    assert run_incremental_scan(history, BASE_RULES) == sorted(2 * rule_versions)
    assert run_incremental_scan([*history, ("renamed", 1, "clean")], BASE_RULES) == []
    history.append(("a", 3, "AKIA12345678"))
    assert run_incremental_scan(history, BASE_RULES) == rule_versions
    relaxed_rule = replace(BASE_RULES[1], min_length=12)
    assert run_incremental_scan(history, [BASE_RULES[0], relaxed_rule]) == 3 * [
        relaxed_rule.version
    ]

    revisions_df = table("path string, revision int, text string", history)
    for rules, leaks in (BASE_RULES, {("a", 1), ("copy", 1)}), (
        [relaxed_rule],
        {("a", 3)},
    ):
        flagged_rows = (
            find_secrets(revisions_df, ledger, rules)
            .where("size(findings) = 1")
            .collect()
        )
        assert {row[:2] for row in flagged_rows} == leaks | {("a", 1), ("copy", 1)}


def test_redaction_masks_each_secret_once_and_preserves_clean_text(documents, ledger):
    expected = {
        None: None,
        "": "",
        "a token of thanks": "a token of thanks",
        HEX: "#",
        f'😀 token = "{HEX}" é {ACCESS}{HEX}.': '😀 token = "#" é #.',
        f"-----BEGIN PRIVATE KEY-----\n{'Q' * 64}\n-----": "-----BEGIN PRIVATE KEY-----#-----",
        f"Bearer eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 16}!": "Bearer #!",
        "ftp://me:made-up@example.org:21/": "ftp://me:#@example.org:21/",
        f"é {ACCESS} " * 20_000: "é # " * 20_000,
    }
    redacted_df = redact_secrets(documents(expected), ledger, mask="#")
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected.values()
    )


def test_preserves_duplicate_rows_and_handles_column_name_collisions(table, ledger):
    schema = "doc_id bigint, text string, blob string, row string, findings string"
    df = table(schema, 3 * [(None, "x1 x22", "mine", "too", "old")])
    actual = find_secrets(df, ledger, [SecretRule("x", r"x(\d+)", 1, 2)]).collect()
    assert actual == 3 * [(None, "x1 x22", "mine", "too", [("x", 4, 6)])]


def test_empty_input_returns_no_rows(documents, ledger):
    assert find_secrets(documents([]), ledger).collect() == []


def test_job_hashes_base_findings_without_python_udfs(spark, corpus_dir, corpus_sql):
    def summarise_findings(doc_id, text):
        findings = base_findings(text, whole_match=True)
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind, *_ in SECRET_PATTERNS
        ]
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest()

    result_df = secret_findings(spark, corpus_dir)
    expected = sorted(
        summarise_findings(*row)
        for row in corpus_sql("SELECT doc_id, text FROM documents")
    )
    assert sorted(row[:5] for row in result_df.collect()) == expected
    assert any(row[1] for row in expected)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )


def test_job_starts_assignment_spans_at_keyword(spark, documents, tmp_path):
    expected = {
        f'😀 token = "{HEX}"': "assign:2:43,hex:11:43",
        "PASSWORD : 1234567": "",
        "my_ApiKey=12345678": "assign:3:18",
        "ftp://me:made-up@example.org/": "url_password:9:16",
    }
    documents(expected).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == list(expected.values())
    assert rows[2].base_sha256 == hashlib.sha256(b"assign:3:18").hexdigest()
