"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazeline.llm import bpe
from hazeline.llm.bpe import Codec, decode_ids, encode_texts
from hazeline.llm.bulk_bpe import BulkCodec
from hazeline.llm.queries import token_digests

EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "İ",
    "ΑΣ",
    "e\u0301",
    "\x1c",
    "\xa0",
    "\0",
]
TEXT_FRAGMENTS = st.sampled_from(
    [*EDGE_CASE_STRINGS, " ", "\r\n", "aa", "the", "ß", "42", "!!"]
) | st.text(max_size=4)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6)


@pytest.fixture(
    scope="module",
    params=[
        (Codec, "word_bpe_49k"),
        (BulkCodec, "word_bpe_49k"),
        (BulkCodec, "byte_bpe_50k"),
    ],
)
def agrees(request, vocabulary):
    codec_cls, tokenizer_name = request.param
    tokenizer_json = (
        Path(vocabulary).with_stem(tokenizer_name).read_text(encoding="utf-8")
    )
    codec = codec_cls(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids = codec.encode(pa.array(texts, pa.string()))
        assert [row.tolist() for row in ids.rows()] == expected
        assert codec.decode(ids).tolist() == [
            tokenizer.decode(row, False) for row in expected
        ]

    return assert_matches_reference


@settings(deadline=None, max_examples=150)
@given(texts=TEXTS)
def test_matches_reference_on_arbitrary_text(agrees, texts):
    agrees(texts)


def test_matches_reference_on_latin_characters(agrees):
    agrees(
        [
            f"A{chr(codepoint)}b {chr(codepoint) * 2}1 ?{chr(codepoint)}"
            for codepoint in range(0x250)
        ]
    )


def test_matches_reference_on_long_words_and_tied_merges(agrees):
    agrees(["a" * n for n in range(1, 40)] + ["ab" * 20_000, "-" * 9_999])


def test_full_cache_does_not_affect_output(agrees, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_IDS", 4)
    for _ in range(2):
        agrees(["one two three four five", "six one"])


def test_edge_case_rows_round_trip(table, vocabulary):
    byte_bpe_path = str(Path(vocabulary).with_stem("byte_bpe_50k"))
    rows = [
        (None, "No id"),
        (1, None),
        (2, ""),
        *2 * [(3, " Twice\n😀")],
        (4, "é long " * 20_000),
    ]
    docs_df = table(
        "doc_id bigint, text string, ids string", [(*row, "x") for row in rows]
    )
    decoded = decode_ids(encode_texts(docs_df, byte_bpe_path), byte_bpe_path).collect()
    assert decoded == [(doc_id, text or "") for doc_id, text in rows]


def test_handles_null_ids_unknown_ids_and_empty_input(table, documents, vocabulary):
    ids_df = table(
        "doc_id int, ids array<int>", [(1, None), (2, [0, None, -3, 10**6, 1])]
    )
    assert decode_ids(ids_df, vocabulary).collect() == [(1, ""), (2, '! "')]
    assert encode_texts(documents([]), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer_config(vocabulary):
    tokenizer_config = json.loads(Path(vocabulary).read_text(encoding="utf-8"))
    tokenizer_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Codec(json.dumps(tokenizer_config))


def test_token_digests_match_reference_for_every_document(
    spark, corpus_dir, corpus_sql, vocabulary
):
    tokenizer = Tokenizer.from_file(vocabulary)

    def compute_digests(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        compute_digests(*row)
        for row in corpus_sql("SELECT doc_id, text FROM documents")
    ]
    assert sorted(token_digests(spark, corpus_dir).collect()) == sorted(expected)
