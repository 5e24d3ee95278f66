"""Test that BPE token ids match tiktoken on the full text and decode to the original bytes."""

import os
from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfscope.llm import bpe, stages
from tests.llm.corpora import EDGE_CASE_DOCS, documents
from tests.support import assert_same_rows, create_df, collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \t\r\n\u00a0\u3000\x1c\x85",
    *"a'sé漢。、1٣.-😀",
    "'ll",
    "  ",
    "\u0301",
]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], stages.RANK_FILE)


def build_reference_encoding(rank_file, pattern=bpe.SPLIT_PATTERN):
    ranks = bpe.read_ranks(rank_file)
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), st.integers(1, 4))
def test_chunking_preserves_pretokenization(text, chunk_chars):
    chunks = bpe.split_at_safe_boundaries(text, chunk_chars)
    pieces = [
        piece for chunk in chunks for piece in regex.findall(bpe.SPLIT_PATTERN, chunk)
    ]
    assert pieces == regex.findall(bpe.SPLIT_PATTERN, text)


def test_tokens_and_digests_match_reference_for_edge_cases(spark, rank_file):
    reference_encoding = build_reference_encoding(rank_file)

    def build_expected_row(doc_id, text, _):
        token_ids = reference_encoding.encode_ordinary(text or "")
        hash_inputs = " ".join(map(str, token_ids)), text or ""
        return (
            doc_id,
            len(token_ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            token_ids,
        )

    tokens_df = stages.tokenize(spark, documents(spark, EDGE_CASE_DOCS), "unused")
    assert_same_rows(
        tokens_df.collect(), [build_expected_row(*row) for row in EDGE_CASE_DOCS]
    )


def test_long_character_runs_match_per_piece_encoding(spark, rank_file):
    texts = [
        "a" * 200_000,
        "x" + " " * 1_200_000 + "y",
        "\n" * 3001,
        "a\n" + "\n" * 2000 + " b ",
    ]
    encode_piece = build_reference_encoding(rank_file, "(?s).+").encode_ordinary
    docs_df = documents(spark, enumerate(texts))
    token_ids_col = bpe.BytePairCodec(spark, rank_file, chunk_chars=10).encode(
        docs_df.text
    )
    for text, (_, actual) in zip(
        texts, collect_sorted_rows(docs_df.select("doc_id", token_ids_col)), strict=True
    ):
        pieces = regex.findall(bpe.SPLIT_PATTERN, text)
        assert actual == [token for piece in pieces for token in encode_piece(piece)]


def test_decode_returns_raw_bytes_or_null(spark, rank_file):
    emoji_ids = build_reference_encoding(rank_file).encode_ordinary("😀")
    id_lists = [emoji_ids, emoji_ids[:1], [], None, [1, None], [-1], [50256], [2**40]]
    tokens_df = create_df(spark, "n int, ids array<bigint>", enumerate(id_lists))
    decoded_df = tokens_df.select(
        "n", bpe.BytePairCodec(spark, rank_file).decode(col("ids"))
    )
    expected = ["😀".encode(), b"\xf0\x9f\x98", b"", *[None] * 5]
    assert collect_sorted_rows(decoded_df) == list(enumerate(expected))
