"""Encoding against an independent encoder with the same ranks, and exact round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tickbars.llm import bpe, token_counts

ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "it's we'll  I'M", "naïve café 😀😀 ok", "x\n\n y\t\tz \n", "\x1c a\x1fb", "中文 字符",
    "12345 67,89", " nbsp  em", "#### $$$ ***", "<|endoftext|>", "ab" * 5000, "á é",
]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def expected(tokens):
    ranks = {token: i for i, token in enumerate(tokens)}
    return tiktoken.Encoding("expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(tokens):
    return bpe.Encoder(bpe.PerfectHash(tokens), remembered=50)


def test_hash_is_perfect_and_minimal(tokens, encoder):
    assert [encoder.whole.get(token) for token in tokens] == list(range(len(tokens)))
    assert len(encoder.whole.ids) == len(tokens) and encoder.whole.get(b"no such token at all") == -1


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n'stelr12é")), max_size=60))
def test_any_text_encodes_as_expected(encoder, expected, text):
    packed = encoder.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == expected.encode_ordinary(text)
    assert encoder.decode(packed).decode() == text


def test_documents_round_trip_with_clashing_columns(spark, expected):
    docs = spark.createDataFrame([(i, text, "kept", 7) for i, text in enumerate(ODD)], "doc_id long, text string, Lang string, N_TOKENS int")
    encoded = bpe.encode_documents(docs)
    assert encoded.columns == ["doc_id", "text", "Lang", "token_ids", "n_tokens"]
    rows = bpe.decode_documents(encoded).collect()
    digests = {row.doc_id: row for row in bpe.digest_documents(docs).collect()}
    for row in rows:
        text = ODD[row.doc_id] or ""
        assert row.token_ids == expected.encode_ordinary(text) and row.n_tokens == len(row.token_ids)
        assert bytes(row.decoded).decode() == text and row.Lang == "kept"
        assert digests[row.doc_id].ids_sha256 == hashlib.sha256(np.array(row.token_ids, "<u4").tobytes()).hexdigest()
        assert digests[row.doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.encode_documents(docs.limit(0)).count() == 0


def test_totals_for_every_limit(spark, expected):
    texts = [*ODD, *ODD[:5], "word " * 700]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    lengths = np.array([len(expected.encode_ordinary(text or "")) for text in texts])
    rows = token_counts.totals_by_limit(token_counts.length_histogram(docs)).collect()
    assert sorted(row.context_limit for row in rows) == sorted(set(lengths))
    for row in rows:
        assert row.tokens_kept == np.minimum(lengths, row.context_limit).sum()
        assert row.tokens_kept + row.tokens_lost == lengths.sum()
        assert row.docs_over == (lengths > row.context_limit).sum() and row.n_docs == (lengths == row.context_limit).sum()
        assert row.share_within == pytest.approx((lengths <= row.context_limit).mean())
