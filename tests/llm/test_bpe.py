"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct
from dataclasses import replace
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tallyforge.llm import bpe, queries
from tallyforge.llm.inputs import load_byte_tokenizer, read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_rows
from tests.support import assert_same_rows, get_executed_plan


def build_reference_encoder(tokenizer):
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return load_byte_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return build_reference_encoder(tokenizer)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(
            st.characters(exclude_categories=["Cn", "Cs"]) | st.sampled_from(" \n'se")
        ),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode_texts(pa.array(texts))
    assert ids.to_pylist() == list(map(library, texts))
    assert tokenizer.decode_ids(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_tiktoken_with_ties_and_random_ranks(seed):
    rng = random.Random(seed)
    ngrams = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    tokens = [bytes([value]) for value in range(256)] + rng.sample(ngrams, 40)
    tokenizer = bpe.ByteTokenizer.of({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("aab", k=length)) for length in range(140)] + [
        "a" * 1024
    ]
    expected = list(map(build_reference_encoder(tokenizer), texts))
    assert tokenizer.encode_texts(pa.array(texts)).to_pylist() == expected
    assert [
        tokenizer.encode_texts(pa.array([text]))[0].as_py() for text in texts
    ] == expected


@pytest.mark.parametrize("words", [1, 7, 8, 30])
def test_long_words_match_tiktoken_across_batch_sizes(tokenizer, library, words):
    rng = random.Random(words)
    texts = [
        "".join(rng.choices("aeinst", k=rng.randrange(2100, 4000)))
        for _ in range(words)
    ]
    assert tokenizer.encode_texts(pa.array(texts)).to_pylist() == list(
        map(library, texts)
    )


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS * 2, prose(1, 900_000)]
    docs = documents(spark, [(None, text) for text in texts]).withColumn(
        "token_ids", lit("x")
    )
    encoded = bpe.encode(docs, tokenizer).select(
        "token_ids", "n_tokens", bpe.decode_tokens(tokenizer)
    )
    expected = [
        (ids := library(text or ""), len(ids), (text or "").encode()) for text in texts
    ]
    assert_same_rows(encoded, expected, ordered=True)


def test_verify_raises_when_pattern_skips_characters(spark, tokenizer):
    lossy_tokenizer = replace(tokenizer, pattern="[a-z]+")
    with pytest.raises(PythonException, match="does not come back"):
        bpe.encode(documents(spark, ["a b"]), lossy_tokenizer, verify=True).collect()


def test_decode_treats_null_list_as_empty_and_rejects_unknown_ids(tokenizer):
    empty_ids = pa.array([None, []], pa.list_(pa.int32()))
    assert tokenizer.decode_ids(empty_ids).to_pylist() == [b"", b""]
    for unknown_id in (None, -1, 10**6):
        with pytest.raises((ValueError, IndexError)):
            tokenizer.decode_ids(pa.array([[1, unknown_id]]))


def test_sample_documents_are_encoded_once_without_shuffle(
    spark, sample_dir, tokenizer, library
):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = library(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in payloads),
            )
        )
    result = queries.token_round_trip(spark, sample_dir)
    assert_same_rows(result, expected)
    assert get_executed_plan(result).count("over_slices(") == 1
    encoded = bpe.encode(read_corpus_table(spark, sample_dir, "documents"), tokenizer)
    assert "Exchange" not in get_executed_plan(
        encoded.select(bpe.decode_tokens(tokenizer))
    )
