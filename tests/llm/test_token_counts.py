"""Tests comparing prefix token counts with per-prefix encoding by the tokenizers library."""

import os
import random

import pytest
from pyspark.sql.functions import col, explode, lit, sequence
from tokenizers import Tokenizer

from tallyforge.llm import queries
from tallyforge.llm.inputs import load_word_tokenizer
from tallyforge.llm.token_counts import (
    WordTokenizer,
    count_tokens,
    tokens_in_prefix,
    truncate_to_budget,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_reference_tokenizer(spark, library):
    rng = random.Random(0)
    plain = [
        *"aeilnrstvAΣé漢'.!<|1 \n\u3000\U0001f600",
        "the",
        "ing",
        "'re",
        "'ll",
        "aaaa",
        "....",
    ]
    special = [
        "\u0301",
        "\u0323",
        "İ",
        "\u212a",
        "\u1112\u1161\u11ab",
        "\u0958",
        "<|endoftext|>",
    ]
    splittable_texts = ["".join(rng.choices(plain, k=30)) for _ in range(400)] + [
        prose(1, 60).replace(" ", "")
    ]
    mixed_texts = [
        "".join(rng.choices(plain + special, k=30)) for _ in range(400)
    ] + EDGE_CASE_TEXTS[1:-1]
    for row in count_tokens(
        documents(spark, splittable_texts + mixed_texts), load_word_tokenizer()
    ).collect():
        assert len(row.prefix_tokens) == len(row.text) + 1 and row.n_tokens == library(
            row.text
        )
        assert None not in row.prefix_tokens or row.text in mixed_texts
        for length, count in enumerate(row.prefix_tokens):
            assert count in (None, library(row.text[:length])), row.text[:length]


def test_truncation_returns_longest_prefix_within_budget(spark, library):
    texts = ["Unbelievable photography, they're saying.", prose(3, 12), ""]
    counts = count_tokens(documents(spark, texts), load_word_tokenizer())
    budgets = counts.withColumn("budget", explode(sequence(lit(0), lit(12))))
    result = budgets.select(
        "text",
        "budget",
        truncate_to_budget(col("budget")),
        tokens_in_prefix(col("budget")),
    )
    for text, budget, prefix, count in result.collect():
        assert prefix == max(
            text[:n] for n in range(len(text) + 1) if library(text[:n]) <= budget
        )
        assert count == library(text[:budget])


def test_prefix_count_is_null_inside_special_token_or_before_combining_mark(spark):
    counts = count_tokens(
        documents(spark, ["a<|endoftext|>", "e\u0301"]), load_word_tokenizer()
    )
    assert [row.prefix_tokens for row in counts.collect()] == [
        [0, 1, *[None] * 12, 2],
        [0, None, 1],
    ]


def test_counts_tokens_in_edge_case_rows(spark, library):
    texts = [*EDGE_CASE_TEXTS * 2, prose(1, 900_000), prose(2, 20_000).replace(" ", "")]
    docs = documents(spark, [(None, text) for text in texts]).withColumn(
        "n_tokens", lit("x")
    )
    counts = count_tokens(docs, load_word_tokenizer()).select("n_tokens")
    assert_same_rows(counts, [(library(text),) for text in texts], ordered=True)
    assert count_tokens(
        documents(spark, [None]), load_word_tokenizer()
    ).first().prefix_tokens == [0]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_sample_document_counts_match_reference_tokenizer(spark, sample_dir, library):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            count := library(row["text"]),
            count > 2048,
        )
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)
