"""Tests for bounded sampling, order statistics and text slicing."""

import random

import pyarrow as pa

from tallyforge.llm.summaries import bounded_sample, kth_largest
from tallyforge.llm.texts import NON_WHITESPACE, slice_by_size, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, tokenize_on_whitespace


def test_sample_is_full_size_and_independent_of_partitioning_despite_duplicates(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, id, 0) AS value")
    sample = bounded_sample(df, 50).collect()
    assert len(set(sample)) == 50
    assert bounded_sample(df.repartition(5), 50).collect() == sample
    assert bounded_sample(df, 20_000).count() == 10_000


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    rng = random.Random(1)
    values = [rng.gauss(0, 1e-3) for _ in range(500)] + [0.0] * 300 + [-1e12, 1e9]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    for k in (1, 100, 400, len(values)):
        assert kth_largest(df, "value", k) == sorted(values)[-k]


def test_slices_cover_all_rows_and_isolate_large_rows():
    assert list(slice_by_size(pa.array([3, 3, 50, 50, 0]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(slice_by_size(pa.array([], pa.int32()), 10)) == []


def test_split_words_respects_text_boundaries():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words, offsets = split_words(pa.array(["skipped", *texts])[1:], NON_WHITESPACE)
    actual = pa.LargeListArray.from_arrays(offsets, words.cast(pa.large_string()))
    assert actual.to_pylist() == [tokenize_on_whitespace(text) for text in texts]
