"""Tests that n-gram counts are exact for any routing and per-receiver load stays bounded."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyforge.llm.ngram_counts import (
    FAN_OUT,
    Chunk,
    DataSplit,
    _build_shard_responses,
    _Hop,
    materialize_chunks,
    materialize_counts,
)


def extract_bigrams(text):
    words = ["<begin>", *text.split(), "<end>"]
    return list(zip(words, words[1:]))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["the"] * 20 + [f"w{n}" for n in range(40)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(90)]
    return [
        (key, text, rng.choice(list(DataSplit)).value) for key, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def chunks(spark, rows):
    docs = spark.createDataFrame(rows, "key bigint, text string, part int").coalesce(2)
    return materialize_chunks(docs, chunk_bytes=300)


@pytest.mark.parametrize("fan_out", [FAN_OUT, 3, 2])
def test_counts_are_exact_with_and_without_relays(rows, chunks, fan_out):
    train_counts, retained_counts = (
        Counter(
            gram
            for _, text, split in rows
            if split <= max_split
            for gram in extract_bigrams(text)
        )
        for max_split in (DataSplit.DELETED, DataSplit.RETAINED)
    )
    result = chunks.join(
        materialize_counts(chunks, 2, train_counts.total(), fan_out), "chunk"
    ).collect()

    assert sorted(key for row in result for key in row["keys"]) == list(
        range(len(rows))
    )
    assert sum(row.distinct for row in result) == len(train_counts)
    for row in result:
        chunk = Chunk(row.asDict())
        bigrams = [
            gram for key in row["keys"] for gram in extract_bigrams(rows[key][1])
        ]
        assert chunk.counts(2).tolist() == [train_counts[gram] for gram in bigrams]
        if row.part == DataSplit.DELETED:
            assert chunk.counts(2, retained=True).tolist() == [
                retained_counts[gram] for gram in bigrams
            ]


def test_shard_responses_are_independent_of_request_order():
    hop = _Hop.first(1, FAN_OUT)
    ngrams = np.array([5, 7], np.uint64)
    requests = [
        hop.requests(sender, DataSplit.RETAINED, ngrams, np.array([1, 2]))
        for sender in (4, 9)
    ]
    forward, reverse = (
        _build_shard_responses(pa.concat_tables(tables))
        for tables in (requests, requests[::-1])
    )
    assert forward.sort_by("sender") == reverse.sort_by("sender")


def test_request_count_is_bounded_by_fan_out_with_ten_million_shards():
    ngrams = np.unique(
        np.random.default_rng(1).integers(0, 2**64, 1_000_000, np.uint64)
    )
    hop = _Hop.first(10_000_000, FAN_OUT)
    assert (
        len(hop.requests(0, DataSplit.RETAINED, ngrams, np.ones(len(ngrams))))
        <= FAN_OUT
    )
    assert hop.following().lanes == 1


def test_hot_ngram_is_distributed_across_relays():
    hop = _Hop.first(400, 20)
    ngram = np.array([12345], np.uint64)
    requests = (
        hop.requests(task << 33, DataSplit.RETAINED, ngram, np.ones(1))
        for task in range(400)
    )
    receiver_loads = Counter(request["receiver"][0].as_py() for request in requests)
    assert max(receiver_loads.values()) <= 2 * 20
