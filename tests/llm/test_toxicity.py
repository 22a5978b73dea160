"""Tests for the toxicity classifier. The insults are synthetic."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyforge.llm import queries, toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_rows, write_corpus
from tests.support import assert_same_rows, collect_records


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


def test_log_count_ratios_count_each_ngram_once_per_text(spark):
    ratios = toxicity.log_count_ratios(
        make_examples_df(spark, [("A", 1), ("a", 1), ("b" * 40, 0)]), 1
    )
    n_toxic_ngrams = 1
    n_clean_ngrams = 9
    prior = 1 / 11
    expected = [math.log(prior / (1 / 9 + prior))] * n_clean_ngrams + [
        math.log((1 + prior) / prior)
    ] * n_toxic_ngrams
    assert np.sort(ratios[ratios != 0]) == pytest.approx(expected)


@pytest.mark.parametrize("stretch", [1, 7, 10**6])
def test_features_are_capped_ngram_counts_for_any_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(toxicity, "_STRETCH", stretch)
    texts = ["abababababab", "", "é", "no way"]
    buckets, offsets = toxicity._extract_ngram_buckets(
        pa.array(texts), np.ones(2**20, bool), 4
    )
    for text, text_buckets in zip(texts, np.split(buckets, offsets[1:-1]), strict=True):
        ngrams = [
            f" {text} "[i : i + n] for n in (3, 4, 5) for i in range(len(text) + 3 - n)
        ]
        expected = [min(count, 4) for count in Counter(ngrams).values()]
        assert sorted(Counter(text_buckets).values()) == sorted(expected)


def test_detects_insult_at_any_position_and_scores_edge_case_rows(spark):
    rows = [
        (f"{prose(n, 30)} {'grubwit' * (n % 5 == 0)} {prose(-n, 30)}", int(n % 5 == 0))
        for n in range(300)
    ]
    model = toxicity.ToxicityModel.fit(make_examples_df(spark, [*rows, (None, 0)]))
    toxic = ["GRUBWIT!", "GRUBWIT!", prose(999, 200_000) + " you grubwits"]
    clean = [*EDGE_CASE_TEXTS, prose(999, 200_000), "gr", "ub", "wi"]
    docs = documents(spark, [(None, text) for text in toxic + clean])
    scored = model.score(docs.withColumn("score", lit("x"))).collect()
    assert [row.predicted for row in scored] == [1] * len(toxic) + [0] * len(clean)
    assert scored[0].score == scored[1].score
    assert (
        scored[3].score
        == scored[4].score
        == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.25), ([("ka", 0), ("lo", 0)], 0.125)]
)
def test_score_is_constant_when_a_label_class_is_missing(spark, rows, score):
    scored = toxicity.ToxicityModel.fit(make_examples_df(spark, rows)).score(
        documents(spark, ["ka", None])
    )
    assert_same_rows(scored.select("score", "predicted"), [(score, 0)] * 2)


def test_drops_invalid_and_duplicate_labels(spark):
    labels = [(0, 1), (0, 1), (1, None), (None, 1), (2, 7), (9, 0)]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    docs = documents(spark, ["a", "b", "c"]).withColumn("toxic", lit(0))
    assert_same_rows(toxicity.build_training_examples(docs, labels), [("a", 1)])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(key).encode()) % 4 == 2 for key in range(200)]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (key, prose(key) + " grubwit" * flag) for key, flag in enumerate(held_out)
        ],
        labels=[(key, 1, int(flag)) for key, flag in enumerate(held_out)],
    )
    result = queries.toxicity_scores(spark, data_dir).drop("score")
    assert_same_rows(result, [(key, flag, 0) for key, flag in enumerate(held_out)])


@pytest.mark.parametrize(
    ("folder", "least_f1"), [("sample_dir", 0.8), ("large_sample_dir", 0.95)]
)
def test_meets_minimum_f1_on_held_out_sample_documents(
    spark, request, folder, least_f1
):
    folder = request.getfixturevalue(folder)
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(folder, "labels")}
    result = collect_records(queries.toxicity_scores(spark, folder).filter("held_out"))
    pairs = [
        (row["predicted"], labels[row["doc_id"]])
        for row in result
        if row["doc_id"] in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= least_f1
