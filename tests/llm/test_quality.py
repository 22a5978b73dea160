"""Tests for importance resampling: weights, sampling distribution and held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc, lit

from tallyforge.llm import quality
from tallyforge.llm.inputs import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_executed_plan


def test_weights_are_log_ratios_of_target_and_raw_feature_frequencies(spark):
    target = documents(spark, ["a"])
    raw = documents(spark, ["a", "b", "B"])
    model = quality.ImportanceModel.fit(target, raw, smoothing=1)
    docs = documents(spark, ["a", "b", "a b", "unseen", None, "b " * 256])
    weight_a = math.log(4 / 2)
    weight_b = math.log(1 / 3)
    expected = [
        2 * weight_a,
        2 * weight_b,
        2 * weight_a + weight_b,
        0,
        0,
        257 * weight_b / 2,
    ]
    assert [
        row[0] for row in docs.select(model.log_weight()).collect()
    ] == pytest.approx(expected)


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    model = quality.ImportanceModel(np.full(16, math.log(2)))
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', '') AS text"
    )
    rows = (
        quality.Resampling(docs, model).top(1000).orderBy(desc("gumbel_key")).collect()
    )
    assert [row.selected for row in rows] == [True] * 1000 + [False] * 39_000
    assert sum(row.text == "a" for row in rows[:1000]) == pytest.approx(800, abs=45)
    repartitioned = (
        quality.Resampling(docs.repartition(3), model).top(1000).filter("selected")
    )
    assert {row.doc_id for row in repartitioned.collect()} == {
        row.doc_id for row in rows[:1000]
    }


def test_selects_duplicate_rows_together_and_overwrites_conflicting_columns(spark):
    docs = documents(spark, [(None, prose(1, 300_000))] * 2 + [(1, None), (2, "")])
    resampling = quality.Resampling(
        docs.withColumn("selected", lit("x")), quality.ImportanceModel(np.ones(16))
    )
    for k, expected in (
        (0, [False] * 4),
        (1, [True, True, False, False]),
        (9, [True] * 4),
    ):
        assert [row.selected for row in resampling.top(k).collect()] == expected


@pytest.mark.parametrize("labels", [[], [(3, 1), (4, None), (None, 0)], [(3, 0)]])
def test_selects_all_documents_when_a_label_class_is_missing(spark, labels):
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    resampled = quality.resample_by_labels(documents(spark, EDGE_CASE_TEXTS), labels)
    assert [row.selected for row in resampled.collect()] == [True] * len(
        EDGE_CASE_TEXTS
    )


def test_separates_held_out_documents_by_quality_without_shuffle(
    spark, large_sample_dir
):
    docs, labels = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    resampled = quality.resample_by_labels(docs, labels.filter("doc_id % 4 != 0")).drop(
        "text"
    )
    held_out = resampled.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    selection_rates = dict(
        held_out.groupBy("quality").agg(avg(col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.99 and selection_rates[0] < 0.05
    assert "Exchange" not in get_executed_plan(resampled)
