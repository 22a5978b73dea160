"""Tests that topic fitting uses all pages under any partitioning, without shuffling them."""

from itertools import product

import numpy as np

from tallyforge.models.allocation import TOPIC_CONCENTRATION, fit_topics
from tallyforge.plans.articles import topics
from tests.support import make_table_df
from tests.task_log import task_usage


def make_bag_of_words_df(spark, counts):
    rows = [(np.flatnonzero(doc).tolist(), doc[doc > 0].tolist()) for doc in counts]
    return spark.createDataFrame(rows, "indices array<int>, values array<double>")


def test_iteration_shuffles_at_most_one_row_per_task_and_bucket(spark, tmp_path):
    vocabulary = ["".join(letters) for letters in product("bcd", repeat=5)]
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(vocabulary, 40)) for _ in range(200)]
    rows = [
        {"page_id": page_id, "revision": {"text": text}}
        for page_id, text in enumerate(texts)
    ]
    pages_df = make_table_df(spark, "article_pages", rows)
    shuffled_row_counts = []
    for iterations in (1, 3):
        with task_usage(spark, tmp_path) as usage:
            topics.compute_topic_distributions(
                pages_df, iterations=iterations, buckets=64
            )
        shuffled_row_counts.append(usage.shuffled_rows)
    assert 0 < shuffled_row_counts[1] - shuffled_row_counts[0] <= 2 * 64


def test_fit_uses_all_term_counts_regardless_of_partitioning(spark):
    counts = np.random.default_rng(1).poisson(1, (100, 30)).astype(float)
    bow_df = make_bag_of_words_df(spark, counts)
    totals = counts.sum(axis=0) + TOPIC_CONCENTRATION - 1
    np.testing.assert_allclose(
        fit_topics(bow_df, 30, 1, 1, 0)[:, 0], totals / totals.sum()
    )
    serial_fit, parallel_fit = (
        fit_topics(bow_df.repartition(n), 30, 3, 2, 0) for n in (1, 5)
    )
    np.testing.assert_allclose(serial_fit, parallel_fit)
