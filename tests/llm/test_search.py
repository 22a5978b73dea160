"""Tests comparing top-k search with brute-force scoring of all pairs."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyforge.llm import queries, search, sql
from tests.llm.corpus import write_corpus
from tests.support import assert_same_rows, get_executed_plan, run_sql


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query_vec in query_rows:
        scores = [
            (sum(map(int.__mul__, query_vec, vec)), -key)
            for key, vec in candidates
            if key != query_id
        ]
        for rank, (score, key) in enumerate(sorted(scores, reverse=True)[:k], 1):
            yield query_id, rank, -key, score


def test_lower_bounds_tighten_with_resolution_and_never_exceed_distance():
    left, right = np.random.default_rng(0).integers(-99, 99, (2, 200, 32))
    diffs = [
        search.segment_statistics(left, n) - search.segment_statistics(right, n)
        for n in (16, 4, 2)
    ]
    distances = np.array(
        [np.square(diff).sum(axis=1) for diff in [*diffs, left - right]]
    )
    assert (np.diff(distances, axis=0) >= -1e-6).all() and (distances[0] > 0).all()


@pytest.mark.parametrize("largest", [1, 500, 10**7])
def test_blocked_search_with_pruning_matches_brute_force(spark, largest):
    rng = np.random.default_rng(largest)
    matrix = rng.integers(-largest, largest + 1, (900, 21))
    matrix[1::3] = matrix[1::3].cumsum(axis=1)
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    result = search.top_inner_products(
        vectors(spark, rows[::3] + rows[1::30]),
        vectors(spark, rows),
        block_components=6000,
    )
    assert_same_rows(result, list(brute_force_top_k(rows[::3] + rows[1::30], rows, 10)))
    assert "Join" not in get_executed_plan(result)


def test_pruning_skips_exact_scoring_for_most_smooth_vectors(monkeypatch):
    random_walks = np.random.default_rng(0).integers(-9, 10, (5000, 64)).cumsum(axis=1)
    rows = pa.table({"id": range(5000), "vector": list(random_walks)})
    monkeypatch.setattr(
        search, "_exact_scores", score_spy := Mock(wraps=search._exact_scores)
    )
    blocks = (
        search._VectorBlock(table, 64, search.SEGMENT_LENGTHS)
        for table in (rows[:50], rows)
    )
    assert len(search._search_top_k(*blocks, 10)) == 500
    assert (
        sum(len(call.args[-1]) for call in score_spy.call_args_list) < 0.03 * 50 * 5000
    )


def test_handles_invalid_rows_duplicate_ids_and_empty_candidates(spark):
    valid = [(1, [1, 2]), (2, []), (3, [-5]), (4, [1, 2, 3] * 7), (5, [2**31, 1])]
    invalid = [
        (None, [9]),
        (6, None),
        (7, [1, None]),
        (8, [2**32]),
        (1, [1, 2]),
        (1, [9, 9]),
    ]
    df = vectors(spark, valid + invalid).withColumns({"id": lit(0), "score": lit(0)})
    assert_same_rows(
        search.top_inner_products(df, df), list(brute_force_top_k(valid, valid, 10))
    )
    assert search.top_inner_products(df, df.limit(0)).count() == 0


def test_nearest_embeddings_matches_sql(spark, sample_dir, tmp_path):
    edge_cases = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [-0.0001, 0.5],
        [3.0, 1.0],
        [3.0, 1.0],
    ]
    edge_case_dir = write_corpus(
        tmp_path, embeddings=[(50 * n, vec) for n, vec in enumerate(edge_cases)]
    )
    for data_dir in (sample_dir, edge_case_dir):
        assert_same_rows(
            queries.nearest_embeddings(spark, data_dir),
            run_sql(sql.NEAREST_EMBEDDINGS_SQL, data_dir),
        )
