"""Tests comparing SimHash with reference fingerprints and brute-force pairwise matching."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from xxhash import xxh64_intdigest

from tallyforge.llm import queries, simhash
from tallyforge.session import settings
from tests.llm.corpus import (
    LARGE_SCALE_CONFIG,
    EDGE_CASE_TEXTS,
    tokenize_on_whitespace,
    documents,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows


def plain_fingerprint(text):
    words = tokenize_on_whitespace(text)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(' '.join(words[i : i + 3]).encode(), 42):064b}"
        for i in starts
    ]
    bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        components.update(
            dict.fromkeys(merged := components[left] | components[right], merged)
        )
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def assert_groups_match_brute_force(spark, data_dir):
    hashes = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if hamming_distance(hashes[a], hashes[b]) <= 2
    ]
    component_ids = find_connected_components(hashes, edges)
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", component_ids[doc_id]) for doc_id in hashes
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    assert_groups_match_brute_force(spark, sample_dir)


def test_groups_edge_case_long_and_near_duplicate_texts(spark, tmp_path):
    near_duplicates = [f"{prose(1, 1500)} {prose(seed, 2)}" for seed in range(30)]
    assert {1, 2} <= {
        hamming_distance(*pair)
        for pair in combinations(map(plain_fingerprint, near_duplicates), 2)
    }
    texts = [*EDGE_CASE_TEXTS, *near_duplicates, *[prose(2)] * 20, prose(3, 150_000)]
    assert_groups_match_brute_force(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )


@pytest.mark.parametrize("max_distance", range(5))
def test_edges_yield_same_connected_components_as_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    bits = [-(2**63), *(1 << bit for bit in range(0, 63, 4))]
    hashes = {sum(rng.sample(bits, rng.randint(0, 9))) for _ in range(120)}
    df = spark.createDataFrame([(value,) for value in hashes] * 2, "fingerprint bigint")
    edges = simhash.find_near_duplicate_edges(df, max_distance).collect()
    all_edges = [
        pair
        for pair in combinations(hashes, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(0 < hamming_distance(*pair) <= max_distance for pair in edges)
    assert len(set(edges)) == len(edges)
    assert find_connected_components(hashes, edges) == find_connected_components(
        hashes, all_edges
    )


def test_handles_null_keys_duplicate_rows_and_conflicting_columns(spark):
    a, b, c = map(prose, range(3))
    rows = [(5, a), (5, a), (None, a), (None, b), (None, b), (5, c), (7, None), (6, "")]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["fingerprint", "row", "identity"], lit("x"))
    )
    groups = simhash.near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_same_rows(
        groups, [*[(5, 5)] * 3, (None, 5), *[(None, None)] * 2, (7, 6), (6, 6)]
    )
    expected = [(5, a), (None, b), (5, c), (6, "")]
    assert_same_rows(
        simhash.drop_near_duplicates(docs), [(*row, "x", "x", "x") for row in expected]
    )


def test_large_duplicate_group_is_distributed_across_partitions(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 99 = 1, id, 0) AS text"
    )
    with settings(spark, LARGE_SCALE_CONFIG):
        groups = simhash.near_duplicate_groups(docs).withColumn(
            "task", spark_partition_id()
        )
        rows_per_partition = Counter(
            row.task for row in groups.collect() if row.component_id == 0
        )
    assert rows_per_partition.total() == docs.filter("text = 0").count()
    assert max(rows_per_partition.values()) < 0.4 * rows_per_partition.total()
