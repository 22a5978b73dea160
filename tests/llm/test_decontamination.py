"""Tests comparing Wu-Manber search with a brute-force sliding-window search."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from tallyforge.llm import queries, sql
from tallyforge.llm.decontamination import find_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, write_corpus
from tests.support import assert_same_rows, get_executed_plan, run_sql


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text, items, width):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(width, len(item))
        windows = {
            item[start : start + size] for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize(("width", "part_bytes"), [(10, 10**6), (6, 400), (1, 10**6)])
def test_overlapping_and_short_windows_match_brute_force_across_chunk_sizes(
    spark, width, part_bytes
):
    rng = random.Random(width)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "B", "b,"], k=n_words))

    items = [(i % 25, make_text(rng.randint(5, 25))) for i in range(30)]
    items += [(None, "one two"), (40, None), (41, "?!"), (42, "Three"), (42, "Three")]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_text(rng.randint(1, 40)) for _ in range(150)),
        make_text(3000),
    ]
    docs = documents(spark, [(None, text) for text in texts]).withColumns(
        {"n_words": lit("x"), "row": lit("y")}
    )
    result = find_contamination(
        docs,
        make_benchmark_df(spark, items),
        window_words=width,
        max_benchmark_bytes=part_bytes,
    )
    assert_same_rows(
        result.select(
            "text", "row", "n_words", "hit_words", "item_ids", "contaminated"
        ),
        [(text, "y", *brute_force_contamination(text, items, width)) for text in texts],
    )


def test_finds_passage_at_end_of_long_text_without_shuffle(spark):
    passage = " ".join(f"w{i}" for i in range(10))
    docs = documents(
        spark, [f"{prose(1, 600_000)} {passage}", passage[:14], passage[15:]]
    )
    result = find_contamination(docs, make_benchmark_df(spark, [(1, passage)])).select(
        "hit_words"
    )
    assert_same_rows(result, [(list(range(600_000, 600_010)),), ([],), ([],)])
    assert "Exchange" not in get_executed_plan(result)
    assert (
        find_contamination(docs, make_benchmark_df(spark, []))
        .filter("contaminated")
        .count()
        == 0
    )


def test_benchmark_overlap_matches_sql(spark, sample_dir, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path,
        documents=enumerate(EDGE_CASE_TEXTS),
        benchmark=enumerate(EDGE_CASE_TEXTS, 5),
    )
    for data_dir in (sample_dir, edge_case_dir):
        expected = run_sql(sql.BENCHMARK_OVERLAP_SQL, data_dir)
        assert any(row["contaminated"] for row in expected)
        assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)
