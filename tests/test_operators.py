"""Tests for generic operators against in-memory reference implementations, including hot keys."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise
from statistics import fmean, stdev

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    sha1,
    timestamp_millis,
    when,
    zeroifnull,
)

from tallyforge.operators import graph
from tallyforge.operators.joins import lookup, salted_lookup
from tallyforge.operators.linear import solve_systems
from tallyforge.operators.ordered import OrderedGroups
from tallyforge.operators.sampling import stratified_sample
from tallyforge.operators.timeline import (
    find_gaps,
    merge_spans,
    with_lookback,
    with_rolling_stats,
)
from tallyforge.session import settings
from tests import brute_force
from tests.support import assert_same_rows, get_executed_plan, collect_records, utc

START = utc("2025-05-01T00:00:00")


def timestamp_at_minute(minute):
    return START + timedelta(minutes=minute)


@pytest.mark.parametrize("descending", [False, True])
def test_skewed_groups_are_sliced_without_changing_window_results(
    unusual_session, descending
):
    rng = random.Random(1)
    group_sizes = {"hot": 400, None: 300, "small": 5, "single": 1}
    values_by_key = {
        key: rng.choices([None] * 60 + [1, 2], k=size)
        for key, size in group_sizes.items()
    }
    expected = []
    for key, series in values_by_key.items():
        previous, total = None, 0
        for position, (step, value) in enumerate(
            sorted(enumerate(series), reverse=descending), 1
        ):
            total += value or 0
            expected.append((key, step, value, previous, total, position, len(series)))
            previous = previous if value is None else value
    shuffled_rows = [row[:3] for row in rng.sample(expected, len(expected))]
    df = unusual_session.createDataFrame(
        shuffled_rows, "key string, step int, value int"
    )

    groups = OrderedGroups.of(df, ["key"], ["step"], descending=descending)
    assert groups.whole.count() == 6
    assert groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 150
    groups = groups.with_previous("previous", col("value"))
    groups = groups.with_running_sum("total", zeroifnull("value"))
    assert_same_rows(groups.with_position("position").with_size("size").rows, expected)


def test_balanced_groups_are_not_sliced(unusual_session):
    df = unusual_session.range(1000).withColumn("key", col("id") % 50)
    assert OrderedGroups.of(df, ["key"], ["id"]).sliced is None


def test_lookup_against_unmaterialized_aggregate_uses_skew_join(spark):
    df = spark.range(0, 300_000, 1, 16).select(
        when(col("id") % 3 > 0, col("id")).alias("key"), sha1(col("id").cast("string"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            lookup(df, df.groupBy("key").count(), ["key"])
        )


def test_spans_merge_across_any_number_of_days(spark):
    rng = random.Random(2)
    starts = rng.choices(range(9000), k=500)
    spans = [("a", start, start + rng.choice([0, 0, 3, 40])) for start in starts]
    spans += [
        ("a", 2000, 6000),
        *(("b", start, start) for start in (1435, 1440, 2874, 2880)),
    ]
    merged = []
    for key, start, end in sorted(spans):
        if merged and merged[-1][0] == key and start - merged[-1][2] <= 5:
            merged[-1][2:] = max(end, merged[-1][2]), merged[-1][3] + 1
        else:
            merged.append([key, start, end, 1])
    spans_df = spark.createDataFrame(
        [
            (key, timestamp_at_minute(start), timestamp_at_minute(end), 1)
            for key, start, end in spans
        ],
        "key string, started_at timestamp, ended_at timestamp, spans int",
    )
    expected = [
        (key, timestamp_at_minute(start), timestamp_at_minute(end), count)
        for key, start, end, count in merged
    ]
    assert_same_rows(merge_spans(spans_df, ["key"], 300, {"spans": F.sum}), expected)


def test_gaps_and_lookback_cross_midnight(spark):
    minutes = [0, 1, 700, 1438, 1439, 1440, 1442, 2879, 9000, 10080, 10081]
    df = spark.createDataFrame(
        [("a", timestamp_at_minute(minute)) for minute in minutes], ["key", "at"]
    )
    expected_gaps = [
        ("a", timestamp_at_minute(a), timestamp_at_minute(b))
        for a, b in pairwise(minutes)
        if b - a > 1
    ]
    assert_same_rows(find_gaps(df.union(df), ["key"], "at", 60), expected_gaps)

    lookback_minutes = 2000
    lookback_df = with_lookback(
        df,
        ["key"],
        "at",
        lookback_minutes * 60,
        lambda window: {
            "rows": F.count("*").over(
                window.rangeBetween(-lookback_minutes * 60 * 10**6, 0)
            )
        },
    )
    expected = [
        (
            "a",
            timestamp_at_minute(a),
            sum(a - lookback_minutes <= b <= a for b in minutes),
        )
        for a in minutes
    ]
    assert_same_rows(lookback_df, expected)


@pytest.mark.parametrize("own_row", [False, True])
def test_rolling_stats_are_numerically_stable_after_large_outlier(spark, own_row):
    rng = random.Random(7)
    series = {
        minute: 5000 + rng.random() for minute in [*rng.sample(range(-60, 60), 90), 500]
    }
    series[3] = 1e15
    expected = []
    for minute, value in series.items():
        window_minutes = (
            range(minute - 9, minute + 1) if own_row else range(minute - 10, minute)
        )
        window_values = [series[m] for m in window_minutes if m in series]
        std_dev = stdev(window_values) if len(window_values) > 1 else None
        expected.append(
            (
                None,
                value,
                len(window_values),
                fmean(window_values) if window_values else None,
                std_dev,
            )
        )
    rows = [
        (None, timestamp_at_minute(minute), value) for minute, value in series.items()
    ]
    df = spark.createDataFrame(rows, "key string, at timestamp, value double")
    stats_df = with_rolling_stats(df, ["key"], "at", "value", 600, own_row)
    assert_same_rows(stats_df.select("key", "value", "recent.*"), expected)


def test_rolling_stats_on_dense_series_are_not_quadratic(spark):
    df = spark.range(400_000).select(timestamp_millis("id").alias("at"), "id")
    stats_df = with_rolling_stats(df, [], "at", "id", 200, own_row=True)
    assert stats_df.agg(F.max("recent.rows"), F.max("recent.mean")).first() == (
        200_000,
        299_999.5,
    )


def test_stratified_sample_is_exact_and_independent_of_partitioning(unusual_session):
    stratum_sizes = {"hot": 500, "ten": 10, "eleven": 11, None: 1}
    population_df = unusual_session.createDataFrame(
        [
            (key, row_id)
            for key, size in stratum_sizes.items()
            for row_id in range(size)
        ],
        "key string, id int",
    )

    def collect_sample(df, seed=1):
        return collect_records(
            stratified_sample(df, ["key"], ["key", "id"], Fraction(1, 10), seed)
        )

    sample = collect_sample(population_df)
    assert Counter(row["key"] for row in sample) == {
        "hot": 50,
        "ten": 1,
        "eleven": 2,
        None: 1,
    }
    assert_same_rows(collect_sample(population_df.repartition(3)), sample)
    assert {row["id"] for row in collect_sample(population_df, seed=2)} != {
        row["id"] for row in sample
    }


def test_page_rank_handles_hub_cycle_and_dangling_nodes(spark):
    nodes = list(range(30))
    edges = {(0, node) for node in range(1, 25)} | {(node, 0) for node in range(1, 12)}
    edges |= {(3, 4), (4, 5), (5, 3), (25, 26), (26, 25), (7, 25)}
    ranks_df = graph.page_rank(
        spark.createDataFrame([(node,) for node in nodes], "node int"),
        spark.createDataFrame(sorted(edges), "source int, target int"),
        damping=0.6,
        tolerance=1e-10,
        edges_per_shard=4,
    )
    assert_same_rows(ranks_df, brute_force.page_rank(nodes, edges, damping=0.6))


def test_connected_components_on_long_shuffled_chain(spark):
    chain = random.Random(4).sample(range(100, 400), 300)
    memberships = [
        (group, node) for group, pair in enumerate(pairwise(chain)) for node in pair
    ]
    memberships += [(-1, node) for node in range(10, 60)] + [(-2, 5)]
    components_df = graph.connected_components(
        spark.createDataFrame(memberships, "group int, node int")
    )
    expected = (
        [(node, 100) for node in chain]
        + [(node, 10) for node in range(10, 60)]
        + [(5, 5)]
    )
    assert_same_rows(components_df, expected)


@pytest.mark.parametrize("wide_group_nodes", [0, 4, 100])
def test_neighbour_counts_are_exact_for_any_wide_group_threshold(
    spark, wide_group_nodes
):
    rng = random.Random(5)
    groups = [rng.sample(range(80), size) for size in (40, 25, 9, 5, 1, *[2, 3, 4] * 8)]
    neighbours = defaultdict(set)
    for members in groups:
        for node in members:
            neighbours[node].update(members)
    memberships = [
        (group, node) for group, members in enumerate(groups) for node in members
    ]
    memberships_df = spark.createDataFrame(memberships, "group int, node int")
    expected = [
        (node, len(neighbourhood) - 1) for node, neighbourhood in neighbours.items()
    ]
    assert_same_rows(graph.neighbour_counts(memberships_df, wide_group_nodes), expected)


def test_neighbour_counts_are_not_quadratic_when_group_contains_all_nodes(spark):
    single_group_df = spark.range(200_000).select(
        lit(1).alias("group"), col("id").alias("node")
    )
    counts_df = graph.neighbour_counts(single_group_df).groupBy("neighbours").count()
    assert_same_rows(counts_df, [(199_999, 200_000)])
    small_groups_df = single_group_df.withColumn("group", 2 + floor(col("node") / 20))
    counts_df = (
        graph.neighbour_counts(single_group_df.union(small_groups_df))
        .groupBy("neighbours")
        .count()
    )
    assert_same_rows(counts_df, [(199_999, 200_000)])


@pytest.mark.parametrize("max_task_terms", [20, 1000])
def test_in_task_and_join_based_solvers_match_numpy(spark, max_task_terms):
    rng = np.random.default_rng(6)
    terms, expected = [], []
    for key, size in (("one", 1), ("small", 3), ("large", 7)):
        factor, constants = rng.normal(size=(size, size)), rng.normal(size=size)
        matrix = factor @ factor.T + size * np.eye(size)
        terms += [
            (
                key,
                row,
                column,
                float(coefficient),
                float(constants[row] * (row == column)),
            )
            for (row, column), coefficient in np.ndenumerate(matrix)
        ]
        solution = np.linalg.solve(matrix, constants).tolist()
        expected += [(key, row, value) for row, value in enumerate(solution)]
    schema = "key string, row int, column int, coefficient double, constant double"
    solutions_df = solve_systems(
        spark.createDataFrame(terms, schema), ["key"], max_task_terms
    )
    assert_same_rows(solutions_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_unsalted_lookup(spark, how):
    skewed_df = spark.range(500).selectExpr(
        "id", "nullif(if(id % 2 = 0, 0, id % 9), 3) AS key"
    )
    lookup_df = spark.createDataFrame(
        [(0, "a"), (None, "b"), (1, "c"), (99, "d")], ["key", "name"]
    )
    assert_same_rows(
        salted_lookup(skewed_df, lookup_df, ["key"], "id", how),
        lookup(skewed_df, lookup_df, ["key"], how),
    )
