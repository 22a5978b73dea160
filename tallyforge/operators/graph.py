"""Graph algorithms built on joins and aggregations, without collecting adjacency lists."""

import math
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyforge.operators.joins import lookup
from tallyforge.sources.scratch import IterationState, cached, materialize

EDGES_PER_SHARD = 100_000
WIDE_GROUP_NODES = 16

_CHECKPOINT_INTERVAL = 8


def _compute_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot([], ["source", "target"], "end", "node")
    return (
        endpoints.unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            count_if(col("end") == "target").alias("links_in"),
            count_if(col("end") == "source").alias("links_out"),
        )
    )


def _build_weighted_edges(
    edges: DataFrame, indexed_nodes: DataFrame, damping: float, edges_per_shard: int
) -> DataFrame:
    """Map edges to numeric node ids and add ``weight``, the fraction of the source's score sent.

    Each source's edges are hashed into ``shards`` shards, based on its out-degree. Every node also
    gets a zero-weight self-loop so that nodes without incoming edges are not dropped.
    """
    sources = indexed_nodes.select(
        "node",
        col("number").alias("source"),
        ceil(col("links_out") / edges_per_shard).alias("shards"),
        try_divide(lit(damping), "links_out").alias("weight"),
    )
    targets = indexed_nodes.select(
        col("node").alias("linked"), col("number").alias("target")
    )
    renamed_edges = edges.select(
        col("source").alias("node"), col("target").alias("linked")
    )
    weighted_edges = lookup(
        lookup(renamed_edges, sources, ["node"]), targets, ["linked"]
    )
    shard = pmod(xxhash64("target"), "shards").alias("shard")
    self_loops = sources.select("source", "shards", lit(0), "source", lit(0.0))
    return weighted_edges.select("source", "shards", shard, "target", "weight").union(
        self_loops
    )


def _propagate_scores(
    weighted_edges: DataFrame, scores: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Set each score to 1 plus its incoming contributions, keeping the old score in ``before``."""
    source_scores = scores.select("source", "score")
    if "shard" in join_keys:
        last_shard = greatest(col("shards") - 1, lit(0))
        shard = explode(sequence(lit(0), last_shard)).alias("shard")
        source_scores = scores.select("source", "score", shard)
    is_self_loop = col("source") == col("target")
    return (
        weighted_edges.join(source_scores.hint("merge"), join_keys)
        .groupBy("target")
        .agg(
            (1 + F.sum(col("weight") * col("score"))).alias("score"),
            F.max(when(is_self_loop, col("score"))).alias("before"),
            F.max(when(is_self_loop, col("shards"))).alias("shards"),
        )
        .withColumnRenamed("target", "source")
    )


def _iterate_until_converged(
    weighted_edges: DataFrame, join_keys: list[str], tolerance: float
) -> DataFrame:
    """Return normalized scores per ``source`` once the relative L1 change is below ``tolerance``.

    Convergence is slow on graphs with closed cycles, so after each batch of iterations the scores
    are extrapolated from the last two results (Anderson acceleration). This only happens if the
    change has halved since the previous extrapolation, which guarantees termination even when
    extrapolating does not help.
    """
    score = col("score")
    residual = col("score") - col("start")
    residual_delta = residual - col("last_gain")
    null_double = lit(None).cast("double")
    start_scores = weighted_edges.filter("source = target").withColumns(
        {"start": lit(1.0), "last_score": null_double, "last_gain": null_double}
    )
    state = IterationState("page-rank")
    change_at_last_extrapolation = math.inf
    while True:
        scores = start_scores.withColumn("score", col("start"))
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = _propagate_scores(weighted_edges, scores, join_keys)
        scores, metrics = state.save(
            scores.join(
                start_scores.select("source", "start", "last_score", "last_gain"),
                "source",
            ),
            total=F.sum(score),
            moved=F.sum(F.abs(score - col("before"))),
            leap=try_divide(
                -F.sum(residual * residual_delta),
                F.sum(residual_delta * residual_delta),
            ),
        )
        if metrics["moved"] < tolerance * metrics["total"]:
            return scores.select("source", (score / metrics["total"]).alias("score"))
        next_start = score
        if metrics["leap"] and metrics["moved"] < change_at_last_extrapolation / 2:
            next_start = score + metrics["leap"] * (score - col("last_score"))
            change_at_last_extrapolation = metrics["moved"]
        start_scores = scores.withColumns(
            {"start": next_start, "last_score": score, "last_gain": residual}
        )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return ``links_in``, ``links_out`` and the PageRank ``score`` per ``node``. Scores sum to 1.

    ``edges`` must be distinct (source, target) pairs without self-loops, and are read twice.
    Dangling nodes distribute their score evenly to all nodes. Since that only rescales the
    solution, iterations skip it and need no global sum. Iteration stops when the L1 change falls
    below ``tolerance`` times the total score.

    The edges are partitioned once and never reshuffled. Each iteration shuffles only the score
    contributions, after map-side aggregation. If a node's out-degree exceeds ``edges_per_shard``,
    its edges are sharded, and each iteration needs a second shuffle to send scores to the shards.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    degrees = _compute_degrees(nodes, edges)
    indexed_nodes = materialize(
        degrees.withColumn("number", monotonically_increasing_id()), "nodes"
    )
    node_count, max_out_degree = indexed_nodes.agg(
        F.count("*"), F.max("links_out")
    ).first()
    if not node_count:
        return degrees.withColumn("score", lit(0.0))

    join_keys = ["source", "shard"] if max_out_degree > edges_per_shard else ["source"]
    weighted_edges = _build_weighted_edges(
        edges, indexed_nodes, damping, edges_per_shard
    )
    weighted_edges = weighted_edges.repartition(*join_keys).sortWithinPartitions(
        *join_keys
    )
    with cached(weighted_edges):
        scores = _iterate_until_converged(weighted_edges, join_keys, tolerance)
    return indexed_nodes.join(scores.toDF("number", "score"), "number").drop("number")


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return lookup(edges, _min_neighbours(edges, "low"), ["low"], "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_changed = col("low") != col("lowest")
    return lookup(edges, _min_neighbours(edges, "high"), ["high"]).select(
        when(is_changed, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        is_changed.alias("moved"),
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``component``, the smallest node reachable from it.

    ``edges`` must be pairs with ``high`` > ``low``. The smallest node of a component gets no row.
    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) alternate until no edge changes. The number of steps is roughly logarithmic in
    the longest path, and the edge count never grows.
    """
    state = IterationState("components")
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_edges = (
            next(steps)(edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        saved_edges, metrics = state.save(updated_edges, moved=count_if("moved"))
        edges = saved_edges.drop("moved")
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    return edges.toDF("node", "component")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable through shared groups.

    ``memberships`` are (group, node) pairs. Each group is represented as a star centred on its
    smallest node rather than as a clique.
    """
    centres = memberships.groupBy("group").agg(F.min("node").alias("low"))
    edges = (
        lookup(memberships, centres, ["group"])
        .select(col("node").alias("high"), "low")
        .filter(col("high") != col("low"))
    )
    self_labels = memberships.select("node", col("node").alias("component"))
    return (
        self_labels.unionByName(component_roots(edges))
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def _count_wide_group_neighbours(classes: DataFrame) -> DataFrame:
    """Return each node's ``count`` of neighbours in wide groups, using equivalence class sizes.

    A class's largest group is counted from its size. Only its other groups are joined to find
    additional classes.
    """
    largest_group = get("class", 0)
    class_sizes = classes.groupBy("class").count()
    group_classes = class_sizes.select(
        explode("class").alias("group"), "class", "count"
    )
    extra_counts = (
        group_classes.filter(col("group") != largest_group)
        .drop("count")
        .join(group_classes.withColumnRenamed("class", "other"), "group")
        .filter(~array_contains("other", largest_group))
        .select("class", "other", "count")
        .distinct()
        .groupBy("class")
        .agg(F.sum("count").alias("beyond"))
    )
    count = zeroifnull(largest_group["size"] - 1) + zeroifnull("beyond")
    return lookup(classes, extra_counts, ["class"], "left").select(
        "node", count.alias("count")
    )


def _find_narrow_only_neighbours(
    narrow_memberships: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return a row with ``count`` 1 for each (node, neighbour) pair that shares no wide group."""
    pairs = (
        narrow_memberships.join(narrow_memberships.toDF("group", "other"), "group")
        .select("node", "other")
        .distinct()
    )
    pairs = lookup(pairs.filter(col("node") != col("other")), classes, ["node"])
    pairs = lookup(pairs, classes.toDF("other", "other_class"), ["other"])
    narrow_only_pairs = pairs.filter(~arrays_overlap("class", "other_class"))
    return narrow_only_pairs.select("node", lit(1).alias("count"))


def neighbour_counts(
    memberships: DataFrame, wide_group_nodes: int = WIDE_GROUP_NODES
) -> DataFrame:
    """Return ``neighbours``, the exact number of other nodes sharing a group with each ``node``.

    ``memberships`` must be distinct (group, node) pairs. Neighbour pairs are enumerated only for
    groups of up to ``wide_group_nodes`` nodes. For larger (wide) groups, nodes with the same set of
    wide groups form an equivalence class, which is counted by its size. A group containing every
    node therefore costs one row instead of a quadratic self-join.
    """
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    sized_memberships = lookup(memberships, group_sizes, ["group"])
    is_wide = col("size") > wide_group_nodes
    wide_groups = collect_list(when(is_wide, struct("size", "group")))
    class_key = sort_array(wide_groups, asc=False).alias("class")
    classes = materialize(
        sized_memberships.groupBy("node").agg(class_key), "node-classes"
    )
    narrow_memberships = sized_memberships.filter(
        col("size").between(2, wide_group_nodes)
    ).select("group", "node")
    return (
        _count_wide_group_neighbours(classes)
        .union(_find_narrow_only_neighbours(narrow_memberships, classes))
        .groupBy("node")
        .agg(F.sum("count").alias("neighbours"))
    )
