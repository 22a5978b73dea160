"""Exact top-k inner-product search with coarse-to-fine pruning on segment statistics.

For two vectors split into segments of l components, the squared distance is at least the sum over
segments of l * ((difference of means)^2 + (difference of standard deviations)^2), and shorter
segments give a tighter bound. Since q.x = (|q|^2 + |x|^2 - distance^2) / 2, a candidate whose bound
is too large cannot beat a query's k-th best score. Only unpruned candidates are scored exactly.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    asc,
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyforge.llm.arrays import concat_ranges
from tallyforge.operators.ranking import top_k

SEGMENT_LENGTHS = (16, 4, 2)
BLOCK_COMPONENTS = 1 << 20

_MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)
_SENTINEL_SCORE = np.iinfo(np.int64).min
_ROUNDING_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 512
_COMPONENT_BATCH_SIZE = 1 << 18


def quantize_vector(vector: str, scale: int = 1024) -> Column:
    """Map each component to floor(scale * x), or to null if it is null, non-finite or overflows."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so their distance is the lower bound."""
    segments = vectors.reshape(len(vectors), -1, length).astype(np.float64)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


class _VectorBlock:
    """Zero-padded vectors sorted by id, with segment statistics at each resolution."""

    def __init__(self, rows: pa.Table, width: int, segment_lengths: Sequence[int]):
        rows = rows.sort_by("id")
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        self.ids = rows["id"].to_numpy()
        self.vectors = np.zeros((len(rows), width), np.int64)
        self.vectors[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            rows["vector"]
        )
        self.squared_norms = np.square(self.vectors, dtype=np.float64).sum(axis=1)
        self.levels = [
            segment_statistics(self.vectors, length) for length in segment_lengths
        ]


def _prune_candidates(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    columns: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs whose scores could still exceed ``thresholds``."""
    rows = np.arange(len(queries.ids))
    active = queries.ids[:, None] != candidates.ids[columns]
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        # A vector's segment statistics have the same norm as the vector itself.
        norms = queries.squared_norms[rows, None] + candidates.squared_norms[columns]
        lower_bound = norms - 2 * query_stats[rows] @ candidate_stats[columns].T
        distance_limit = (
            norms * (1 + _ROUNDING_TOLERANCE) - 2.0 * thresholds[rows, None] - 1
        )
        active &= lower_bound <= distance_limit
        active_rows = active.any(axis=1)
        active_columns = active.any(axis=0)
        rows = rows[active_rows]
        columns = columns[active_columns]
        active = active[active_rows][:, active_columns]
    row_indices, column_indices = np.nonzero(active)
    return rows[row_indices], columns[column_indices]


def _exact_scores(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    rows: np.ndarray,
    columns: np.ndarray,
):
    scores = np.empty(len(rows), np.int64)
    batch_size = max(1, _COMPONENT_BATCH_SIZE // queries.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        query_vectors = queries.vectors[rows[batch]]
        candidate_vectors = candidates.vectors[columns[batch]]
        scores[batch] = np.einsum("ij,ij->i", query_vectors, candidate_vectors)
    return scores


def _search_top_k(queries: _VectorBlock, candidates: _VectorBlock, k: int) -> pa.Table:
    """Return each query's top k candidates, scanning in id order so ties go to the smaller id."""
    num_queries = len(queries.ids)
    query_indices = np.repeat(np.arange(num_queries), k)
    scores = np.full(num_queries * k, _SENTINEL_SCORE)
    neighbours = np.zeros(num_queries * k, np.int64)
    start = 0
    while start < len(candidates.ids):
        end = min(
            start + min(start + k + 1, _CANDIDATE_BATCH_SIZE), len(candidates.ids)
        )
        thresholds = scores[k - 1 :: k]
        rows, columns = _prune_candidates(
            queries, candidates, np.arange(start, end), thresholds
        )
        batch_scores = _exact_scores(queries, candidates, rows, columns)
        is_better = batch_scores > thresholds[rows]
        rows = np.concatenate((query_indices, rows[is_better]))
        scores = np.append(scores, batch_scores[is_better])
        neighbours = np.append(neighbours, columns[is_better])
        order = np.lexsort((~scores, rows))
        top_indices = order[
            concat_ranges(
                np.searchsorted(rows[order], np.arange(num_queries)),
                np.full(num_queries, k),
            )
        ]
        scores = scores[top_indices]
        neighbours = neighbours[top_indices]
        start = end
    matches = {
        "query_id": queries.ids[query_indices],
        "id": candidates.ids[neighbours],
        "score": scores,
    }
    return pa.table(matches).filter(scores != _SENTINEL_SCORE)


def _clean_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    if rows.schema[vector].dataType.simpleString() in ("array<float>", "array<double>"):
        raise TypeError(f"{vector} must hold integers; see quantized()")
    vectors = rows.select(
        col(key).cast("bigint").alias("id"),
        col(vector).cast("array<bigint>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x * x.cast("double")
    )
    valid_vectors = vectors.filter(
        col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return top_k(valid_vectors, ["id"], [col("vector")], 1).drop("place")


def _block_count(rows: DataFrame, vector: str, block_components: int) -> int:
    num_components = rows.agg(F.sum(greatest(array_size(vector), lit(1)))).first()[0]
    return math.ceil((num_components or 1) / block_components)


def _replicate_to_tiles(
    rows: DataFrame, block_col: str, num_blocks: int, other: str, num_other_blocks: int
):
    """Hash-partition rows into blocks by id and replicate them for each block of the other side."""
    bucketed = rows.withColumn(
        block_col, pmod(xxhash64("id"), lit(num_blocks)).cast("int")
    )
    replicated = bucketed.withColumn(
        other, explode(sequence(lit(0), lit(num_other_blocks - 1)))
    )
    return replicated.groupBy("query_block", "candidate_block")


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "vector",
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top k integer inner products as ``query_id``, ``rank``, key, ``score``.

    Both sides are hash-partitioned by id into blocks of about ``block_components`` components, and
    each task searches one candidate block for one query block. Neither side is broadcast, and
    duplicate vectors do not cause skew.

    Self-matches are excluded, ties go to the smaller id, and all candidates are returned if there
    are fewer than k. Short and empty vectors are zero-padded. A row is dropped if its id, vector or
    any component is null, or if its squared norm overflows a bigint. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are ignored. If either side is empty, so is the
    result.
    """
    alignment = math.lcm(*segment_lengths)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return pa.table(
                dict.fromkeys(["query_id", "id", "score"], np.zeros(0, np.int64))
            )
        max_length = max(
            pc.max(pc.list_value_length(t["vector"])).as_py()
            for t in (query_table, candidate_table)
        )
        width = alignment * max(1, math.ceil(max_length / alignment))
        block = _VectorBlock(candidate_table, width, segment_lengths)
        return pa.concat_tables(
            _search_top_k(
                _VectorBlock(
                    query_table.slice(start, _QUERY_BATCH_SIZE), width, segment_lengths
                ),
                block,
                k,
            )
            for start in range(0, len(query_table), _QUERY_BATCH_SIZE)
        )

    query_axis = ("query_block", _block_count(queries, vector, block_components))
    candidate_axis = (
        "candidate_block",
        _block_count(candidates, vector, block_components),
    )
    tile_matches = (
        _replicate_to_tiles(
            _clean_vectors(queries, key, vector), *query_axis, *candidate_axis
        )
        .cogroup(
            _replicate_to_tiles(
                _clean_vectors(candidates, key, vector), *candidate_axis, *query_axis
            )
        )
        .applyInArrow(search_tile, "query_id bigint, id bigint, score bigint")
    )
    ranked = top_k(tile_matches, ["query_id"], [desc("score"), asc("id")], k)
    return ranked.select(
        "query_id", col("place").alias("rank"), col("id").alias(key), "score"
    )
