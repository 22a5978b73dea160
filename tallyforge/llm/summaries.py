"""Samples and aggregates whose size is bounded by a parameter, regardless of input size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, floor, xxhash64

from tallyforge.llm.texts import SLICE_BYTES, slice_by_size

_HISTOGRAM_CELLS = 4096


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``limit`` distinct rows.

    The input is pre-filtered to about twice the limit, so the number of rows reaching the final
    sort does not grow with the number of tasks.
    """
    row_hash = xxhash64(*df.columns)
    distinct_count = df.agg(approx_count_distinct(row_hash)).first()[0]
    fraction = (2 * limit + 100) / max(distinct_count, 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )


def count_buckets(
    df: DataFrame, bucket_fn: Callable[[pa.RecordBatch], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count occurrences of each bucket index from ``bucket_fn``. Requires a ``text`` column.

    Each task pre-aggregates its counts, so at most one row per task and bucket is shuffled.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), SLICE_BYTES
            ):
                np.add.at(counts, bucket_fn(batch[row_slice]), 1)
        non_empty = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": non_empty, "count": counts[non_empty]})

    partial_counts = df.mapInArrow(count_partition, "bucket bigint, count bigint")
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(num_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Find the exact k-th largest value by histogram refinement. Needs at least k finite values."""
    value = col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        bin_index = floor((value - low) / (high - low) * _HISTOGRAM_CELLS)
        in_range = df.filter(value.between(low, high))
        bins = (
            in_range.groupBy(bin_index)
            .agg(F.count("*"), F.min(value), F.max(value))
            .collect()
        )
        for _, count, low, high in sorted(bins, reverse=True):
            if k <= count:
                break
            k -= count
    return low
