"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search.

The patterns are sliding windows over the benchmark items. A cursor hashes the block of words ending
at its position, and a shift table gives how far it can advance without skipping the end of any
pattern. When the shift is zero, the block's hash selects a bucket of patterns with that suffix, a
prefix hash narrows down the candidates, and a word-by-word comparison verifies each match.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyforge.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    list_array,
    concat_ranges,
    struct_array,
)
from tallyforge.llm.texts import clean_text, map_texts, split_words, build_byte_classes
from tallyforge.operators.joins import lookup
from tallyforge.operators.ranking import deduplicate_by_key
from tallyforge.sources.scratch import materialize, allocate_scratch_dir

WINDOW_WORDS = 10
MAX_BENCHMARK_BYTES = 8 << 20

_WORD_CLASSES = build_byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_RESULT_TYPE = "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
_HIT_COLUMNS = ("hit_words", "item_ids")
_SLICE_BYTES = 2 << 20
_LANE_WORDS = 128
_PREFIX_BITS = 32


def _hash_words(
    words: np.ndarray, ends: np.ndarray, num_words: int, num_bits: int
) -> np.ndarray:
    """Hash the ``num_words`` words preceding each position in ``ends``."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(num_words, 0, -1):
        hashes = combine_hashes(hashes, words[ends - offset])
    return (hashes >> 64 - num_bits).view(np.int64)


class _WuManberMatcher:
    """Wu-Manber matcher for fixed-width windows of integer word IDs.

    Each width gets its own tables, since a short pattern would limit the shifts for all the others.
    """

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray):
        self.patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        num_patterns, self.width = self.patterns.shape
        self.block = min(3, (self.width + 1) // 2)
        self.bits = (16 * num_patterns).bit_length()

        words = self.patterns.ravel()
        ends = np.arange(1, num_patterns + 1) * self.width
        max_shift = self.width - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[_hash_words(words, ends - shift, self.block, self.bits)] = shift

        keys = self._keys(words, ends)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        pattern_item_pairs = np.unique(pattern_ids.ravel() << 32 | item_indices)
        self.items = (pattern_item_pairs & 0xFFFFFFFF).astype(np.int32)
        self.item_bounds = np.searchsorted(
            pattern_item_pairs >> 32, np.arange(num_patterns + 1)
        )

    def _keys(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack each window's suffix hash (its bucket) and prefix hash into a lookup key."""
        suffix = _hash_words(words, ends, self.block, self.bits)
        prefix = _hash_words(
            words, ends - self.block, self.width - self.block, _PREFIX_BITS
        )
        return suffix << _PREFIX_BITS | prefix

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return the positions with a zero shift. The scan is vectorized, one cursor per segment."""
        cursors = np.arange(self.width, len(words) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[_hash_words(words, cursors, self.block, self.bits)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern ID of every match."""
        ends = self._stops(words)
        keys = self._keys(words, ends)
        left = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - left
        starts = np.repeat(ends - self.width, counts)
        candidates = self.by_key[concat_ranges(left, counts)]
        is_match = np.ones(len(starts), bool)
        for offset in range(self.width):
            is_match &= words[starts + offset] == self.patterns[candidates, offset]
        return starts[is_match], candidates[is_match]

    def items_of(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the benchmark items that contain the given patterns."""
        unique_ids = np.unique(pattern_ids)
        starts = self.item_bounds[unique_ids]
        return self.items[
            concat_ranges(starts, self.item_bounds[unique_ids + 1] - starts)
        ]


@dataclass(frozen=True)
class _Matcher:
    """Vocabulary, item IDs and Wu-Manber tables for a set of benchmark items."""

    vocabulary: pa.Array
    item_ids: np.ndarray
    tables: list[_WuManberMatcher]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Matcher":
        words, offsets = split_words(items["text"].combine_chunks(), _WORD_CLASSES)
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.uint32)
        lengths = np.diff(offsets)
        widths = np.minimum(lengths, window_words)
        tables = []
        for width in np.unique(widths[widths > 0]):
            item_indices = np.flatnonzero(widths == width)
            counts = lengths[item_indices] - width + 1
            windows = word_ids[
                concat_ranges(offsets[item_indices], counts)[:, None] + np.arange(width)
            ]
            tables.append(_WuManberMatcher(windows, np.repeat(item_indices, counts)))
        return cls(encoded.dictionary, items["item"].to_numpy(), tables)

    def search(self, texts: pa.Array) -> pa.Array:
        words, doc_offsets = split_words(texts, _WORD_CLASSES)
        vocab_indices = pc.index_in(words, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        word_ids = vocab_indices.to_numpy().view(np.uint32)
        is_hit = np.zeros(len(word_ids), bool)
        hit_items = [set() for _ in range(len(texts))]
        for table in self.tables:
            starts, pattern_ids = table.find(word_ids)
            doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
            in_bounds = np.flatnonzero(
                starts + table.width <= doc_offsets[doc_indices + 1]
            )
            in_bounds = in_bounds[np.argsort(doc_indices[in_bounds])]
            for offset in range(table.width):
                is_hit[starts[in_bounds] + offset] = True
            hit_docs, splits = np.unique(doc_indices[in_bounds], return_index=True)
            for doc, matches in zip(
                hit_docs, np.split(pattern_ids[in_bounds], splits)[1:], strict=True
            ):
                hit_items[doc].update(self.item_ids[table.items_of(matches)])
        hits = np.flatnonzero(is_hit)
        counts = np.diff(np.searchsorted(hits, doc_offsets))
        positions = (hits - np.repeat(doc_offsets[:-1], counts)).astype(np.int32)
        return struct_array(
            n_words=np.diff(doc_offsets),
            hit_words=list_array(positions, lengths_to_offsets(counts)),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in hit_items], pa.list_(pa.string())
            ),
        )


def _materialize_hits(
    docs_df: DataFrame, digest: Column, searches: Iterable[Column]
) -> DataFrame:
    """Run one scan per search, storing only the hits, then aggregate them by text ``digest``."""
    spark = docs_df.sparkSession
    scratch_dir = allocate_scratch_dir(spark, "benchmark-hits")
    for search in searches:
        hits_df = docs_df.select(digest, search.alias("found")).filter(
            size("found.hit_words") > 0
        )
        deduplicate_by_key(hits_df, ["digest"]).write.parquet(
            scratch_dir, mode="append"
        )
    aggs = [flatten(collect_list(f"found.{name}")).alias(name) for name in _HIT_COLUMNS]
    return materialize(
        spark.read.parquet(scratch_dir).groupBy("digest").agg(*aggs), "text-hits"
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
    ``hit_words`` holds the zero-based positions of the words covered by any matching window, and
    ``item_ids`` holds the sorted, distinct IDs of the matching items, as strings.

    The benchmark's size is computed first, and it is broadcast in partitions of about
    ``max_benchmark_bytes`` of text. With a single partition, the documents are not shuffled. Each
    additional partition requires another scan of the documents, whose hits are joined back.

    Long texts are searched in full, and null or empty texts have no words. Items with a null ID
    contribute to ``hit_words`` but not ``item_ids``, and items that share an ID are listed once.
    Duplicate documents are preserved, existing columns with the output names are overwritten, and
    an empty benchmark produces no hits.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    item_id = col(item_id_col).cast("string").alias("item")
    items_df = benchmark_df.select(
        item_id, clean_text(item_text_col).alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item", "text")))
    ).first()[0]
    num_partitions = math.ceil((total_bytes or 1) / max_benchmark_bytes)

    def build_search(partition: int) -> Column:
        partition_df = items_df.filter(
            pmod(xxhash64("item", "text"), lit(num_partitions)) == partition
        )
        matcher = _Matcher.of(partition_df.toArrow(), window_words)
        return map_texts(text_col, matcher.search, _RESULT_TYPE, _SLICE_BYTES)

    digest = sha2(clean_text(text_col), 256).alias("digest")
    searched_df = docs_df.select(
        struct("*").alias("row"), digest, build_search(0).alias("found")
    )
    results = {name: col("found")[name] for name in ("n_words", *_HIT_COLUMNS)}
    if num_partitions > 1:
        extra_hits_df = _materialize_hits(
            docs_df, digest, map(build_search, range(1, num_partitions))
        )
        searched_df = lookup(searched_df, extra_hits_df, ["digest"], "left")
        for name in _HIT_COLUMNS:
            results[name] = sort_array(
                array_union(results[name], coalesce(name, array()))
            )
    row = col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    flattened_df = searched_df.select(row.alias("row")).select("row.*")
    return flattened_df.withColumn("contaminated", size("hit_words") > 0)
