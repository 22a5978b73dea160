"""SimHash near-duplicate detection with a meet-in-the-middle neighbour search.

Two fingerprints within Hamming distance r share a variant within ceil(r/2) bits of both. Each
distinct fingerprint emits its Hamming ball of variants, so one shuffle on the variant co-locates
all neighbours. Fingerprints are deduplicated first, which bounds the rows per variant by the size
of the ball: 65 for a distance of 2.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyforge.llm.arrays import concat_ranges
from tallyforge.llm.texts import NON_WHITESPACE, flatten_bytes, map_texts, split_words
from tallyforge.operators.graph import component_roots
from tallyforge.operators.joins import salted_lookup
from tallyforge.operators.partitioning import shuffle_partition_count
from tallyforge.operators.ranking import deduplicate_by_key
from tallyforge.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count of each text."""
    words, text_offsets = split_words(texts, NON_WHITESPACE)
    empty = pa.scalar(b"", words.type)
    space = pa.scalar(b" ", words.type)
    data, word_offsets = flatten_bytes(pc.binary_join_element_wise(words, empty, space))
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = concat_ranges(text_offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
    spans = zip(
        memoryview(word_offsets[starts]),
        memoryview(word_offsets[ends] - 1),
        strict=True,
    )
    hashes = (xxh64_intdigest(data[start:end], _SEED) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(starts)), shingle_counts


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    hashes, counts = _hash_shingles(texts, width)
    non_empty = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[non_empty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[non_empty] |= (2 * votes > counts[non_empty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a bigint: the bits set in over half its shingle hashes.

    Shingles are hashed with XXH64. Words are split on ASCII whitespace, with A-Z lowercased. A text
    shorter than a shingle counts as one shingle. Null texts and texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    return map_texts(
        text_col, partial(_compute_fingerprints, width=shingle_words), "bigint", 1 << 18
    )


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array of all bitmasks with at most ``radius`` bits set."""
    flips = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)
    return lit(masks.view(np.int64))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return distinct, verified (high, low) edges connecting fingerprints within ``max_distance``.

    Fingerprints that share a variant are paired only with the one nearest to it. This preserves
    connectivity: two neighbours share a variant within floor(max_distance / 2) of one of them, so
    the fingerprint nearest to that variant is within ``max_distance`` of both.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(
            f"balls are practical for distances from 0 to 4, not {max_distance}"
        )
    fingerprint_col = col("fingerprint")
    nearest = col("nearest")
    variants = (
        fingerprints.select(fingerprint_col)
        .distinct()
        # Spark would otherwise size partitions by the fingerprints, ignoring the explode's fan-out.
        .repartition(shuffle_partition_count(fingerprints.sparkSession))
        .select(
            fingerprint_col,
            explode(_hamming_ball_masks((max_distance + 1) // 2)).alias("flipped"),
        )
        .select(fingerprint_col.bitwiseXOR(col("flipped")).alias("variant"), "flipped")
    )
    source = col("variant").bitwiseXOR(col("flipped"))
    window = Window.partitionBy("variant").orderBy(bit_count("flipped"), "flipped")
    nearest_mask = first("flipped").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        variants.withColumn("nearest", col("variant").bitwiseXOR(nearest_mask))
        .filter(bit_count(source.bitwiseXOR(nearest)).between(1, max_distance))
        .select(
            greatest(source, nearest).alias("high"), least(source, nearest).alias("low")
        )
        .distinct()
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's minimum ``key`` and ``group``, its lowest connected fingerprint."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")), "classes"
    )
    edges = materialize(
        find_near_duplicate_edges(nodes, max_distance), "fingerprint-links"
    )
    joined = nodes.join(
        component_roots(edges).toDF("fingerprint", "group"), "fingerprint", "left"
    )
    return joined.withColumn("group", coalesce("group", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id`` (its component's smallest key).

    Texts are never truncated. Null and empty texts share the fingerprint 0 and are clustered like
    any other. Duplicate rows are preserved. Rows with null keys are clustered too, and a group with
    only null keys has a null ``component_id``. Other columns are ignored, and empty input produces
    empty output.
    """
    fingerprints = docs.select(
        col(key_col).alias("key"),
        fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    clusters = materialize(
        _cluster_fingerprints(fingerprints, max_distance), "grouped-classes"
    )
    component_ids = clusters.groupBy("group").agg(F.min("key").alias("component_id"))
    components = salted_lookup(
        clusters.drop("key"), component_ids, ["group"], "fingerprint"
    )
    assignments = salted_lookup(fingerprints, components, ["fingerprint"], "key")
    return assignments.select(col("key").alias(key_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest key is kept, with nulls sorted last. Exact duplicates are reduced to
    one row. Different texts that share a key are treated as separate documents.
    """
    identity = struct(
        col(key_col).isNull().alias("keyless"),
        col(key_col).alias("key"),
        xxhash64(text_col).alias("text_hash"),
    ).alias("identity")
    fingerprints = docs.select(
        identity, fingerprint(text_col, shingle_words).alias("fingerprint")
    )
    clusters = _cluster_fingerprints(
        fingerprints.toDF("key", "fingerprint"), max_distance
    )
    representatives = clusters.groupBy("group").agg(F.min("key").alias("identity"))
    deduplicated = deduplicate_by_key(
        docs.select(identity, struct("*").alias("row")), ["identity"]
    )
    return deduplicated.join(representatives, "identity", "left_semi").select("row.*")
