"""Corpus-wide counts of the n-gram ending at each token, without exploding to one row per token.

The corpus is stored as chunks of about a million tokens. Each chunk sends its distinct n-grams and
their local counts, as arrays, to shards partitioned by hash range. A shard sums the counts and
returns the totals to each chunk in request order. No count table is broadcast or pruned.
N-grams are identified by a 64-bit hash.

Each sender writes to at most ``FAN_OUT`` receivers. With more shards than that, requests are routed
through relays, each of which pre-aggregates a hash range for a subset of chunks and forwards the
result. This keeps the arrays long and limits skew: even the most frequent n-gram reaches its shard
only a few thousand times, regardless of corpus size. One relay level handles about 150 TB of text.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from enum import IntEnum
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tallyforge.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    distinct_hashes,
    list_array,
)
from tallyforge.llm.texts import (
    NON_WHITESPACE,
    hashed_vocabulary,
    slice_by_size,
    split_words,
)
from tallyforge.operators.partitioning import shuffle_partition_count
from tallyforge.session import settings
from tallyforge.sources.scratch import materialize

CHUNK_BYTES = 6 << 20
FAN_OUT = 4096

_SHARD_TOKENS = 1_500_000
_BEGIN, _END = np.uint64(1), np.uint64(2)
_REQUEST_SCHEMA = (
    "receiver int, sender bigint, part tinyint, grams array<bigint>, counts array<{}>"
)
_RESPONSE_SCHEMA = "receiver int, sender bigint, distinct bigint, counts array<bigint>, retained array<bigint>"
# Keep Arrow batches small, and delete shuffle files as soon as their result is materialized.
_LOW_RESOURCE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class DataSplit(IntEnum):
    """A document's split. ``DELETED`` documents add to total counts but not to retained counts."""

    RETAINED = 0
    DELETED = 1
    UNCOUNTED = 2


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers after a byte shuffle, which makes small values compress far better."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([byte_width]) + zstandard.compress(planes[:byte_width].tobytes(), 1)


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return sum(
        plane.astype(np.int64) << 8 * byte_index
        for byte_index, plane in enumerate(planes)
    )


@dataclass(frozen=True)
class Chunk:
    """One row of the chunk table. Every document in it ends with an end token."""

    row: dict

    @classmethod
    def all_of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Chunk"]:
        """Yield the chunks in a task's record batches, one at a time."""
        for batch in batches:
            for index in range(len(batch)):
                yield cls(batch.slice(index, 1).to_pylist()[0])

    @property
    def bounds(self) -> np.ndarray:
        """Document offsets into the token array."""
        return lengths_to_offsets(self.row["lengths"])

    def before(self, values: np.ndarray, fill_value: int | np.uint64) -> np.ndarray:
        """Lag ``values`` by one token within each document, starting each with ``fill_value``."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def grams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token, truncated at the document's begin marker."""
        ngrams = tokens = np.frombuffer(self.row["vocabulary"], "<u8")[
            _decompress_ints(self.row["tokens"])
        ]
        for _ in range(order - 1):
            ngrams = combine_hashes(self.before(ngrams, _BEGIN), tokens)
        return ngrams

    def counts(self, order: int, retained: bool = False) -> np.ndarray:
        """Return each token's n-gram count. Requires a join with ``materialize_counts`` output."""
        _, inverse = distinct_hashes(self.grams(order))
        return _decompress_ints(
            self.row[f"{'retained' if retained else 'counts'}_{order}"]
        )[inverse]


def materialize_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Tokenize (key, text, part) rows and materialize them as chunks, each from a single split."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        buffered_bytes = Counter()
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), max(chunk_bytes // 16, 1)
            ):
                sub_batch = batch[row_slice]
                for split in pc.unique(sub_batch["part"]).to_pylist():
                    buffers[split].append(
                        sub_batch.filter(pc.equal(sub_batch["part"], split))
                    )
                    buffered_bytes[split] += buffers[split][-1].nbytes
                    if buffered_bytes[split] >= chunk_bytes:
                        del buffered_bytes[split]
                        yield _build_chunk_row(pa.concat_batches(buffers.pop(split)))
        yield from map(_build_chunk_row, map(pa.concat_batches, buffers.values()))

    schema = (
        f"part int, keys array<{docs.schema['key'].dataType.simpleString()}>, "
        "lengths array<bigint>, size bigint, vocabulary binary, tokens binary"
    )
    chunks = docs.mapInArrow(tokenize, schema).withColumn(
        "chunk", monotonically_increasing_id()
    )
    with settings(docs.sparkSession, _LOW_RESOURCE_CONF):
        return materialize(chunks, "token-chunks")


def _build_chunk_row(docs: pa.RecordBatch) -> pa.RecordBatch:
    words, offsets = split_words(docs["text"], NON_WHITESPACE)
    hashes, indices = hashed_vocabulary(words)
    vocabulary = np.append(hashes, _END)
    tokens = np.insert(indices, offsets[1:], len(hashes))
    # Assign token IDs by descending frequency so that most values are small and compress well.
    by_frequency = np.argsort(-np.bincount(tokens))
    return pa.record_batch(
        {
            "part": docs["part"][:1],
            "keys": list_array(docs["key"], np.array([0, len(docs)])),
            "lengths": [np.diff(offsets) + 1],
            "size": [len(tokens)],
            "vocabulary": [vocabulary[by_frequency].astype("<u8").tobytes()],
            "tokens": [_compress_ints(np.argsort(by_frequency)[tokens])],
        }
    )


@dataclass(frozen=True)
class _Hop:
    """One routing stage. Each group of ``lanes`` consecutive shards has ``lanes`` receivers.

    With one lane, the receivers are the shards themselves.
    """

    shards: int
    fan_out: int
    lanes: int

    @classmethod
    def first(cls, num_shards: int, max_fan_out: int) -> "_Hop":
        """Return the first hop of the shortest route to all shards with a uniform fan-out."""
        num_hops = next(n for n in count(1) if max_fan_out**n >= num_shards)
        fan_out = min(math.ceil(num_shards ** (1 / num_hops)), max_fan_out)
        return cls(num_shards, fan_out, fan_out ** (num_hops - 1))

    def following(self) -> "_Hop":
        """Return the next hop, whose senders are this hop's receivers."""
        return replace(self, lanes=self.lanes // self.fan_out)

    def requests(
        self, sender: int, split: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Range-partition sorted distinct n-grams and their counts, in ascending receiver order."""
        shard = ((ngrams >> 32) * self.shards >> 32).view(np.int64)
        lane = xxhash.xxh3_64_intdigest(sender.to_bytes(8)) % self.lanes
        receiver = shard // self.lanes * self.lanes + lane
        offsets = np.flatnonzero(np.diff(receiver, prepend=-1, append=-1))
        return pa.table(
            {
                "receiver": receiver[offsets[:-1]].astype(np.int32),
                "sender": np.full(len(offsets) - 1, sender),
                "part": np.full(len(offsets) - 1, split, np.int8),
                "grams": list_array(ngrams.view(np.int64), offsets),
                "counts": list_array(counts, offsets),
            }
        )


class _RequestBatch:
    """The requests sent to one receiver, with their sorted distinct n-grams in ``grams``."""

    def __init__(self, requests: pa.Table):
        self._requests = requests
        self._lengths = pc.list_value_length(requests["grams"]).to_numpy()
        self._part = np.repeat(requests["part"].to_numpy(), self._lengths)
        requested_ngrams = pc.list_flatten(requests["grams"]).to_numpy().view(np.uint64)
        self.grams, self._place = distinct_hashes(requested_ngrams)

    def totals(self, max_split: DataSplit) -> np.ndarray:
        """Sum each n-gram's counts over the splits up to and including ``max_split``."""
        local_counts = pc.list_flatten(self._requests["counts"]).to_numpy()
        return np.bincount(
            self._place, local_counts * (self._part <= max_split)
        ).astype(np.int64)

    def answers(
        self, num_distinct: int, counts: np.ndarray, retained: np.ndarray
    ) -> pa.Table:
        """Return the counts for each request; only ``DELETED`` requests get retained counts.

        ``num_distinct`` goes to the lowest sender ID. A retried task receives its requests in a
        different order and must not reassign it to a sender whose responses are already stored.
        """
        senders = self._requests["sender"].to_numpy()
        deleted_indices = self._place[self._part == DataSplit.DELETED]
        deleted_lengths = self._lengths * (
            self._requests["part"].to_numpy() == DataSplit.DELETED
        )
        return pa.table(
            {
                "receiver": self._requests["receiver"],
                "sender": senders,
                "distinct": num_distinct * (senders == senders.min()),
                "counts": list_array(
                    counts[self._place], lengths_to_offsets(self._lengths)
                ),
                "retained": list_array(
                    retained[deleted_indices], lengths_to_offsets(deleted_lengths)
                ),
            }
        )


def _merge_responses(answers: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """Return one sender's ``distinct`` sum, and its total and retained counts in n-gram order."""
    answers = answers.sort_by("receiver")
    flat_counts = (
        pc.list_flatten(answers[name]).to_numpy() for name in ("counts", "retained")
    )
    return pc.sum(answers["distinct"]).as_py(), *flat_counts


def _build_shard_responses(requests: pa.Table) -> pa.Table:
    batch = _RequestBatch(requests)
    counts = batch.totals(DataSplit.DELETED)
    return batch.answers(
        np.count_nonzero(counts), counts, batch.totals(DataSplit.RETAINED)
    )


def _build_relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _RequestBatch(requests).answers(*_merge_responses(answers))


def _resolve_requests(requests: DataFrame, hop: _Hop) -> DataFrame:
    """Return one response per request in a hop, directly from the shards or through relays."""
    num_partitions = shuffle_partition_count(requests.sparkSession)
    if hop.lanes == 1:
        by_shard = requests.repartitionById(num_partitions, "receiver").groupBy(
            "receiver"
        )
        return by_shard.applyInArrow(_build_shard_responses, _RESPONSE_SCHEMA)
    next_hop = hop.following()

    def forward_requests(received: pa.Table) -> pa.Table:
        batch = _RequestBatch(received)
        relay = received["relay"][0]
        split = received["part"][0]
        counts = batch.totals(DataSplit.UNCOUNTED)
        return next_hop.requests(relay.as_py(), split.as_py(), batch.grams, counts)

    # Each relay handles a single split, so it can use the same request format as a chunk.
    relay_id = col("receiver").cast("bigint") * len(DataSplit) + col("part")
    by_relay = (
        requests.withColumn("relay", relay_id)
        .repartition(num_partitions, "relay")
        .groupBy("relay")
    )
    responses = _resolve_requests(
        by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA.format("bigint")),
        next_hop,
    )
    return by_relay.cogroup(responses.groupBy("sender")).applyInArrow(
        _build_relay_responses, _RESPONSE_SCHEMA
    )


def _gather_chunk_counts(answers: pa.Table) -> pa.Table:
    num_distinct, counts, retained = _merge_responses(answers)
    packed = {
        "counts": [_compress_ints(counts)],
        "retained": [_compress_ints(retained)],
    }
    return pa.table(
        {"chunk": answers["sender"][:1], "distinct": [num_distinct], **packed}
    )


def materialize_counts(
    chunks: DataFrame, order: int, num_tokens: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Materialize ``counts_<order>`` per chunk, plus ``retained_<order>`` for ``DELETED`` chunks.

    The ``distinct`` column sums to the number of distinct n-grams counted.
    ``num_tokens`` is the total token count across all chunks and determines the number of shards.
    """
    if fan_out < 2:
        raise ValueError(f"the fan-out must be at least 2, not {fan_out}")
    spark = chunks.sparkSession
    num_partitions = shuffle_partition_count(spark)
    hop = _Hop.first(
        num_partitions * (num_tokens // (num_partitions * _SHARD_TOKENS) + 1), fan_out
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in Chunk.all_of(batches):
            ngrams, counts = np.unique(chunk.grams(order), return_counts=True)
            sender = chunk.row["chunk"]
            split = chunk.row["part"]
            yield from hop.requests(
                sender, split, ngrams, counts.astype(np.int32)
            ).to_batches()

    requests = chunks.drop("keys").mapInArrow(
        build_requests, _REQUEST_SCHEMA.format("int")
    )
    schema = "chunk bigint, distinct bigint, counts binary, retained binary"
    chunk_counts = (
        _resolve_requests(requests, hop)
        .groupBy("sender")
        .applyInArrow(_gather_chunk_counts, schema)
    )
    with settings(spark, _LOW_RESOURCE_CONF):
        materialized = materialize(chunk_counts, f"{order}-gram-counts")
    return materialized.withColumnsRenamed(
        {name: f"{name}_{order}" for name in ("counts", "retained")}
    )
