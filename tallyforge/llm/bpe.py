"""Byte-level BPE encoding and decoding using the merge ranks from a tiktoken file.

Text is pre-tokenized into pieces with a regex. Within a piece, the lowest-ranked adjacent pair is
merged (leftmost on ties) until no pair forms a token. A segment tree over the byte positions keeps
that pair at its root, and each merge updates three leaves, so a piece of n bytes takes O(n log n).
Each task deduplicates the pieces in a batch of texts before encoding them. Merges are vectorized
across pieces while many remain, and the last few pieces are finished in a scalar loop.
"""

import base64
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size

from tallyforge.llm.arrays import lengths_to_offsets, list_array, concat_ranges
from tallyforge.llm.texts import (
    SLICE_BYTES,
    binary_array,
    flatten_bytes,
    map_texts,
    slice_by_size,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = np.iinfo(np.int32).max
_ENCODED_SLICE_BYTES = 4 << 20
_MIN_VECTORIZED_PIECES = 8
_MAX_BATCH_PIECES = 1 << 12
_MAX_BATCH_LEAVES = 1 << 20


class _SegmentTrees:
    """One min segment tree per row of ranks, keyed by (rank, leaf) so ties go to the leftmost leaf.

    All rows have the same power-of-two width and are stored contiguously at each level.
    """

    def __init__(self, ranks: np.ndarray, width: int):
        self.levels = [ranks << 32 | np.arange(len(ranks))]
        for _ in range(width.bit_length() - 1):
            children = self.levels[-1]
            self.levels.append(np.minimum(children[::2], children[1::2]))
        # Scalar access is several times faster through a memoryview.
        *self._below_roots, self._roots = map(memoryview, self.levels)

    def minima(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leaf for each row that still has a mergeable pair."""
        roots = self.levels[-1]
        roots = roots[roots < _NO_TOKEN << 32]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(self, leaves: np.ndarray, ranks: np.ndarray) -> None:
        """Set the leaves' ranks and propagate the changes up to their roots."""
        nodes, values = leaves, ranks << 32 | leaves
        for level in self.levels[:-1]:
            level[nodes] = values
            values = np.minimum(values, level[nodes ^ 1])
            nodes = nodes >> 1
        self.levels[-1][nodes] = values

    def successive_minima(self) -> Iterator[tuple[int, int]]:
        """For each row, yield its current minimum rank and leaf until no mergeable pair remains."""
        for row in np.flatnonzero(self.levels[-1] < _NO_TOKEN << 32).tolist():
            while (root := self._roots[row]) >> 32 != _NO_TOKEN:
                yield root >> 32, root & 0xFFFFFFFF

    def update_one(self, leaf: int, rank: int) -> None:
        """Set one leaf's rank and propagate it upward, stopping at the first unchanged node."""
        node, value = leaf, rank << 32 | leaf
        for level in self._below_roots:
            if level[node] == value:
                return
            level[node] = value
            value = min(value, level[node ^ 1])
            node = node >> 1
        self._roots[node] = value


def _apply_merge(parts, prev_idx, next_idx, left, merged_rank):
    """Merge the pair at ``left`` (scalar or array), unlink the right part and return its index."""
    right = next_idx[left]
    successor = next_idx[right]
    parts[left], parts[right] = merged_rank, _NO_TOKEN
    next_idx[left], prev_idx[successor] = successor, left
    return right


@dataclass(frozen=True)
class ByteTokenizer:
    """Byte-level BPE tokenizer. Stores token bytes by rank and the rank of each mergeable pair."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteTokenizer":
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def of(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "ByteTokenizer":
        """Build a tokenizer from a token-to-rank mapping, which must include all single bytes."""
        by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary())
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pairs, pair_ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_TOKEN)]
        ).T.copy()
        byte_ranks = np.array([ranks[bytes([value])] for value in range(256)])
        return cls(tokens, byte_ranks, pairs, pair_ranks, pattern)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], _NO_TOKEN
        )

    def _merge(self, parts: np.ndarray, width: int) -> None:
        """Merge rows of ``width`` parts in place. Each row must end in at least one ``_NO_TOKEN``.

        A merged token is stored at its first byte's index; its other positions get ``_NO_TOKEN``.
        """
        positions = np.arange(len(parts))
        prev_idx = np.roll(positions, 1)
        next_idx = np.roll(positions, -1)
        trees = _SegmentTrees(self._rank_of(parts, parts[next_idx]), width)
        merged_ranks, left = trees.minima()
        while len(left) >= _MIN_VECTORIZED_PIECES:
            right = _apply_merge(parts, prev_idx, next_idx, left, merged_ranks)
            changed = np.concatenate((prev_idx[left], left, right))
            trees.update(
                changed, self._rank_of(parts[changed], parts[next_idx[changed]])
            )
            merged_ranks, left = trees.minima()
        self._finish(trees, *map(memoryview, (parts, prev_idx, next_idx)))

    def _finish(
        self,
        trees: _SegmentTrees,
        parts: memoryview,
        prev_idx: memoryview,
        next_idx: memoryview,
    ) -> None:
        """Apply the remaining merges one at a time, as NumPy overhead dominates on tiny arrays."""
        pairs = memoryview(self.pairs)
        ranks = memoryview(self.pair_ranks)
        for merged_rank, left in trees.successive_minima():
            trees.update_one(
                _apply_merge(parts, prev_idx, next_idx, left, merged_rank), _NO_TOKEN
            )
            # Update the current minimum's leaf last, so only that update propagates to the root.
            for leaf in (prev_idx[left], left):
                pair_key = parts[leaf] << 32 | parts[next_idx[leaf]]
                index = bisect_left(pairs, pair_key)
                trees.update_one(
                    leaf, ranks[index] if pairs[index] == pair_key else _NO_TOKEN
                )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        byte_ids = self.byte_ranks[np.frombuffer(data, np.uint8)]
        whole_piece_ids = (
            pc.index_in(pieces, self.tokens).fill_null(_NO_TOKEN).to_numpy()
        )
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        ids[starts] = whole_piece_ids
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            bucket = np.flatnonzero((widths == width) & (whole_piece_ids == _NO_TOKEN))
            batch_size = min(_MAX_BATCH_PIECES, max(1, _MAX_BATCH_LEAVES // width))
            for batch_start in range(0, len(bucket), batch_size):
                rows = bucket[batch_start : batch_start + batch_size]
                source_idx = concat_ranges(starts[rows], lengths[rows])
                padded_idx = concat_ranges(np.arange(len(rows)) * width, lengths[rows])
                parts = np.full(len(rows) * width, _NO_TOKEN)
                parts[padded_idx] = byte_ids[source_idx]
                self._merge(parts, width)
                ids[source_idx] = parts[padded_idx]
        token_positions = np.flatnonzero(ids != _NO_TOKEN)
        return list_array(
            ids[token_positions], np.searchsorted(token_positions, offsets)
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        find_pieces = regex.compile(self.pattern).findall
        piece_counts = []

        def pretokenize(text: str) -> list[str]:
            pieces = find_pieces(text, concurrent=False)
            piece_counts.append(len(pieces))
            return pieces

        pieces = chain.from_iterable(map(pretokenize, texts.to_pylist()))
        dict_encoded = pa.array(pieces, pa.large_binary()).dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(
            ids.values, ids.offsets.to_numpy()[lengths_to_offsets(piece_counts)]
        )

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Raises on null or out-of-vocabulary ids."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return binary_array(data, offsets[lengths_to_offsets(lengths)]).cast(
            pa.binary()
        )


def encode(
    docs_df: DataFrame,
    tokenizer: ByteTokenizer,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and the token count ``n_tokens``.

    With ``verify``, the ids are decoded immediately and the job fails if a text does not
    round-trip, for example because the split pattern skips characters.

    Special-token strings are encoded as ordinary text. Texts are never truncated, and null or empty
    texts produce no ids. Duplicate rows are preserved, existing columns with the output names are
    overwritten, and empty input gives empty output. No shuffle is required.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode_texts(texts)
        if verify and tokenizer.decode_ids(ids) != texts.cast(pa.binary()):
            raise ValueError("a text does not come back from its tokens")
        return ids

    ids = map_texts(text_col, encode_batch, "array<int>", _ENCODED_SLICE_BYTES)
    encoded_df = docs_df.withColumn("token_ids", ids)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


def decode_tokens(tokenizer: ByteTokenizer, ids_col: str = "token_ids") -> Column:
    """Decode a column of token id arrays to bytes. Null or empty arrays decode to empty bytes."""

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.list_value_length(id_lists).fill_null(0), SLICE_BYTES)
        return pa.concat_arrays(
            [tokenizer.decode_ids(id_lists[row_slice]) for row_slice in slices]
        )

    return decode(ids_col)


def pack_token_ids(ids_col: str = "token_ids") -> Column:
    """Pack token id arrays as little-endian uint32 values, the format that data loaders expect."""

    @arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        return binary_array(values, 4 * offsets).cast(pa.binary())

    return pack(ids_col)
