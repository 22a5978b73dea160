"""Count the BPE tokens in every prefix of a word using dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that encoding their concatenation yields the same two tokens. The last token of a prefix is thus the
unique suffix compatible with the last token of the preceding prefix, and adds one to that prefix's
token count. Each prefix depends only on shorter ones, so prefixes of equal length are solved in a
batch, and prefixes shared between words are deduplicated.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyforge.llm.arrays import concat_ranges
from tallyforge.llm.texts import flatten_bytes

# Token IDs follow creation order: bytes, then end-of-word bytes, then merges by rank.
WORD_END, FIRST_MERGE = 256, 512

_NO_TOKEN, _NEVER = -1, 1 << 62
_MAX_VECTORIZED_LENGTH = 32
_PREFIX_BATCH_SIZE = 1 << 16
_PAIR_CACHE_SIZE = 1 << 16


class _PrefixIndex:
    """An index of the prefixes of sorted words, with IDs assigned from 1 in topological order.

    ID 0 is the empty prefix. ``numbers`` holds the ID of the prefix ending at each byte.
    """

    def __init__(self, words: pa.Array):
        data, offsets = flatten_bytes(words)
        self.data = np.frombuffer(data, np.uint8)
        word_lengths = np.diff(offsets)
        lengths = concat_ranges(1, word_lengths)
        prev_lengths = np.repeat(np.append(0, word_lengths)[:-1], word_lengths)
        is_mismatch = self.data != self.data[np.arange(len(data)) - prev_lengths]
        mismatch_counts = np.cumsum(
            is_mismatch | (lengths > np.minimum(prev_lengths, _MAX_VECTORIZED_LENGTH))
        )
        is_new = mismatch_counts > np.repeat(
            np.append(0, mismatch_counts)[offsets[:-1]], word_lengths
        )
        levels = np.minimum(lengths, _MAX_VECTORIZED_LENGTH + 1).astype(np.uint8)
        by_level = np.argsort(levels, kind="stable")
        self.numbers = np.empty(len(data), np.int64)
        self.numbers[by_level] = np.cumsum(is_new[by_level])
        ends = by_level[is_new[by_level]]
        self.ends = np.append(0, ends)
        self.lengths = np.append(0, lengths[ends])
        self.level_starts = 1 + np.searchsorted(
            levels[ends], np.arange(1, _MAX_VECTORIZED_LENGTH + 2)
        )

    def shortened(self, prefix_ids: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
        """Return the IDs of the prefixes left after removing the last ``num_bytes`` bytes."""
        return np.where(
            self.lengths[prefix_ids] > num_bytes,
            self.numbers[self.ends[prefix_ids] - num_bytes],
            0,
        )


def _iter_index_batches(start: int, stop: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, stop, _PREFIX_BATCH_SIZE):
        yield np.arange(batch_start, min(batch_start + _PREFIX_BATCH_SIZE, stop))


class PrefixCounter:
    """A prefix token counter backed by a BPE merge table and a trie of reversed tokens.

    Tokens are either inner (the word continues) or final (end of word).
    """

    def __init__(self, merges: list[tuple[int, int]]):
        self._lefts, self._rights = np.array([(0, 0)] * FIRST_MERGE + merges).T.copy()
        self._merges = pd.Index((self._lefts << 32 | self._rights)[FIRST_MERGE:])
        vocabulary = [bytes([token % 256]) for token in range(FIRST_MERGE)]
        is_final = [token >= WORD_END for token in range(FIRST_MERGE)]
        for left, right in merges:
            vocabulary.append(vocabulary[left] + vocabulary[right])
            is_final.append(is_final[right])
        self._sizes = np.array(list(map(len, vocabulary)))

        # A token is unreachable if an earlier merge crosses the boundary between its two parts.
        reachable = self._stay_apart(
            self._lefts, self._rights, np.arange(len(vocabulary))
        )
        for token, (left, right) in enumerate(merges, FIRST_MERGE):
            reachable[token] &= reachable[left] and reachable[right]
        token_ids = {
            (vocabulary[token_id], is_final[token_id]): token_id
            for token_id in np.flatnonzero(reachable)
        }
        suffixes = {
            token_bytes[start:]
            for token_bytes in vocabulary
            for start in range(len(token_bytes))
        }
        nodes = {b"": 0}
        edges = []
        longest_matches = [(_NO_TOKEN, _NO_TOKEN)]
        for suffix in sorted(suffixes, key=len):
            parent, nodes[suffix] = nodes[suffix[1:]], len(nodes)
            inner, final = longest_matches[parent]
            edges.append(parent << 8 | suffix[0])
            longest_matches.append(
                (
                    token_ids.get((suffix, False), inner),
                    token_ids.get((suffix, True), final),
                )
            )
        self._edges = pd.Index(edges)
        self._longest = np.array(longest_matches, np.int32)
        parents = [nodes[token_bytes[1:]] for token_bytes in vocabulary]
        self._next_shorter = self._longest[parents, np.array(is_final, int)]

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, merge_limit=_NEVER
    ) -> np.ndarray:
        """Check that no merge before ``merge_limit`` crosses each pair's boundary during encoding.

        Merges adjacent to the boundary are undone in reverse order, down to single bytes.
        """
        compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            rank = self._merges.get_indexer(left << 32 | right)
            crosses_boundary = (rank >= 0) & (FIRST_MERGE + rank < merge_limit)
            compatible[rows[crosses_boundary]] = False
            pending = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= FIRST_MERGE)
            )
            rows = rows[pending]
            left = left[pending]
            right = right[pending]
            merge_limit = np.maximum(left, right + 1)
            is_left_later = left > right
            left = np.where(is_left_later, self._rights[left], left)
            right = np.where(is_left_later, right, self._lefts[right])
        return compatible

    def _longest_suffixes(self, prefixes: _PrefixIndex) -> np.ndarray:
        """Return the longest inner token and the longest final token that each prefix ends with."""
        nodes = np.zeros(len(prefixes.ends), np.int64)
        for prefix_ids in _iter_index_batches(1, len(nodes)):
            depth = 0
            while len(prefix_ids):
                edges = (
                    nodes[prefix_ids] << 8
                    | prefixes.data[prefixes.ends[prefix_ids] - depth]
                )
                children = self._edges.get_indexer(edges) + 1
                depth = depth + 1
                prefix_ids = prefix_ids[children > 0]
                nodes[prefix_ids] = children[children > 0]
                prefix_ids = prefix_ids[prefixes.lengths[prefix_ids] > depth]
        return self._longest[nodes].T

    def _last_tokens(
        self,
        prefixes: _PrefixIndex,
        prefix_ids: np.ndarray,
        longest_matches: np.ndarray,
        last_tokens: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each prefix's last token and preceding prefix ID, once shorter ones are solved."""
        tokens = longest_matches[prefix_ids].astype(np.int64)
        prev_ids = np.empty_like(prefix_ids)
        rows = np.arange(len(prefix_ids))
        while len(rows):
            prev_ids[rows] = prefixes.shortened(
                prefix_ids[rows], self._sizes[tokens[rows]]
            )
            rows = rows[~self._stay_apart(last_tokens[prev_ids[rows]], tokens[rows])]
            tokens[rows] = self._next_shorter[tokens[rows]]
        return tokens, prev_ids

    def _solve_singly(
        self,
        prefixes: _PrefixIndex,
        longest_inner: np.ndarray,
        last_tokens: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Solve long prefixes in a scalar loop, since too few share a length to vectorize."""
        merge_ids = dict(
            zip(
                self._merges.tolist(), range(FIRST_MERGE, len(self._sizes)), strict=True
            )
        )
        tables = self._lefts, self._rights, self._sizes, self._next_shorter
        lefts, rights, sizes, next_shorter = map(memoryview, tables)
        prefix_ids = memoryview(prefixes.numbers)
        ends = memoryview(prefixes.ends)
        lengths, longest_inner, last_tokens, counts = map(
            memoryview, (prefixes.lengths, longest_inner, last_tokens, counts)
        )

        @lru_cache(_PAIR_CACHE_SIZE)
        def is_compatible(left: int, right: int) -> bool:
            merge_limit = _NEVER
            while merge_ids.get(left << 32 | right, merge_limit) >= merge_limit:
                if left < FIRST_MERGE and right < FIRST_MERGE:
                    return True
                merge_limit = max(left, right + 1)
                left, right = (
                    (rights[left], right) if left > right else (left, lefts[right])
                )
            return False

        for prefix_id in range(prefixes.level_starts[-1], len(ends)):
            token = longest_inner[prefix_id]
            while True:
                prev_id = (
                    prefix_ids[ends[prefix_id] - sizes[token]]
                    if lengths[prefix_id] > sizes[token]
                    else 0
                )
                if is_compatible(last_tokens[prev_id], token):
                    break
                token = next_shorter[token]
            last_tokens[prefix_id], counts[prefix_id] = token, counts[prev_id] + 1

    def counts(self, words: pa.Array) -> np.ndarray:
        """Return the token count of every byte prefix of sorted words, encoded as a full word."""
        prefixes = _PrefixIndex(words)
        longest_inner, longest_final = self._longest_suffixes(prefixes)
        last_tokens = np.full(len(longest_inner), _NO_TOKEN)
        inner_counts, counts = np.zeros((2, len(longest_inner)), np.int32)
        for level in pairwise(prefixes.level_starts):
            for prefix_ids in _iter_index_batches(*level):
                last_tokens[prefix_ids], prev_ids = self._last_tokens(
                    prefixes, prefix_ids, longest_inner, last_tokens
                )
                inner_counts[prefix_ids] = inner_counts[prev_ids] + 1
        if prefixes.level_starts[-1] < len(longest_inner):
            self._solve_singly(prefixes, longest_inner, last_tokens, inner_counts)
        for prefix_ids in _iter_index_batches(1, len(longest_final)):
            _, prev_ids = self._last_tokens(
                prefixes, prefix_ids, longest_final, last_tokens
            )
            counts[prefix_ids] = inner_counts[prev_ids] + 1
        return counts[prefixes.numbers]
