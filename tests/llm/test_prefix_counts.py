"""Tests comparing dynamic-programming prefix counts with per-prefix BPE on random merge lists."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from tallyforge.llm.prefix_counts import FIRST_MERGE, WORD_END, PrefixCounter


def generate_merges(rng):
    inner_ids = [*b"ab"]
    final_ids = [WORD_END + byte for byte in b"ab"]
    merges = []
    while len(merges) < 40:
        pair = rng.choice(inner_ids[:8]), rng.choice(inner_ids[:8] + final_ids[:4])
        if pair not in merges:
            (final_ids if pair[1] in final_ids else inner_ids).append(
                FIRST_MERGE + len(merges)
            )
            merges.append(pair)
    return merges


def count_bpe_tokens(word, merges):
    tokens = [*word[:-1], WORD_END + word[-1]]
    ranks = {pair: n for n, pair in enumerate(merges)}
    while matches := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        rank, i = min(matches)
        tokens[i : i + 2] = [FIRST_MERGE + rank]
    return len(tokens)


@pytest.mark.parametrize("seed", range(8))
def test_counts_short_long_and_duplicate_words_with_shared_prefixes(seed):
    rng = random.Random(seed)
    merges = generate_merges(rng)
    stems = [
        b"a" * 70,
        *(bytes(rng.choices(b"aab", k=length)) for length in range(0, 60, 4)),
    ]
    words = sorted(
        stem + suffix for stem in stems for suffix in (b"", b"", b"a", b"bab")
    )
    prefixes = [word[: end + 1] for word in words for end in range(len(word))]
    actual = PrefixCounter(merges).counts(pa.array(words))
    assert actual.tolist() == [count_bpe_tokens(prefix, merges) for prefix in prefixes]


def test_handles_empty_input_and_empty_merge_list():
    counter = PrefixCounter([])
    assert counter.counts(pa.array([], pa.binary())).tolist() == []
    assert counter.counts(pa.array([b"", b"ab"])).tolist() == [1, 2]
