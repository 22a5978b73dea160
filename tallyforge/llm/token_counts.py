"""Exact BPE token counts for every prefix of a text, computed by dynamic programming.

``prefix_counts`` handles the prefixes of each distinct word, and a cumulative sum extends the
counts to whole texts. The resulting array supports truncation and token budget queries in native
Spark expressions, without re-encoding.

The tokenizer is a BPE with an end-of-word suffix, loaded from a Hugging Face ``tokenizer.json``. It
applies NFC normalization and lowercasing, pre-tokenizes with a regex, and marks the last byte of
each match.
"""

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    least,
    lit,
    size,
    substring,
    transform,
    when,
)

from tallyforge.llm.arrays import lengths_to_offsets, list_array, concat_ranges
from tallyforge.llm.prefix_counts import FIRST_MERGE, PrefixCounter
from tallyforge.llm.texts import binary_array, flatten_bytes, map_texts

_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LONG_CONTRACTIONS = [b"'re", b"'ve", b"'ll"]
_WHITE_SPACE = "".join(regex.findall(r"\s", "".join(map(chr, range(0x3001)))))
_SEGMENT_PATTERNS = (regex.compile(r"\S+|\s+"), regex.compile(r"\X"))
_SLICE_BYTES = 4 << 20


def _byte_alphabet() -> list[str]:
    """Map printable bytes to themselves and the rest to consecutive characters from U+0100."""
    unprintable = [
        value
        for value in range(256)
        if value <= 0x20 or 0x7F <= value <= 0xA0 or value == 0xAD
    ]
    return [
        chr(256 + unprintable.index(value) if value in unprintable else value)
        for value in range(256)
    ]


@dataclass(frozen=True)
class WordTokenizer:
    """A BPE tokenizer's merge pairs in rank order and its special tokens."""

    merges: list[tuple[int, int]]
    specials: list[str]

    @classmethod
    def load(cls, path: str) -> "WordTokenizer":
        """Load a ``tokenizer.json`` of the type described above. Only the driver needs the file."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        suffix = spec["model"].get("end_of_word_suffix")
        normalizers = [
            step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
        ]
        pretokenizer_matches = json.dumps(_PRETOKENIZE_PATTERN) in json.dumps(
            spec["pre_tokenizer"]
        )
        if not (suffix and normalizers == _NORMALIZERS and pretokenizer_matches):
            raise ValueError(f"{path} is no lower-casing BPE with word ends")
        base_tokens = [
            char + ending for ending in ("", suffix) for char in _byte_alphabet()
        ]
        token_ids = {token: token_id for token_id, token in enumerate(base_tokens)}
        merges = []
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token_ids[left + right] = FIRST_MERGE + len(merges)
            merges.append((token_ids[left], token_ids[right]))
        return cls(merges, [token["content"] for token in spec["added_tokens"]])


def _split_for_normalisation(
    segment: str, depth: int = 0
) -> Iterator[tuple[int, str, bool]]:
    """Split text until each part is a single grapheme or keeps its offsets when normalized.

    Yields each part's original length, its normalized form, and whether it can be split further.
    """
    composed = unicodedata.normalize("NFC", segment)
    # The tokenizer lowercases one character at a time, so the final-sigma rule does not apply.
    normalized = composed.replace("Σ", "σ").lower()
    splittable = composed == segment and len(normalized) == len(segment)
    if splittable or depth == len(_SEGMENT_PATTERNS):
        yield len(segment), normalized, splittable
    else:
        for part in _SEGMENT_PATTERNS[depth].findall(segment):
            yield from _split_for_normalisation(part, depth + 1)


class _TextTokenCounter:
    """Computes an array of prefix token counts for each text."""

    def __init__(self, tokenizer: WordTokenizer):
        self.counter = PrefixCounter(tokenizer.merges)
        special_patterns = map(
            regex.escape, sorted(tokenizer.specials, key=len, reverse=True)
        )
        self.specials = regex.compile(f"({'|'.join(special_patterns) or '(*FAIL)'})")
        self.pieces = regex.compile(rf"\s*+(?:{_PRETOKENIZE_PATTERN})|\s+")

    def _steps(self, normalized: str) -> np.ndarray:
        """Return the token count delta for each byte of a normalized text."""
        pretokens = pa.array(
            self.pieces.findall(normalized, concurrent=False), pa.large_string()
        )
        trimmed = pc.utf8_ltrim(pretokens, _WHITE_SPACE).cast(pa.large_binary())
        vocabulary = pc.unique(trimmed).sort()
        offsets = flatten_bytes(vocabulary)[1]
        counts = self.counter.counts(vocabulary)
        # Without its last letter, a contraction tokenizes as an apostrophe and a word.
        is_contraction = pc.is_in(
            vocabulary, pa.array(_LONG_CONTRACTIONS, vocabulary.type)
        )
        counts[offsets[:-1][is_contraction.to_numpy(zero_copy_only=False)] + 1] = 2
        deltas = np.diff(counts, prepend=0).astype(np.int32)
        deltas[offsets[offsets < len(deltas)]] = 1
        trimmed_deltas = list_array(deltas, offsets).take(
            pc.index_in(trimmed, vocabulary)
        )
        pretoken_offsets = flatten_bytes(pretokens)[1]
        lengths = pc.binary_length(trimmed).to_numpy()
        padded = np.zeros(pretoken_offsets[-1], np.int32)
        padded[concat_ranges(pretoken_offsets[1:] - lengths, lengths)] = (
            trimmed_deltas.values
        )
        return padded

    def _running_counts(self, normalized: str) -> np.ndarray:
        """Return the cumulative token count before each character and at the end of the text.

        The text must start with a space. Pre-tokens never span a space, so only the distinct
        space-delimited segments are pre-tokenized.
        """
        data = np.frombuffer(f"{normalized} ".encode(), np.int8)
        words = binary_array(data, np.flatnonzero(data == ord(" "))).dictionary_encode()
        vocabulary_bytes, offsets = flatten_bytes(words.dictionary)
        deltas = list_array(self._steps(vocabulary_bytes.decode()), offsets).take(
            words.indices
        )
        cumulative = np.cumulative_sum(
            deltas.values.to_numpy(), dtype=np.int32, include_initial=True
        )
        is_char_start = data >= -0x40
        return cumulative[is_char_start]

    def _normalized(self, text: str) -> tuple[str, np.ndarray | None]:
        """Return the normalized text and a map from original to normalized character offsets.

        The map is None if all offsets are unchanged, and holds -1 where the text cannot be split.
        """
        parts = []
        for index, segment in enumerate(self.specials.split(text)):
            # Replace each special token with a space-padded digit, which also counts as one token.
            parts += (
                [(len(segment), " 0 ", False)]
                if index % 2
                else _split_for_normalisation(segment)
            )
        normalized = "".join(part for _, part, _ in parts)
        if all(splittable for _, _, splittable in parts):
            return normalized, None
        offset_map = [0]
        for length, part, splittable in parts:
            end = offset_map[-1] + len(part)
            offset_map += (
                range(offset_map[-1] + 1, end + 1)
                if splittable
                else [*[-1] * (length - 1), end]
            )
        return normalized, np.array(offset_map)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        normalized, offset_maps = zip(
            *map(self._normalized, texts.to_pylist()), strict=True
        )
        cumulative = self._running_counts(" ".join(["", *normalized]))
        counts_per_text = []
        offsets = lengths_to_offsets([1 + len(text) for text in normalized])
        for (start, end), offset_map in zip(
            pairwise(offsets), offset_maps, strict=True
        ):
            counts = cumulative[start + 1 : end + 1] - cumulative[start]
            counts_per_text.append(
                counts
                if offset_map is None
                else np.where(offset_map < 0, -1, counts[offset_map])
            )
        flat = np.concatenate(counts_per_text)
        return list_array(
            pa.array(flat, mask=flat < 0),
            lengths_to_offsets(list(map(len, counts_per_text))),
        )


def count_tokens(
    docs: DataFrame, tokenizer: WordTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, the token count of the first i characters for each i.

    No BOS or EOS token is added, and a special token in the text counts as one token. Elements are
    null where the text must not be split: inside a special token, or inside a grapheme that
    normalization rewrites, such as a letter and combining accent composed into one character.

    The array covers texts of any length, and is [0] for null or empty text. Duplicate rows are
    preserved, existing columns with the output names are replaced, and empty input produces empty
    output. No shuffle is required.
    """
    counter = _TextTokenCounter(tokenizer)
    with_counts = docs.withColumn(
        "prefix_tokens", map_texts(text_col, counter, "array<int>", _SLICE_BYTES)
    )
    return with_counts.withColumn(
        "n_tokens", element_at("prefix_tokens", -1).cast("bigint")
    )


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Look up the ``prefix_tokens`` count at ``num_chars``, capped at the text length."""
    return get("prefix_tokens", least(lit(num_chars), size("prefix_tokens") - 1))


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    A longer prefix can have fewer tokens than a shorter one, so all of ``prefix_tokens`` is read.
    """
    valid_lengths = transform(
        "prefix_tokens", lambda count, length: when(count <= budget, length)
    )
    return array_max(valid_lengths)


def truncate_to_budget(budget: Column | int, text_col: str = "text") -> Column:
    """Truncate text to its longest prefix within ``budget`` tokens. Requires ``prefix_tokens``."""
    return substring(text_col, 1, longest_prefix_within(budget))
