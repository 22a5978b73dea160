"""Utilities for processing a text column with NumPy in size-bounded slices of whole texts."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tallyforge.llm.arrays import lengths_to_offsets

SLICE_BYTES = 1 << 20


def clean_text(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each no larger than ``limit`` plus its first row."""
    slice_ids = np.cumsum(sizes.to_numpy() + 1, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*pair) for pair in pairwise([*starts, len(sizes)]))


def map_texts(
    column: str,
    map_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``map_fn`` as an Arrow UDF returning one value per text. Nulls are treated as empty."""

    @arrow_udf(result_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts), slice_bytes):
                yield map_fn(texts[row_slice])

    # Mark the UDF nondeterministic so the optimizer does not rerun it in every dependent filter.
    return map_slices.asNondeterministic()(clean_text(column))


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of each text."""
    _, offsets_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of each text."""
    utf32 = flatten_bytes(texts)[0].decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def build_byte_classes(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of its first matching pattern, or 0 if none."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


NON_WHITESPACE = build_byte_classes(rb"[^\x20\x09-\x0D]")


def split_words(texts: pa.Array, byte_classes: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words with A-Z lowercased, and each text's offsets into it.

    A word is a run of bytes of the same non-zero class (see ``build_byte_classes``).
    """
    data, offsets = flatten_bytes(texts)
    data = data.lower()
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(class_ids) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
    word_bytes = np.frombuffer(data, np.uint8)[class_ids != 0]
    words = binary_array(
        word_bytes,
        lengths_to_offsets(boundaries[word_runs + 1] - boundaries[word_runs]),
    )
    return words, np.searchsorted(boundaries[word_runs], offsets)


def hashed_vocabulary(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words and each word's index into them."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes, encoded.indices.to_numpy()
