"""Helpers for ragged arrays, stored as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row sequentially, so adjacent rows cannot affect its floating-point result."""
    return np.bincount(row_indices(offsets), values, len(offsets) - 1).astype(
        np.float64
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the index of each input hash among them.

    ``sort`` is several times faster than ``argsort``, so each index is packed into the low bits of
    its hash. A second sort fixes the few positions where the overwritten bits determine the order.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = packed.view(np.int64) & (1 << index_bits) - 1
    nearly_sorted = hashes[order]
    fixup_order = np.argsort(nearly_sorted, kind="stable")
    sorted_hashes = nearly_sorted[fixup_order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty(len(hashes), np.int64)
    inverse[order[fixup_order]] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse


def combine_hashes(prefix_hashes: np.ndarray, last_hashes: np.ndarray) -> np.ndarray:
    """Combine the hashes of each sequence's prefix and last element into a 64-bit hash."""
    # The multipliers and shifts come from the SplitMix64 finalizer.
    mixed = (prefix_hashes ^ (prefix_hashes >> 30)) * np.uint64(
        0xBF58476D1CE4E5B9
    ) + last_hashes
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
