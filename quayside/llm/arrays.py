"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and for each element that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by a span."""
    lengths = np.diff(
        np.column_stack(merge_spans(starts, ends)).ravel(), prepend=0, append=size
    )
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes, numbered from 0 in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values by repeatedly doubling the window width."""
    hashes = values.astype(np.uint64)
    current_width = 1
    for multiplier in mix64(np.arange((width - 1).bit_length())) | 1:
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        current_width += step
    return hashes * GOLDEN_GAMMA


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and sequence lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a byte buffer and sequence lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.record_batch(fields).to_struct_array()
