"""Batches of texts stored as flat arrays of bytes or words, for vectorized processing without per-row loops."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps everything else to a space.
_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class RaggedArray:
    """The concatenated ``values`` of several texts. Text ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray | pa.Array
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of units (bytes or words) in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each unit belongs to."""
        return lengths_to_segment_ids(self.lengths)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def totals(self, unit_values: np.ndarray) -> np.ndarray:
        """Sum per-unit values within each text."""
        return np.diff(lengths_to_offsets(unit_values)[self.bounds])

    def window_counts(self, window: int) -> np.ndarray:
        """Count the sliding windows of ``window`` units in each text."""
        return np.maximum(self.lengths - window + 1, 0)


class Bytes(RaggedArray):
    """Texts represented as UTF-8 bytes."""

    @classmethod
    def of(cls, texts: pa.Array) -> Bytes:
        """Create a byte view of ``texts``, which must not contain nulls."""
        binaries = texts.cast(pa.binary())
        _, offsets, data = binaries.buffers()
        bounds = np.frombuffer(
            offsets, np.int32, len(binaries) + 1, 4 * binaries.offset
        ).astype(np.int64)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def hashes(self) -> np.ndarray:
        """Return the byte values, which serve as their own hashes."""
        return self.values

    def joined(self, mask: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the bytes selected by ``mask`` into binary values of the given lengths."""
        return to_binary_array(self.values[mask], lengths)

    def stretches(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract the byte spans with the given starts and lengths as binary values. Spans may overlap."""
        data = memoryview(self.values)
        spans = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
        return to_binary_array(
            b"".join(data[start:end] for start, end in spans), lengths
        )


class Words(RaggedArray):
    """Texts represented as words delimited by ASCII whitespace."""

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split ``texts``, which must not contain nulls, into words."""
        strings = texts.cast(pa.binary()).view(pa.string())
        tokens = pc.ascii_split_whitespace(strings)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_word),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        word_bytes = Bytes.of(self.values)
        padded = np.concatenate((word_bytes.values, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(word_bytes.values), "<u8", padded, strides=(1,))
        hashes = np.empty(len(self.values), np.uint64)
        for offset in range(0, len(hashes), _HASH_BATCH_SIZE):
            bounds = word_bytes.bounds[offset : offset + _HASH_BATCH_SIZE + 1]
            n_chunks = (np.diff(bounds) + 7) >> 3
            starts = np.repeat(bounds[:-1], n_chunks) + 8 * concat_ranges(0, n_chunks)
            remaining_bytes = (np.repeat(bounds[1:], n_chunks) - starts).astype(
                np.uint64
            )
            chunks = uint64_view[starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
            hashed = mix64(chunks + remaining_bytes * GOLDEN_GAMMA)
            hashes[offset : offset + _HASH_BATCH_SIZE] = np.add.reduceat(
                hashed, lengths_to_offsets(n_chunks)[:-1]
            )
        return hashes

    def joined(self, mask: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` into space-separated binary values with the given word counts."""
        return _join_words(self.values.filter(mask), lengths)

    def stretches(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract the word spans with the given starts and lengths as binary values. Spans may overlap."""
        return _join_words(self.values.take(concat_ranges(starts, lengths)), lengths)


def normalize_alphanumeric(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces, preserving byte offsets."""
    original = Bytes.of(texts)
    return to_binary_array(
        original.values.tobytes().translate(_ALPHANUMERIC_TABLE), original.lengths
    )


def _join_words(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(words, lengths), " ").view(pa.binary())
