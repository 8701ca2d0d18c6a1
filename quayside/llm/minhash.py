"""One-permutation MinHash, LSH bucketing and exact overlap for sets of word shingles."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    factorize,
    distinct,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
)
from quayside.llm.texts import RaggedArray, Words

_PROBE_BATCH_SIZE = 1 << 18
_SIGNATURE_BATCH_SIZE = 512


@dataclass(frozen=True)
class Banding:
    """LSH banding for a signature of ``bands * rows`` bins. Sets that match on every row of a band share a bucket."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_probability: float, max_bins: int = 512
    ) -> "Banding":
        """Return the most selective banding whose false negative rate at ``threshold`` is at most ``miss_probability``."""

        def build_banding(rows: int) -> Banding:
            return cls(
                math.ceil(
                    math.log(miss_probability)
                    / math.log1p(-min(threshold, 0.99) ** rows)
                ),
                rows,
            )

        banding = build_banding(1)
        while (candidate := build_banding(banding.rows + 1)).bins <= max_bins:
            banding = candidate
        return banding

    @property
    def bins(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows

    def buckets(self, sets: RaggedArray) -> np.ndarray:
        """Return one row of LSH bucket keys for each non-empty set of sorted hashes."""
        offsets = distinct(sets.bounds)
        keys = [np.empty((0, self.bands), np.uint64)]
        for start in range(0, len(offsets) - 1, _SIGNATURE_BATCH_SIZE):
            batch_offsets = offsets[start : start + _SIGNATURE_BATCH_SIZE + 1]
            signatures = compute_signatures(
                RaggedArray(
                    sets.values[batch_offsets[0] : batch_offsets[-1]],
                    batch_offsets - batch_offsets[0],
                ),
                self.bins,
            )
            keys.append(
                mix64(signatures ^ mix64(np.arange(self.bins)))
                .reshape(-1, self.bands, self.rows)
                .sum(axis=2)
            )
        return np.concatenate(keys).view(np.int64)


def shingle_hashes(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
    words = Words.of(pc.ascii_lower(texts))
    padded, starts, counts = _pad_for_shingling(words, words.hashes(), shingle_words)
    return _to_sorted_sets(mix64(rolling_hashes(padded, shingle_words)[starts]), counts)


def compute_signatures(sets: RaggedArray, bins: int) -> np.ndarray:
    """Compute one-permutation MinHash signatures of non-empty sets: bin the hash range and keep each bin's minimum.

    An empty bin copies the first non-empty bin in its own random probe sequence, which is the same for all sets.
    This is the optimal densification of Shrivastava (2017).
    """
    slots = sets.owners() * bins + ((sets.values >> 32) * bins >> 32).view(np.int64)
    is_min = run_start_mask(slots)
    signatures = np.zeros(len(sets.lengths) * bins, np.uint64)
    is_filled = np.zeros(len(signatures), bool)
    signatures[slots[is_min]], is_filled[slots[is_min]] = sets.values[is_min], True

    empty_slots = np.flatnonzero(~is_filled)
    num_probes = 0
    while len(empty_slots):
        attempts = np.arange(
            num_probes,
            num_probes + min(num_probes + 1, _PROBE_BATCH_SIZE // len(empty_slots) + 1),
        )
        probe_sequences = (
            (mix64(attempts * bins + np.arange(bins)[:, None]) >> 32) * bins >> 32
        ).view(np.int64)
        bin_indices = empty_slots % bins
        probed_slots = (empty_slots - bin_indices)[:, None] + probe_sequences[
            bin_indices
        ]
        source_slots = probed_slots[
            np.arange(len(empty_slots)), is_filled[probed_slots].argmax(axis=1)
        ]
        found = is_filled[source_slots]
        signatures[empty_slots[found]] = signatures[source_slots[found]]
        empty_slots = empty_slots[~found]
        num_probes = num_probes + len(attempts)
    return signatures.reshape(-1, bins)


def parity_bitmaps(sets: RaggedArray, bitmap_words: int) -> np.ndarray:
    """Build a bitmap of ``bitmap_words * 64`` bits for each set, in which every element toggles one bit.

    Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference.
    """
    bitmaps = np.zeros((len(sets.lengths), bitmap_words), np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        (sets.owners(), (sets.values >> 6) % bitmap_words),
        np.uint64(1) << (sets.values & 63),
    )
    return bitmaps.view(np.int64)


def compute_shingle_overlap(
    left_texts: pa.Array, right_texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact intersection and union sizes of each pair's shingle sets, comparing words, not hashes."""
    encoded = pc.dictionary_encode(pa.concat_arrays([left_texts, right_texts]))
    words = Words.of(pc.ascii_lower(encoded.dictionary))
    padded, starts, counts = _pad_for_shingling(
        words, factorize(words.values) + 1, shingle_words
    )
    shingles = padded[starts]
    for offset in range(1, shingle_words):
        shingles = factorize(shingles << 32 | padded[starts + offset])
    sets = _to_sorted_sets(shingles, counts)
    members = np.split(sets.values, sets.bounds[1:-1])
    left, right = encoded.indices.to_numpy().reshape(2, -1)
    intersection_sizes = [
        len(np.intersect1d(members[a], members[b], assume_unique=True))
        for a, b in zip(left, right, strict=True)
    ]
    return (
        np.array(intersection_sizes, np.int64),
        sets.lengths[left] + sets.lengths[right] - intersection_sizes,
    )


def _pad_for_shingling(
    words: Words, values: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short texts to one shingle. Return the padded word values, shingle offsets and shingle count per text."""
    padded_lengths = np.maximum(words.lengths, shingle_words)
    offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1], values.dtype)
    padded[concat_ranges(offsets[:-1], words.lengths)] = values
    counts = np.where(words.lengths > 0, padded_lengths - shingle_words + 1, 0)
    return padded, concat_ranges(offsets[:-1], counts), counts


def _to_sorted_sets(values: np.ndarray, counts: np.ndarray) -> RaggedArray:
    offsets = lengths_to_offsets(counts)
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    is_first_occurrence = run_start_mask(values) | run_start_mask(
        lengths_to_segment_ids(counts)
    )
    return RaggedArray(
        values[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )
