"""Byte-level substring deduplication using suffix arrays."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from quayside.llm.repeats import MAX_GROUP_PIECES, RepeatRemovalPolicy, remove_repeats
from quayside.llm.suffix_array import build_suffix_arrays
from quayside.llm.texts import Bytes


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    keep_first: bool = True,
    max_group_pieces: int = MAX_GROUP_PIECES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Without ``keep_first``, the earliest is removed too.
    Substrings may overlap, never cross document boundaries, and are all evaluated against the original input.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` spans (``start``, exclusive ``end``) and
    the ``kept`` bytes, which are binary because a span boundary may split a multi-byte character.

    No corpus-wide suffix array is built. :mod:`quayside.llm.repeats` co-locates the pieces of text that may contain
    equal substrings, and each task builds suffix arrays for its own pieces. The result is exact.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts are processed in
    blocks. Rows are deduplicated by id, keeping the lexicographically greatest text. Rows with a null id and extra
    columns are ignored. Empty input produces empty output.
    """
    policy = RepeatRemovalPolicy(
        Bytes, min_bytes, keep_first, _classify_by_suffix_order, max_group_pieces
    )
    return remove_repeats(docs, policy).withColumnRenamed("n_units", "n_bytes")


def _classify_by_suffix_order(
    groups: Bytes, starts: np.ndarray, length: int
) -> np.ndarray:
    """Assign the same class id to equal windows, which are adjacent in their group's suffix array."""
    window_idx_by_offset = np.full(len(groups.values), -1)
    window_idx_by_offset[starts] = np.arange(len(starts))
    order = window_idx_by_offset[build_suffix_arrays(groups)]
    order = order[order >= 0]
    sorted_windows = sliding_window_view(groups.values, length)[starts[order]]
    class_ids = np.zeros(len(starts), np.int64)
    class_ids[order[1:]] = np.cumsum(
        (sorted_windows[1:] != sorted_windows[:-1]).any(axis=1)
    )
    return class_ids
