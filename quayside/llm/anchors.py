"""Anchors (minimizers) for grouping overlapping text windows so they can be shuffled together.

A window's anchor is its fixed-length n-gram with the minimum hash. It depends only on the window's contents,
so identical windows have identical anchors. Adjacent windows usually share an anchor, so a text has far fewer
same-anchor runs than windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quayside.llm.arrays import run_start_mask, spans_to_mask, mix64, rolling_hashes
from quayside.llm.texts import Bytes, Words

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_BITS = 24


class AnchorRuns(NamedTuple):
    """Runs of ``windows`` consecutive windows with anchor hash ``key``, from offset ``start`` in text index ``text``."""

    key: np.ndarray
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def iter_anchor_runs(
    units: Bytes | Words, window_size: int, anchor_size: int
) -> Iterator[AnchorRuns]:
    """Yield anchor runs that cover every window exactly once. A run may be split across batches."""
    values = units.hashes()
    text_starts = units.bounds[:-1]
    is_window_start = spans_to_mask(
        text_starts, text_starts + units.window_counts(window_size), len(values)
    )
    for offset in range(0, len(values) - window_size + 1, _WINDOW_BATCH_SIZE):
        hashes = rolling_hashes(
            values[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1], anchor_size
        )
        min_positions = _sliding_argmin(hashes, window_size - anchor_size + 1)
        anchors = np.where(
            is_window_start[offset : offset + len(min_positions)], min_positions, -1
        )
        starts = np.flatnonzero(run_start_mask(anchors))
        lengths = np.diff(starts, append=len(anchors))
        starts, lengths = (column[anchors[starts] >= 0] for column in (starts, lengths))
        text_ids = units.text_at(offset + starts)
        yield AnchorRuns(
            mix64(hashes[anchors[starts]]),
            text_ids,
            offset + starts - text_starts[text_ids],
            lengths,
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window of size ``width``."""
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & position_mask).view(np.int64)
