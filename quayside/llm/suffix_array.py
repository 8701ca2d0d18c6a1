"""Non-recursive suffix array construction that groups suffixes by their longest Lyndon prefix.

The algorithm follows Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016). Each
suffix is finalized once and moves at most one other to a new group. Groups are split and emitted by integer keys,
as in Bertram, Ellert and Fischer, "Lyndon Words Accelerate Suffix Sorting" (2021), so no strings are compared.

Groups within a text must be processed sequentially, but texts are independent. Each iteration therefore processes
the next group of every text at once, using vectorized operations.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quayside.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    lengths_to_segment_ids,
    concat_ranges,
)
from quayside.llm.texts import Bytes


class _FinalizedGroups(NamedTuple):
    """One finalized group per text, with the ``ranks`` that the groups occupy.

    Each of the ``suffixes`` consists of repetitions of its group's prefix followed by the smaller suffix ``rest``.
    Its ``tier`` is a sort key that increases with the group and with the number of repetitions.
    """

    ranks: np.ndarray
    suffixes: np.ndarray
    tier: np.ndarray
    rest: np.ndarray


def build_suffix_arrays(texts: Bytes) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as offsets into ``texts.values``."""
    # Prepend a sentinel smaller than any byte to each text, so no prefix extends into the next text.
    symbols = np.insert(texts.values.astype(np.uint16) + 1, texts.bounds[:-1], 0)
    text_ids = lengths_to_segment_ids(texts.lengths + 1)
    suffix_ranks = np.zeros(len(symbols) + 1, np.int64)
    for ranks, suffixes, tier, rest in reversed(
        list(_lyndon_groups(symbols, text_ids))
    ):
        suffix_ranks[suffixes[(tier << 32 | suffix_ranks[rest]).argsort()]] = ranks
    suffix_array = np.empty(len(texts.values), np.int64)
    suffix_array[(suffix_ranks[:-1] - text_ids - 1)[symbols > 0]] = np.arange(
        len(suffix_array)
    )
    return suffix_array


def _lyndon_groups(
    symbols: np.ndarray, text_ids: np.ndarray
) -> Iterator[_FinalizedGroups]:
    """Yield each text's suffixes grouped by longest Lyndon prefix, in descending prefix order.

    A finalized group's prefix is appended to the prefix of each member's previous smaller suffix. All greater
    suffixes are finalized by then, so that suffix is the member's predecessor in a linked list of pending suffixes.
    """
    groups = _SuffixGroups(symbols, text_ids)
    prev_suffix = np.arange(-1, len(symbols))
    next_suffix = np.arange(1, len(symbols) + 1)
    ends = np.flatnonzero(np.append(symbols, 0) == 0)[1:]
    # A sentinel's rank equals its position, and a text is complete when only its sentinel remains.
    while (is_active := symbols[ends - 1] > 0).any():
        ends = ends[is_active]
        current_groups = groups.ending_at[ends]
        suffixes = groups.members(current_groups)
        sizes = ends - current_groups

        # Members that are adjacent in the linked list share their previous smaller suffix.
        predecessors = prev_suffix[suffixes]
        indices = np.arange(len(suffixes))
        run_starts, run_lengths = _runs_from_breaks(predecessors[1:] != suffixes[:-1])
        last_in_run = run_starts + run_lengths - 1
        prev_smaller = predecessors[run_starts]
        rest = next_suffix[suffixes[last_in_run]]
        next_suffix[prev_smaller], prev_suffix[rest] = rest, prev_smaller
        groups.lift(prev_smaller, run_lengths)

        tier = current_groups.repeat(sizes) + last_in_run.repeat(run_lengths) - indices
        yield _FinalizedGroups(
            concat_ranges(current_groups, sizes),
            suffixes,
            tier,
            rest.repeat(run_lengths),
        )
        ends = current_groups


class _SuffixGroups:
    """Groups of suffixes with consecutive ranks, initially grouped by text and first symbol.

    A group is identified by its first rank. Its member list is written once, in text order, and members that have
    since moved to another group are skipped on read.
    """

    def __init__(self, symbols: np.ndarray, text_ids: np.ndarray) -> None:
        tables = np.empty((5, len(symbols) + 1), np.int64)
        (
            self.ending_at,
            self._end_of,
            self._group_of,
            self._list_start,
            self._list_size,
        ) = tables
        self._lists = np.empty(2 * len(symbols), np.int64)
        self._listed = 0
        if len(symbols):
            suffixes = symbols.argsort(kind="stable")
            keys = (text_ids << 32 | symbols)[suffixes]
            run_starts, sizes = _runs_from_breaks(keys[1:] != keys[:-1])
            groups = np.empty_like(sizes)
            order = keys[run_starts].argsort()
            groups[order] = lengths_to_offsets(sizes[order])[:-1]
            self._add(groups, run_starts, sizes, suffixes)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in ``groups``, concatenated group by group."""
        sizes = self._list_size[groups]
        suffixes = self._lists[concat_ranges(self._list_start[groups], sizes)]
        return suffixes[self._group_of[suffixes] == groups.repeat(sizes)]

    def lift(self, suffixes: np.ndarray, repetitions: np.ndarray) -> None:
        """Move suffixes into new groups at the top of their old rank range. More ``repetitions`` rank higher."""
        keys = self._group_of[suffixes] << 32 | repetitions
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, sizes = _runs_from_breaks(keys[1:] != keys[:-1])
        old_groups = keys[run_starts] >> 32
        new_groups = (
            self._end_of[old_groups]
            - keys.searchsorted(old_groups + 1 << 32)
            + run_starts
        )
        is_split_point = run_start_mask(old_groups) & (new_groups > old_groups)
        self._close(old_groups[is_split_point], new_groups[is_split_point])
        self._add(new_groups, run_starts, sizes, suffixes[order])

    def _add(
        self,
        groups: np.ndarray,
        run_starts: np.ndarray,
        sizes: np.ndarray,
        suffixes: np.ndarray,
    ) -> None:
        self._close(groups, groups + sizes)
        self._group_of[suffixes] = groups.repeat(sizes)
        self._list_start[groups], self._list_size[groups] = (
            self._listed + run_starts,
            sizes,
        )
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)

    def _close(self, groups: np.ndarray, ends: np.ndarray) -> None:
        self._end_of[groups], self.ending_at[ends] = ends, groups


def _runs_from_breaks(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths, given a mask of the ``breaks`` between adjacent items."""
    bounds = np.concatenate(([True], breaks, [True])).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]
