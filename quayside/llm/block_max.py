"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index."""

import numpy as np

from quayside.llm.arrays import run_start_mask, concat_ranges

VECTORS_PER_BLOCK = 64

_INITIAL_BLOCKS = 4
# Scores and upper bounds are summed in different orders, so compare them at this precision to allow for rounding error.
_DECIMALS = 12


class BlockMaxIndex:
    """Posting lists for vectors with positive weights, partitioned into blocks of consecutive vectors.

    The maximum weight of each term in a block gives an upper bound on that block's scores. A search scans
    blocks in descending order of upper bound and stops when no remaining block can contain a better match.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ) -> None:
        order = np.lexsort((vector_ids, terms))
        vector_ids = vector_ids[order]
        terms = terms[order]
        self._weights = weights[order]
        blocks, offsets = np.divmod(vector_ids, VECTORS_PER_BLOCK)
        self._places = offsets.astype(np.uint8)
        self._block_count = int(blocks.max(initial=-1)) + 1

        # A run contains the postings for one term within one block.
        starts = np.flatnonzero(run_start_mask(terms) | run_start_mask(blocks))
        self._run_bounds = np.append(starts, len(terms))
        self._run_blocks = blocks[starts]
        self._run_maxima = np.maximum.reduceat(self._weights, starts)
        self._first_runs = np.searchsorted(terms[starts], np.arange(term_count + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by positive dot product, breaking ties by lowest id."""
        run_counts = self._first_runs[terms + 1] - self._first_runs[terms]
        runs = concat_ranges(self._first_runs[terms], run_counts)
        run_weights = np.repeat(weights, run_counts)
        run_blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            run_blocks, run_weights * self._run_maxima[runs], self._block_count
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending_blocks):
            batch = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            slots = np.full(self._block_count, -1)
            slots[batch] = np.arange(len(batch))
            in_batch = slots[run_blocks] >= 0
            scores = self._scores(
                runs[in_batch], run_weights[in_batch], slots[run_blocks[in_batch]]
            )
            slot, offset = np.divmod(np.flatnonzero(scores), VECTORS_PER_BLOCK)
            top_ids = np.append(top_ids, batch[slot] * VECTORS_PER_BLOCK + offset)
            top_scores = np.append(top_scores, scores[scores > 0])
            if len(top_scores) >= k:
                threshold = np.partition(top_scores, -k)[-k]
                top_ids = top_ids[top_scores >= threshold]
                top_scores = top_scores[top_scores >= threshold]
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + 10.0**-_DECIMALS >= threshold
                ]
        order = np.lexsort((top_ids, -top_scores))[:k]
        return top_ids[order], top_scores[order]

    def _scores(
        self, runs: np.ndarray, run_weights: np.ndarray, run_slots: np.ndarray
    ) -> np.ndarray:
        run_lengths = self._run_bounds[runs + 1] - self._run_bounds[runs]
        postings = concat_ranges(self._run_bounds[runs], run_lengths)
        indices = (
            np.repeat(run_slots * VECTORS_PER_BLOCK, run_lengths)
            + self._places[postings]
        )
        return np.bincount(
            indices, np.repeat(run_weights, run_lengths) * self._weights[postings]
        ).round(_DECIMALS)
