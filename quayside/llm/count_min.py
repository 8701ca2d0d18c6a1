"""Count-min sketch for filtering out windows that are guaranteed to occur only once in a corpus.

Windows are counted by anchor, once per run of windows sharing that anchor. Two occurrences of a window never fall
in the same run, so counts are never underestimated. The sketch only distinguishes unique from repeated windows.

The sketch grows with the corpus, so it is split into fixed-width shards rather than collected or broadcast. Each
partition sends every shard its nonzero cells, along with the runs that need an estimate.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.anchors import AnchorRuns, iter_anchor_runs
from quayside.llm.arrays import to_binary_array, run_start_mask, mix64
from quayside.llm.tasks import text_slices
from quayside.llm.texts import Bytes, Words
from quayside.session import get_shuffle_partitions

DEPTH = 3
# Counters per key in each row. At this ratio, about one key in 300 is overestimated.
COUNTERS_PER_KEY = 6
KEYS_PER_SHARD = 500_000

_MAX_BUFFERED_RUNS = 500_000
# Each entry adds ``count`` to the cells at ``address`` and requests an estimate for a run. A zero count marks
# runs whose keys were already seen in the same partition.
_ENTRY_DTYPE = np.dtype(
    [
        ("address", "<u4"),
        ("count", "u1"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
    ]
)


class CountMinSketch:
    """Counter matrix that hashes each address to one cell per row. Their minimum is an upper bound on its count."""

    def __init__(self, width: int) -> None:
        self._counters = np.zeros((DEPTH, width), np.uint32)

    def merge(self, addresses: np.ndarray, counts: np.ndarray) -> None:
        """Merge in other sketches, given in sparse form as addresses and counts."""
        for row, counters in enumerate(self._counters):
            np.add.at(counters, self._cells(addresses, row), counts.astype(np.uint32))

    def estimate(self, addresses: np.ndarray) -> np.ndarray:
        """Return an upper bound on the count of each address."""
        return np.min(
            [
                counters[self._cells(addresses, row)]
                for row, counters in enumerate(self._counters)
            ],
            axis=0,
        )

    def _cells(self, addresses: np.ndarray, row: int) -> np.ndarray:
        return (
            mix64(addresses.astype(np.uint64) * DEPTH + row) % self._counters.shape[1]
        ).view(np.int64)


def find_candidate_repeats(
    docs: DataFrame,
    unit: type[Bytes | Words],
    window: int,
    anchor_size: int,
    counters_per_key: float = COUNTERS_PER_KEY,
) -> DataFrame:
    """Return runs (``doc_id``, ``start``, ``windows``) covering every repeated window, with few false positives."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    max_units = text_bytes if unit is Bytes else text_bytes / 2
    estimated_keys = 2 * max_units / (window - anchor_size + 2)
    num_shards = max(
        4 * get_shuffle_partitions(docs.sparkSession),
        math.ceil(estimated_keys / KEYS_PER_SHARD),
    )

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in text_slices(batches):
            for runs in iter_anchor_runs(unit.of(batch["text"]), window, anchor_size):
                buffer.append(runs._replace(text=batch["doc_id"].to_numpy()[runs.text]))
                num_buffered += len(runs.key)
                if num_buffered >= _MAX_BUFFERED_RUNS:
                    yield _build_partition_sketch(buffer, num_shards)
                    buffer, num_buffered = [], 0
        if num_buffered:
            yield _build_partition_sketch(buffer, num_shards)

    def merge_and_estimate(sketches: pa.Table) -> pa.Table:
        entries = Bytes.of(sketches["entries"].combine_chunks()).values.view(
            _ENTRY_DTYPE
        )
        merged = CountMinSketch(math.ceil(counters_per_key * len(entries)))
        merged.merge(entries["address"], entries["count"])
        repeated = entries[
            (entries["count"] == 0) | (merged.estimate(entries["address"]) > 1)
        ]
        return pa.table(
            {name: repeated[name].copy() for name in ("doc_id", "start", "windows")}
        )

    sketches = docs.mapInArrow(sketch_partition, "shard bigint, entries binary")
    return sketches.groupBy("shard").applyInArrow(
        merge_and_estimate, "doc_id bigint, start int, windows int"
    )


def _build_partition_sketch(runs: list[AnchorRuns], num_shards: int) -> pa.RecordBatch:
    """Build the entries for each shard. To avoid skew, only a key's first run is routed to that key's shard."""
    keys, doc_ids, starts, windows = map(np.concatenate, zip(*runs, strict=True))
    counts = np.zeros(len(keys), np.uint8)
    _, first_indexes, occurrences = np.unique(
        keys, return_index=True, return_counts=True
    )
    counts[first_indexes] = np.minimum(occurrences, 2)

    # Runs with an already-seen key need no estimate, so adjacent ones merge into one entry that can go to any shard.
    entry_idx = np.flatnonzero(
        (counts > 0) | np.roll(counts > 0, 1) | run_start_mask(doc_ids)
    )
    entries = np.empty(len(entry_idx), _ENTRY_DTYPE)
    for name, column in {
        "address": keys,
        "count": counts,
        "doc_id": doc_ids,
        "start": starts,
    }.items():
        entries[name] = column[entry_idx]
    entries["windows"] = np.add.reduceat(windows, entry_idx)
    shard_keys = np.where(
        counts[entry_idx] > 0,
        keys[entry_idx],
        mix64(mix64(doc_ids[entry_idx]) + starts[entry_idx].astype(np.uint64)),
    )
    entry_shards = ((shard_keys >> 32) % num_shards).view(np.int64)

    shard_ids, shard_sizes = np.unique(entry_shards, return_counts=True)
    packed = to_binary_array(
        entries[np.argsort(entry_shards)].view(np.uint8),
        shard_sizes * _ENTRY_DTYPE.itemsize,
    )
    return pa.record_batch({"shard": shard_ids, "entries": packed})
