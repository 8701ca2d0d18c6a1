"""Exact deduplication of byte or word windows across a corpus.

1. A count-min sketch filters out most windows as unique. The rest are *candidates* (the ``suspects`` column).
2. Candidates are split into *pieces*, one per run of windows sharing an anchor, so equal windows get the same key.
   Identical pieces are deduplicated before and after the shuffle, keeping the earliest.
3. Pieces with hot keys are split again using longer anchors, up to the full window, to keep groups small.
4. Tasks process complete groups, assign windows to equivalence classes by content, and emit the windows to *retain*
   (the ``spared`` column).
5. Text covered by the remaining candidates is removed from each document.

Hashes are only used to route rows. Window equality is always determined by comparing content.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.anchors import iter_anchor_runs
from quayside.llm.arrays import (
    run_start_mask,
    factorize,
    spans_to_mask,
    to_list_array,
    merge_spans,
    lengths_to_segment_ids,
    concat_ranges,
    to_struct_array,
    mask_to_spans,
)
from quayside.llm.corpus import prepare_documents
from quayside.llm.count_min import COUNTERS_PER_KEY, find_candidate_repeats
from quayside.llm.steps import (
    store,
    materialize_with_count,
    materialize_with_metrics,
    stores_result,
)
from quayside.llm.tasks import map_texts, slice_bounds, text_slices
from quayside.llm.texts import Bytes, Words
from quayside.session import get_shuffle_partitions

MAX_GROUP_PIECES = 256

_BUCKET_BYTES = 8 << 20
_CLASSIFY_BATCH_BYTES = 1 << 20
_PIECES_SCHEMA = "key bigint, text binary, doc_id bigint, start bigint, copies bigint"
_RUNS_SCHEMA = "doc_id bigint, start bigint, windows bigint"


@dataclass(frozen=True)
class RepeatRemovalPolicy:
    """Configuration for detecting and removing repeated windows.

    ``classify`` takes one text per group of pieces and the window start offsets, and returns class ids that match
    only for equal windows. With ``keep_first``, the earliest occurrence of a window is retained.
    ``max_group_pieces`` and ``counters_per_key`` affect performance but never the result.
    """

    unit: type[Bytes | Words]
    window: int
    keep_first: bool
    classify: Callable[[Bytes | Words, np.ndarray, int], np.ndarray]
    max_group_pieces: int = MAX_GROUP_PIECES
    counters_per_key: float = COUNTERS_PER_KEY

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("A window cannot be empty.")

    @property
    def anchors(self) -> list[int]:
        """Anchor lengths to try, in order. Shorter anchors produce fewer pieces; longer ones, smaller groups."""
        return sorted(
            {math.ceil(fraction * self.window) for fraction in (0.4, 0.9, 1.0)}
        )


def remove_repeats(docs: DataFrame, policy: RepeatRemovalPolicy) -> DataFrame:
    """Remove repeated windows from each document according to ``policy``.

    Returns ``doc_id``, ``n_units``, ``n_removed``, the ``removed`` spans and the ``kept`` bytes.
    """
    docs, _ = prepare_documents(docs)
    candidates = find_candidate_repeats(
        docs, policy.unit, policy.window, policy.anchors[0], policy.counters_per_key
    )
    candidates = store(_collect_runs_by_document(candidates, "suspects"))
    retained = _find_retained_windows(docs.join(candidates, "doc_id"), policy)
    joined = docs.join(candidates.hint("merge"), "doc_id", "left").join(
        retained.hint("merge"), "doc_id", "left"
    )
    spans_type = "array<struct<start: bigint, end: bigint>>"
    schema = f"doc_id bigint, n_units bigint, n_removed bigint, removed {spans_type}, kept binary"
    return map_texts(joined, partial(_remove_repeated_spans, policy), schema)


@stores_result
def _find_retained_windows(
    candidate_docs: DataFrame, policy: RepeatRemovalPolicy
) -> DataFrame:
    """Return each document's runs of candidate windows to retain, in the ``spared`` column."""
    first_anchor, *longer_anchors = policy.anchors
    pieces = candidate_docs.mapInArrow(
        lambda batches: _split_into_pieces(
            policy, first_anchor, _extract_candidate_spans(policy, batches)
        ),
        _PIECES_SCHEMA,
    )
    small_groups, total_bytes = [], 0
    while True:
        pieces, metrics = materialize_with_metrics(
            _deduplicate_pieces(pieces), size=F.sum(F.octet_length("text"))
        )
        total_bytes += metrics["size"] or 0
        hot_keys = (
            pieces.groupBy("key")
            .count()
            .filter(F.col("count") > policy.max_group_pieces)
            .select("key")
        )
        hot_keys, n_hot_keys = (
            materialize_with_count(hot_keys) if longer_anchors else (hot_keys, 0)
        )
        if not n_hot_keys:
            break
        small_groups.append(pieces.join(hot_keys, "key", "left_anti"))
        resplit = partial(_split_into_pieces, policy, longer_anchors.pop(0))
        pieces = pieces.join(hot_keys, "key", "left_semi").mapInArrow(
            resplit, _PIECES_SCHEMA
        )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return _find_retained_runs(policy, bucket)

    n_buckets = max(
        4 * get_shuffle_partitions(candidate_docs.sparkSession),
        math.ceil(total_bytes / _BUCKET_BYTES),
    )
    bucketed = reduce(DataFrame.unionByName, small_groups, pieces).withColumn(
        "bucket", F.pmod("key", F.lit(n_buckets))
    )
    return _collect_runs_by_document(
        bucketed.groupBy("bucket").applyInArrow(process_bucket, _RUNS_SCHEMA), "spared"
    )


def _collect_runs_by_document(runs: DataFrame, alias: str) -> DataFrame:
    """Collect each document's runs into a list, whose size is bounded by the document's length."""
    return (
        runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows")).alias(alias))
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("doc_id", "start")).alias("earliest")
    deduplicated = pieces.groupBy("key", "text").agg(
        earliest, F.sum("copies").alias("copies")
    )
    return deduplicated.select("key", "text", "earliest.*", "copies")


def _runs_to_spans(
    runs: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each document's runs to start and end positions, shifted by that document's offset."""
    flat_runs = runs.flatten()
    starts = (
        np.repeat(offsets, runs.value_lengths().fill_null(0).to_numpy())
        + flat_runs.field("start").to_numpy()
    )
    return starts, starts + flat_runs.field("windows").to_numpy()


def _padded_offsets(units: Bytes | Words) -> np.ndarray:
    """Return text offsets with one unit of padding after each text, so spans of adjacent texts do not merge."""
    return units.bounds + np.arange(len(units.bounds))


def _extract_candidate_spans(
    policy: RepeatRemovalPolicy, docs: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the text spans in which every window is a candidate."""
    for batch in text_slices(docs):
        units = policy.unit.of(batch["text"])
        offsets = _padded_offsets(units)
        starts, ends = merge_spans(*_runs_to_spans(batch["suspects"], offsets[:-1]))
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        lengths = ends - starts + policy.window - 1
        yield pa.record_batch(
            {
                "text": units.stretches(starts - row_idx, lengths),
                "doc_id": batch["doc_id"].take(row_idx),
                "start": starts - offsets[row_idx],
                "copies": np.ones(len(row_idx), np.int64),
            }
        )


def _split_into_pieces(
    policy: RepeatRemovalPolicy, anchor_length: int, spans: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split spans into pieces and deduplicate them map-side, since repetitive text yields many identical pieces."""
    for batch in text_slices(spans):
        units = policy.unit.of(batch["text"])
        for runs in iter_anchor_runs(units, policy.window, anchor_length):
            doc_ids, offsets, copies = (
                batch[name].to_numpy()[runs.text]
                for name in ("doc_id", "start", "copies")
            )
            texts = units.stretches(
                units.bounds[runs.text] + runs.start, runs.windows + policy.window - 1
            )
            pieces = {
                "key": runs.key.view(np.int64),
                "text": texts,
                "doc_id": doc_ids,
                "start": offsets + runs.start,
            }
            earliest, totals = _aggregate_classes(
                factorize(texts), doc_ids, pieces["start"], copies
            )
            yield pa.record_batch(pieces).take(earliest).append_column(
                "copies", pa.array(totals)
            )


def _aggregate_classes(
    class_ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the earliest member and the sum of ``copies`` for each equivalence class."""
    order = np.lexsort((starts, doc_ids, class_ids))
    class_starts = np.flatnonzero(run_start_mask(class_ids[order]))
    return order[class_starts], np.add.reduceat(copies[order], class_starts)


def _find_retained_runs(policy: RepeatRemovalPolicy, bucket: pa.Table) -> pa.Table:
    """Return the runs of windows to retain from a bucket of complete groups."""
    # Batch groups of similar size together, since classifying a batch takes as many iterations as its largest group.
    _, group_ids, sizes = np.unique(
        bucket["key"].to_numpy(), return_inverse=True, return_counts=True
    )
    order = np.lexsort((group_ids, -sizes[group_ids]))
    pieces = bucket.take(order).combine_chunks().to_batches()[0]
    is_group_start = run_start_mask(group_ids[order])
    is_singleton = sizes[group_ids[order]] == 1

    # Each window in a piece has its anchor at a different offset, so a single-piece group has no equal windows.
    singletons = pieces.filter(
        is_singleton & (policy.keep_first | (pieces["copies"].to_numpy() == 1))
    )
    n_windows = policy.unit.of(singletons["text"]).window_counts(policy.window)
    retained = [
        pa.record_batch(
            {
                "doc_id": singletons["doc_id"],
                "start": singletons["start"],
                "windows": n_windows,
            }
        )
    ]

    to_compare = pieces.filter(~is_singleton)
    group_bounds = np.append(
        np.flatnonzero(is_group_start[~is_singleton]), len(to_compare)
    )
    for start, end in slice_bounds(
        np.diff(Bytes.of(to_compare["text"]).bounds[group_bounds]),
        _CLASSIFY_BATCH_BYTES,
    ):
        retained.append(
            _find_retained_runs_in_batch(
                policy, to_compare[group_bounds[start] : group_bounds[end]]
            )
        )
    return pa.Table.from_batches(retained).combine_chunks()


def _find_retained_runs_in_batch(
    policy: RepeatRemovalPolicy, pieces: pa.RecordBatch
) -> pa.RecordBatch:
    units = policy.unit.of(pieces["text"])
    counts = units.window_counts(policy.window)
    piece_idx = lengths_to_segment_ids(counts)
    starts = concat_ranges(pieces["start"].to_numpy(), counts)
    doc_ids, copies = (
        pieces[name].to_numpy()[piece_idx] for name in ("doc_id", "copies")
    )
    groups = replace(
        units,
        bounds=units.bounds[np.append(run_start_mask(pieces["key"].to_numpy()), True)],
    )
    class_ids = policy.classify(
        groups, concat_ranges(units.bounds[:-1], counts), policy.window
    )
    earliest, totals = _aggregate_classes(class_ids, doc_ids, starts, copies)
    retained = np.sort(earliest[policy.keep_first | (totals == 1)])
    run_starts = np.flatnonzero(
        run_start_mask(retained + piece_idx[retained] - np.arange(len(retained)))
    )
    first_windows = retained[run_starts]
    run_lengths = np.diff(run_starts, append=len(retained))
    return pa.record_batch(
        {
            "doc_id": doc_ids[first_windows],
            "start": starts[first_windows],
            "windows": run_lengths,
        }
    )


def _remove_repeated_spans(policy: RepeatRemovalPolicy, docs: pa.RecordBatch) -> dict:
    units = policy.unit.of(docs["text"])
    offsets = _padded_offsets(units)
    is_candidate = spans_to_mask(
        *_runs_to_spans(docs["suspects"], offsets[:-1]), offsets[-1]
    )
    is_retained = spans_to_mask(
        *_runs_to_spans(docs["spared"], offsets[:-1]), offsets[-1]
    )
    starts, ends = mask_to_spans(is_candidate & ~is_retained)
    starts, ends = merge_spans(starts, ends + policy.window - 1)
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    n_removed = np.bincount(row_idx, ends - starts, len(docs)).astype(np.int64)
    spans = to_struct_array(
        start=starts - offsets[row_idx], end=ends - offsets[row_idx]
    )
    return {
        "doc_id": docs["doc_id"],
        "n_units": units.lengths,
        "n_removed": n_removed,
        "removed": to_list_array(spans, np.bincount(row_idx, minlength=len(docs))),
        "kept": units.joined(
            ~spans_to_mask(starts - row_idx, ends - row_idx, units.bounds[-1]),
            units.lengths - n_removed,
        ),
    }
