"""Benchmark contamination detection using an Aho-Corasick automaton."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    merge_spans,
    lengths_to_segment_ids,
    concat_ranges,
    mask_to_spans,
)
from quayside.llm.corpus import prepare_documents
from quayside.llm.tasks import broadcast_model, map_texts
from quayside.llm.texts import Bytes, Words, normalize_alphanumeric

# In each Python worker, an automaton uses about 100 times as much memory as its input items.
MAX_AUTOMATON_BYTES = 2 << 20

_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_columns: Sequence[str] = ("text",),
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Find every span where a document contains ``window`` consecutive words of a benchmark item.

    ``benchmark`` must have an ``item_id`` and the ``item_columns`` (e.g. question and answer), which are matched
    independently. Item text shorter than ``window`` words is matched in full. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased, so matching ignores ASCII whitespace, punctuation and case.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of matched words), ``items`` (matched IDs, sorted as strings),
    ``spans`` and ``contaminated``. Each span is a maximal run of matched words, with word offsets ``first_word`` and
    ``end_word`` and character offsets ``start`` and ``end`` in the original text. Offsets are zero-based and
    end-exclusive.

    Items are size-checked and broadcast, and one automaton scans each text once, without a shuffle. If their total
    size exceeds ``max_automaton_bytes``, they are split across several automata, each requiring its own scan; the
    result is the same. Long items are first split into overlapping chunks, so the limit only needs to accommodate a
    window. A window larger than half the limit may raise ``ValueError``.

    Null text has no words, and items without words never match. Items that share an ID count as one, and a null item
    ID becomes an empty string. Documents are never truncated. Rows are deduplicated by ``doc_id``, keeping the
    greatest text; rows with a null ID and extra columns are ignored. An empty benchmark flags no documents, and an
    empty ``docs`` returns no rows.
    """
    if window < 1:
        raise ValueError("A window cannot be empty.")
    docs, _ = prepare_documents(docs)
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.explode(
            F.array_compact(
                F.array(*(F.col(name).cast("string") for name in item_columns))
            )
        ).alias("text"),
    )
    chunks = map_texts(
        items,
        partial(_chunk_items, window, max_automaton_bytes // 4 + 1),
        "item_id string, text binary",
    )
    results, *other_results = (
        _scan_documents(docs, batch, window)
        for batch in _collect_item_batches(chunks.distinct(), max_automaton_bytes)
    )
    if other_results:
        results = _merge_scan_results(
            reduce(DataFrame.unionByName, other_results, results)
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    return results.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "items",
        "spans",
        (F.size("spans") > 0).alias("contaminated"),
    )


class _BenchmarkMatcher:
    """Matches word n-grams from benchmark items, using an automaton built lazily on the workers.

    Each word is encoded as one character to keep the automaton small. Encodings can collide, so each candidate match
    is verified by looking up its word IDs, which also identifies the matching items.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words.of(normalize_alphanumeric(items["text"].combine_chunks()))
        self._vocabulary = pc.unique(words.values)
        self._item_ids = items["item_id"].to_pylist()
        self._item_words = np.split(self._numbers(words), words.bounds[1:])[:-1]
        self._window = window

    def scan(self, docs: pa.RecordBatch) -> dict:
        """Return the word count, matched item IDs and matched spans for each document."""
        normalized = normalize_alphanumeric(docs["text"])
        words = Words.of(normalized)
        word_ids = self._numbers(words)
        items, spans = [], []
        for row in range(len(docs)):
            item_ids, starts, ends = self._occurrences(
                word_ids[words.bounds[row] : words.bounds[row + 1]]
            )
            items.append(sorted(item_ids))
            spans.append(
                _add_char_offsets(normalized.slice(row, 1), *merge_spans(starts, ends))
                if item_ids
                else []
            )
        return {
            "doc_id": docs["doc_id"],
            "n_words": words.lengths,
            "items": pa.array(items, pa.list_(pa.string())),
            "spans": pa.array(
                spans, pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64())))
            ),
        }

    @cached_property
    def _items_by_window(self) -> dict[bytes, list[str]]:
        items = defaultdict(list)
        for item_id, word_ids in zip(self._item_ids, self._item_words, strict=True):
            for start in range(
                max(len(word_ids) - self._window + 1, min(len(word_ids), 1))
            ):
                items[word_ids[start : start + self._window].tobytes()].append(item_id)
        return dict(items)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for ngram in self._items_by_window:
            automaton.add_word(_encode_word_ids(np.frombuffer(ngram, np.int32)))
        automaton.make_automaton()
        return automaton

    def _numbers(self, words: Words) -> np.ndarray:
        return pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()

    def _occurrences(
        self, word_ids: np.ndarray
    ) -> tuple[set[str], list[int], list[int]]:
        matched_ngrams, starts, ends = set(), [], []
        for last, length in (
            self._automaton.iter(_encode_word_ids(word_ids))
            if self._items_by_window
            else ()
        ):
            start, end = last + 1 - length, last + 1
            if (ngram := word_ids[start:end].tobytes()) in self._items_by_window:
                matched_ngrams.add(ngram)
                starts.append(start)
                ends.append(end)
        return (
            {
                item_id
                for ngram in matched_ngrams
                for item_id in self._items_by_window[ngram]
            },
            starts,
            ends,
        )


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each word ID as one of 255 characters, with a separate character for out-of-vocabulary words."""
    return (
        np.where(word_ids < 0, 255, word_ids % 255)
        .astype(np.uint8)
        .tobytes()
        .decode("latin-1")
    )


def _add_char_offsets(
    normalized: pa.Array, first_words: np.ndarray, end_words: np.ndarray
) -> list[tuple]:
    """Add character offsets to the word spans of a single text."""
    data = Bytes.of(normalized).values
    word_starts, word_ends = mask_to_spans(data != ord(" "))
    char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
    starts = char_offsets[word_starts[first_words]]
    ends = char_offsets[word_ends[end_words - 1]]
    return list(zip(first_words, end_words, starts, ends, strict=True))


def _chunk_items(window: int, chunk_bytes: int, items: pa.RecordBatch) -> dict:
    """Normalize and chunk items, preserving all windows. Each chunk has the windows starting within ``chunk_bytes``."""
    words = Words.of(normalize_alphanumeric(items["text"]))
    window_counts = np.maximum(words.window_counts(window), words.lengths > 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    rows = lengths_to_segment_ids(window_counts)
    byte_offsets = lengths_to_offsets(Bytes.of(words.values).lengths + 1)
    window_offsets = byte_offsets[starts] - byte_offsets[words.bounds[rows]]
    chunk_starts = np.flatnonzero(
        run_start_mask(rows) | run_start_mask(window_offsets // chunk_bytes)
    )
    lengths = (
        np.diff(chunk_starts, append=len(starts))
        + np.minimum(words.lengths[rows[chunk_starts]], window)
        - 1
    )
    return {
        "item_id": items["item_id"].take(rows[chunk_starts]),
        "text": words.stretches(starts[chunk_starts], lengths),
    }


def _collect_item_batches(items: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield item batches of at most ``max_bytes``, checking each one's size before collecting it to the driver."""
    count, total_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()
    if count == 0 or total_bytes <= max_bytes:
        yield items.toArrow()
        return
    if count == 1:
        raise ValueError(
            f"A benchmark passage of {total_bytes} bytes needs a greater max_automaton_bytes."
        )
    num_batches = math.ceil(1.2 * total_bytes / max_bytes)
    item_hash = F.xxhash64("item_id", "text")
    min_hash, max_hash = items.agg(F.min(item_hash), F.max(item_hash)).first()
    width = (max_hash - min_hash) // num_batches + 1
    for low in range(min_hash, max_hash + 1, width):
        yield from filter(
            len,
            _collect_item_batches(
                items.filter(item_hash.between(low, min(low + width - 1, max_hash))),
                max_bytes,
            ),
        )


def _scan_documents(docs: DataFrame, items: pa.Table, window: int) -> DataFrame:
    matcher = broadcast_model(docs.sparkSession, _BenchmarkMatcher(items, window))
    schema = f"doc_id bigint, n_words bigint, items array<string>, spans {_SPANS_TYPE}"
    return map_texts(docs, lambda batch: matcher.value.scan(batch), schema)


def _merge_scan_results(results: DataFrame) -> DataFrame:
    """Merge the results of multiple scans into one row per document."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        extended = extended.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(
            F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))), extended
        )
        return F.when(span.first_word <= last.end_word, merged).otherwise(
            F.array_append(acc, span)
        )

    def collect_sorted_distinct(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(name))))

    spans = F.aggregate(
        collect_sorted_distinct("spans"), F.array().cast(_SPANS_TYPE), merge_span
    )
    return results.groupBy("doc_id", "n_words").agg(
        collect_sorted_distinct("items").alias("items"), spans.alias("spans")
    )
