"""Tests for byte- and word-level substring deduplication against a brute-force reference."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.count_min import CountMinSketch, find_candidate_repeats
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.suffix_array import build_suffix_arrays
from quayside.llm.suffix_dedup import remove_repeated_bytes
from quayside.llm.texts import Bytes, Words
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    texts_by_id,
    split_words,
)


def corpus():
    """Build rows with exact and near duplicates, a widely shared passage, repetitive texts and a very long text."""
    base_text = generate_text(1, 300)
    passage = generate_text(2, 40)
    rng = random.Random(0)
    texts = [
        base_text,
        base_text,
        replace_random_words(base_text, 1, 4),
        replace_random_words(base_text, 2, 9).replace(" ", "\t ", 50),
        base_text[:700],
        base_text[700:],
    ]
    texts += [
        f"{generate_text(seed, 30)} {passage[: rng.randint(60, 260)]} {generate_text(-seed - 99, 30)}"
        for seed in range(10, 50)
    ]
    texts += [
        "a" * 500,
        "ab " * 200,
        generate_text(3, 20) * 5,
        " ".join(rng.choices("xy", [30, 1], k=3000)),
    ]
    texts += [f"{generate_text(4, 45_000)} {base_text} {generate_text(4, 500)}"]
    doc_ids = rng.sample(range(-50, 500), len(texts))
    return [*zip(doc_ids, texts, strict=True), *EDGE_CASE_ROWS]


def brute_force_span_dedup(documents, window_size, keep_first):
    """Return (token count, removed count, removed spans, kept tokens) for each document of hashable tokens."""
    ngrams = {
        doc_id: [
            doc[start : start + window_size]
            for start in range(len(doc) - window_size + 1)
        ]
        for doc_id, doc in documents.items()
    }
    ngram_counts = Counter(
        ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams
    )
    seen = set()
    results = {}
    for doc_id, tokens in documents.items():
        removed_mask = [False] * len(tokens)
        for start, ngram in enumerate(ngrams[doc_id]):
            if ngram in seen or (not keep_first and ngram_counts[ngram] > 1):
                removed_mask[start : start + window_size] = [True] * window_size
            seen.add(ngram)
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_tokens = [
            token
            for token, is_removed in zip(tokens, removed_mask, strict=True)
            if not is_removed
        ]
        results[doc_id] = (
            len(tokens),
            sum(removed_mask),
            [(run[0], run[-1] + 1) for run in removed_runs],
            kept_tokens,
        )
    return results


def assert_suffixes_sorted(texts):
    expected = []
    for text in texts:
        expected += [
            len(expected) + start
            for start in sorted(range(len(text)), key=lambda start: text[start:])
        ]
    assert (
        build_suffix_arrays(Bytes.of(pa.array(texts, pa.binary()))).tolist() == expected
    )


@given(
    st.lists(
        st.one_of(st.binary(max_size=80), st.text("ab", max_size=120).map(str.encode)),
        max_size=6,
    )
)
def test_suffix_arrays_are_in_lexicographic_order(texts):
    assert_suffixes_sorted(texts)


def test_suffix_arrays_handle_long_periodic_and_empty_texts_in_one_batch():
    periodic_texts = [
        b"\x00" * 300,
        b"a" * 300 + b"b",
        b"ab" * 200 + b"aab" * 90,
        (generate_text(1, 200) * 3).encode(),
    ]
    assert_suffixes_sorted([b"", *periodic_texts, b"", bytes(range(256))])


@pytest.mark.parametrize(
    ("length", "keep_first", "max_group_pieces"),
    [(100, True, 256), (100, True, 1), (9, False, 8)],
)
def test_remove_repeated_bytes_matches_brute_force(
    table, length, keep_first, max_group_pieces
):
    result_rows = remove_repeated_bytes(
        table(corpus()), length, keep_first, max_group_pieces
    ).collect()
    documents = {
        doc_id: text.encode() for doc_id, text in texts_by_id(corpus()).items()
    }
    assert len(result_rows) == len(documents)
    actual = {
        row.doc_id: (row.n_bytes, row.n_removed, row.removed, list(row.kept))
        for row in result_rows
    }
    assert actual == brute_force_span_dedup(documents, length, keep_first)


@pytest.mark.parametrize(
    ("window", "keep_first", "counters_per_key", "max_group_pieces"),
    [(35, False, 6, 256), (35, False, 0.01, 1), (1, True, 6, 256)],
)
def test_remove_repeated_passages_matches_brute_force(
    table, window, keep_first, counters_per_key, max_group_pieces
):
    result_rows = remove_repeated_passages(
        table(corpus()), window, keep_first, counters_per_key, max_group_pieces
    ).collect()
    documents = {
        doc_id: tuple(split_words(text))
        for doc_id, text in texts_by_id(corpus()).items()
    }
    expected = brute_force_span_dedup(documents, window, keep_first)
    assert sorted(map(tuple, result_rows)) == [
        (doc_id, *stats, " ".join(kept_words))
        for doc_id, (*stats, kept_words) in expected.items()
    ]


def test_sketch_never_underestimates_despite_collisions():
    hashes = np.random.default_rng(0).integers(0, 500, 2000).astype(np.uint32)
    sketch = CountMinSketch(width=64)
    for batch in np.array_split(hashes, 5):
        sketch.merge(*np.unique(batch, return_counts=True))
    assert (sketch.estimate(hashes) >= np.bincount(hashes)[hashes]).all()


def test_sketch_prunes_most_unique_windows_and_keeps_all_repeats(frame):
    docs_df = frame(
        [(doc_id, generate_text(doc_id % 99, 434)) for doc_id in range(100)],
        DOCUMENT_SCHEMA,
    )
    candidate_counts = dict(
        find_candidate_repeats(docs_df, Words, 35, 14)
        .groupBy("doc_id")
        .sum("windows")
        .collect()
    )
    assert candidate_counts.pop(0) == candidate_counts.pop(99) == 400
    assert sum(candidate_counts.values()) < 0.02 * 98 * 400


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(table, remove):
    assert remove(table([])).collect() == []
